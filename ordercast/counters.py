"""Row counts collected as observed metrics, avoiding a separate pass over the data.

They are only used for logging and for choosing between equivalent plans, so they never affect results.
"""

import logging
import time
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Counts are delivered by listener events, which can be dropped under heavy load. Time out so the job does not hang.
WAIT_SECONDS = 60.0


class ObservedCounts:
    """Named counts, available after an action on the observed DataFrame. Missing counts default to 0."""

    def __init__(self, observation: Observation) -> None:
        self._observation = observation

    def __getitem__(self, name: str) -> int:
        return self._values.get(name, 0)

    @cached_property
    def _values(self) -> dict[str, int]:
        future = self._observation._jo.future()
        deadline = time.monotonic() + WAIT_SECONDS
        while not future.isCompleted():
            if time.monotonic() > deadline:
                log.warning("row counts did not arrive and are reported as 0")
                return {}
            time.sleep(0.01)
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty plan branches, along with their observations.
            return {}


def observe_counts(
    df: DataFrame, weight: Column | None = None, **conditions: Column
) -> tuple[DataFrame, ObservedCounts]:
    """Attach count metrics to ``df`` and return the observed DataFrame with its counts.

    ``rows`` is the row count, or the sum of ``weight`` if given. Each condition adds a count of matching rows.
    """
    observation = Observation()
    row_count = (
        F.count(F.lit(1)) if weight is None else F.coalesce(F.sum(weight), F.lit(0))
    )
    condition_counts = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return df.observe(
        observation, row_count.alias("rows"), *condition_counts
    ), ObservedCounts(observation)
