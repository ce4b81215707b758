"""Forecast error metrics and forecast blending."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordercast.settings import BlendWeights

# Forecast quantile levels, in storage order.
QUANTILE_LEVELS = (0.02, 0.1, 0.25, 0.5, 0.75, 0.9, 0.98)
MEDIAN_INDEX = QUANTILE_LEVELS.index(0.5)

# Floating-point tolerance within which two errors count as a tie.
TOLERANCE = 1e-9


def error_metrics(error: Column, prefix: str = "") -> list[Column]:
    """Return the ``mae`` and ``rmse`` aggregate expressions for an error column."""
    mae = F.avg(F.abs(error))
    # When all errors are equal, rounding alone could put the RMSE below the MAE.
    rmse = F.greatest(F.sqrt(F.avg(error * error)), mae)
    return [mae.alias(f"{prefix}mae"), rmse.alias(f"{prefix}rmse")]


def pinball_loss(error: Column, quantile: Column | float) -> Column:
    """Compute the quantile loss, where ``error`` is actual minus forecast."""
    return F.greatest(error * quantile, error * (quantile - 1))


def repeatable_mean(value: Column) -> Column:
    """Compute a mean that is independent of summation order, for results that are compared exactly.

    Values are summed as decimals, falling back to the regular average on overflow.
    """
    decimal_value = value.try_cast("decimal(38,15)")
    total = F.when(F.count(decimal_value) == F.count(value), F.try_sum(decimal_value))
    return F.coalesce(total.cast("double") / F.count(value), F.avg(value))


def blend_forecasts(
    boosted: Column, seasonal: Column, weights: BlendWeights = BlendWeights()
) -> Column:
    """Return the weighted sum of both forecasts. If one is null, return the other unweighted."""
    return F.coalesce(
        boosted * weights.boosted + seasonal * weights.seasonal, boosted, seasonal
    )


def zero_if_negligible(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with 0 to suppress floating-point noise."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)
