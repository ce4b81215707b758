"""Map calendar periods to consecutive integers so that spans and gaps can be computed arithmetically."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
PERIODS = ("day", "week", *_MONTHS_PER_PERIOD)

# 1970-01-01 was a Thursday: three days after a Monday and three before a Sunday.
_THURSDAY = 3


def period_number(day: Column, period: str) -> Column:
    """Return the index of the period containing ``day``. Weeks run from Monday to Sunday."""
    if period == "day":
        return F.unix_date(day)
    if period == "week":
        return F.floor((F.unix_date(day) + _THURSDAY) / 7).cast("int")
    months = (F.year(day) - 1970) * 12 + F.month(day) - 1
    return F.floor(months / _MONTHS_PER_PERIOD[period]).cast("int")


def period_end(index: Column, period: str) -> Column:
    """Return the last day of the period with the given index."""
    if period == "day":
        return F.date_from_unix_date(index)
    if period == "week":
        return F.date_from_unix_date(index * 7 + _THURSDAY)
    return F.date_sub(
        F.add_months(
            F.expr("DATE '1970-01-01'"), (index + 1) * _MONTHS_PER_PERIOD[period]
        ),
        1,
    )


def end_of_period(day: Column, period: str, ahead: Column | int = 0) -> Column:
    """Return the last day of the period that is ``ahead`` periods after the one containing ``day``."""
    return period_end(period_number(day, period) + ahead, period)
