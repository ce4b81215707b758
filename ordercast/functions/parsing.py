"""Strict parsers for numbers and dates in order data. Unparseable values become null."""

from datetime import date
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholder strings that represent missing values in an export.
NULL_TOKENS = ("N/A", "n/a", "-", "null", "NULL", "")

# The epoch of spreadsheet serial dates, and the range of valid dates.
SERIAL_EPOCH = date(1899, 12, 30)
MIN_DATE = date(1678, 1, 1)
MAX_DATE = date(2261, 12, 31)

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

_PADDED_TEMPLATE = r"\A\p{IsWhite_Space}*+%s\p{IsWhite_Space}*+\z"
_ISO_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?"

_PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:\.[0-9]*+)?\z"
_NUMBER_PATTERN = (
    _PADDED_TEMPLATE
    % r"([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
)
_PLAIN_DATE_PATTERN = rf"\A{_ISO_PATTERN}\z"
_ISO_DATE_PATTERN = _PADDED_TEMPLATE % f"({_ISO_PATTERN})"
_US_DATE_PATTERN = _PADDED_TEMPLATE % "([0-9]{2})/([0-9]{2})/([0-9]{4})"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's default trim only strips spaces."""
    # Trimming a character set is slow, so skip it for the common case of visible ASCII at both ends.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def null_if_token(text: Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Replace values that exactly match a token with null. Matching is case-sensitive, so ``Null`` is kept."""
    return F.when(~text.isin(*tokens), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < inf, number)


def non_negative(number: Column) -> Column:
    """Prepare demand for modeling by replacing null, non-finite and negative values with 0."""
    return F.greatest(finite_or_null(number), F.lit(0.0))


def number_from_text(text: Column) -> Column:
    """Parse a decimal number. A direct cast would also accept ``1d``, ``NaN`` and ``inf``."""
    # Nearly all values are plain numbers that need no trimming or overflow check.
    fast_path = F.when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double"))
    return fast_path.when(
        text.rlike(_NUMBER_PATTERN),
        finite_or_null(F.regexp_extract(text, _NUMBER_PATTERN, 1).try_cast("double")),
    )


def time_from_text(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` (optionally with ``HH:mm:ss``) or ``MM/dd/yyyy`` as ``timestamp_ntz``."""

    def parse_iso(iso_text: Column) -> Column:
        year = F.substring(iso_text, 1, 4)
        return F.when(
            year.between(str(MIN_DATE.year), str(MAX_DATE.year)),
            iso_text.try_cast("timestamp_ntz"),
        )

    return (
        F.when(text.rlike(_PLAIN_DATE_PATTERN), parse_iso(text))
        .when(
            text.rlike(_US_DATE_PATTERN),
            parse_iso(F.regexp_replace(text, _US_DATE_PATTERN, "$3-$1-$2")),
        )
        .when(
            text.rlike(_ISO_DATE_PATTERN),
            parse_iso(F.regexp_extract(text, _ISO_DATE_PATTERN, 1)),
        )
    )


def date_from_serial(serial: Column) -> Column:
    """Convert a spreadsheet serial number to a date, truncating the time fraction toward zero."""
    min_serial = (MIN_DATE - SERIAL_EPOCH).days
    max_serial = (MAX_DATE - SERIAL_EPOCH).days
    in_range = (serial > min_serial - 1) & (serial < max_serial + 1)
    return F.when(in_range, F.date_add(F.lit(SERIAL_EPOCH), serial.try_cast("int")))


def parse_number(value: Column, data_type: DataType) -> Column:
    """Convert a column of type ``data_type`` to a finite double."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return finite_or_null(value.cast("double"))
    return number_from_text(value.cast("string"))


def parse_timestamp(value: Column, data_type: DataType) -> Column:
    """Convert a column of type ``data_type`` to ``timestamp_ntz``.

    Time-zone-aware timestamps are converted to UTC so that DST transitions do not distort intervals.
    """
    if isinstance(data_type, TimestampType):
        return time_from_micros(F.unix_micros(value))
    if isinstance(data_type, TIME_TYPES):
        return value.cast("timestamp_ntz")
    if isinstance(data_type, NumericType):
        return date_from_serial(value).cast("timestamp_ntz")
    return time_from_text(value.cast("string"))


def parse_date(value: Column, data_type: DataType) -> Column:
    """Convert a date, timestamp, spreadsheet serial number or string to a date.

    Time-zone-aware timestamps use the session time zone.
    """
    if isinstance(data_type, TIME_TYPES):
        return value.cast("date")
    if isinstance(data_type, NumericType):
        return date_from_serial(value)
    return time_from_text(value.cast("string")).cast("date")


def micros_from_time(time: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds, independent of the session time zone."""
    day = time.cast("date")
    micros_of_day = ((time - day.cast("timestamp_ntz")) * 1_000_000).cast("long")
    return F.unix_date(day) * 86_400_000_000 + micros_of_day


def time_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to ``timestamp_ntz``. Inverse of :func:`micros_from_time`."""
    return (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '0.000001' SECOND") * micros
    )
