"""DuckDB expressions for parsing and cleaning cell values, shared by the other ``*_sql`` modules."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = f"[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T]{_TIME_PATTERN})?|[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}"
_DATE_FORMATS = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y']"


def trim_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_text_sql(expr: str) -> str:
    """Return SQL that trims ``expr`` and converts null tokens to null."""
    return f"CASE WHEN {trim_sql(expr)} NOT IN ('N/A', 'n/a', '-', 'null', 'NULL', '') THEN {trim_sql(expr)} END"


def finite_or_null_sql(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def demand(expr: str) -> str:
    """Return SQL that replaces null, non-finite and negative values with 0."""
    return f"CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} ELSE 0 END"


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a finite double, yielding null if it is invalid."""
    return finite_or_null_sql(
        f"try_cast(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}*({_NUMBER_PATTERN}){_WHITESPACE_PATTERN}*$', 1) AS DOUBLE)"
    )


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, yielding null if it is invalid or out of range."""
    timestamp = f"try_strptime({trim_sql(expr)}, {_DATE_FORMATS})"
    well_formed = f"regexp_full_match({trim_sql(expr)}, '{_DATE_PATTERN}')"
    return f"CASE WHEN {well_formed} AND year({timestamp}) BETWEEN 1678 AND 2261 THEN {timestamp} END"


def serial_to_date_sql(serial: str) -> str:
    """Return SQL that converts an Excel serial number to a date, yielding null if it is out of range."""
    epoch = "DATE '1899-12-30'"
    in_range = f"trunc({serial}) BETWEEN DATE '1678-01-01' - {epoch} AND DATE '2261-12-31' - {epoch}"
    return f"CASE WHEN {in_range} THEN {epoch} + trunc({serial})::INTEGER END"
