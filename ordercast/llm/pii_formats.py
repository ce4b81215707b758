"""Supported PII formats: detection patterns, validation, and mappings between values and integer indices."""

import re
import string
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from math import prod
from typing import NamedTuple

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# English month names used in long-form dates.
_MONTHS = "January February March April May June July August September October November December".split()

# Valid IPv4 octets, keyed by number of digits.
_OCTETS = {
    width: [str(octet) for octet in range(256) if len(str(octet)) == width]
    for width in (1, 2, 3)
}

_ALPHABETS = {
    character: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for character in alphabet
}


class Domain(NamedTuple):
    """A value's ``index`` among the ``size`` values with the same ``context``. ``spell`` decodes an index to text."""

    index: int
    size: int
    context: str
    spell: Callable[[int], str]


class Format(NamedTuple):
    """A text format for one ``kind`` of PII. ``domain`` returns None for a match that fails validation."""

    kind: str
    pattern: re.Pattern
    domain: Callable[[re.Match], Domain | None]


def _mixed_radix_domain(
    parts: Sequence[str], options: dict[int, Sequence[str]], context: str, finish=str
) -> Domain:
    """Build a mixed-radix domain of the strings formed by substituting per-position ``options`` into ``parts``."""
    index = 0
    for pos, allowed in options.items():
        index = index * len(allowed) + allowed.index(parts[pos])

    def decode_index(number: int) -> str:
        decoded_parts = list(parts)
        for pos, allowed in reversed(options.items()):
            number, digit = divmod(number, len(allowed))
            decoded_parts[pos] = allowed[digit]
        return finish("".join(decoded_parts))

    return Domain(index, prod(map(len, options.values())), context, decode_index)


def _character_domain(match: re.Match, context: str = "", finish=str) -> Domain:
    """Build a domain in which each digit or letter of the ``free`` capture group varies within its own alphabet."""
    value = match[0]
    positions = range(
        match.start("free") - match.start(), match.end("free") - match.start()
    )
    return _mixed_radix_domain(
        value,
        {pos: _ALPHABETS[value[pos]] for pos in positions if value[pos] in _ALPHABETS},
        context,
        finish,
    )


def _with_luhn_digit(number: str) -> str:
    digits = [int(digit) for digit in reversed(number[:-1]) if digit.isdigit()]
    total = sum(digits[1::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[0::2]
    )
    return f"{number[:-1]}{-total % 10}"


def _with_iban_check_digits(iban: str) -> str:
    rotated = f"{iban[4:]}{iban[:2]}00".replace(" ", "")
    return f"{iban[:2]}{98 - int(''.join(str(int(symbol, 36)) for symbol in rotated)) % 97:02}{iban[4:]}"


def _checksum_domain_factory(
    apply_checksum: Callable[[str], str],
) -> Callable[[re.Match], Domain | None]:
    """Return a domain builder that validates check digits and recomputes them for every pseudonym."""
    return lambda match: (
        _character_domain(match, match["kept"], apply_checksum)
        if apply_checksum(match[0]) == match[0]
        else None
    )


def _partial_value_domain(match: re.Match) -> Domain:
    return _character_domain(match, match["kept"].lower())


def _ip_address_domain(match: re.Match) -> Domain | None:
    parts = re.split(r"(\.)", match[0])
    options = {pos: _OCTETS[len(parts[pos])] for pos in range(0, len(parts), 2)}
    if all(parts[pos] in allowed for pos, allowed in options.items()):
        return _mixed_radix_domain(parts, options, re.sub(r"\d", "0", match[0]))
    return None


def _date_domain(match: re.Match) -> Domain | None:
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        parsed_date = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None

    def decode_index(number: int) -> str:
        new_date = FIRST_DATE + timedelta(number)
        fields = {
            "year": str(new_date.year),
            "month": f"{new_date.month:02}",
            "day": f"{new_date.day:02}",
        }
        if has_month_name:
            fields |= {"month": _MONTHS[new_date.month - 1], "day": str(new_date.day)}
        text = match[0]
        for name in sorted(fields, key=match.start, reverse=True):
            text = (
                text[: match.start(name) - match.start()]
                + fields[name]
                + text[match.end(name) - match.start() :]
            )
        return text

    return Domain(
        (parsed_date - FIRST_DATE).days,
        (LAST_DATE - FIRST_DATE).days + 1,
        "",
        decode_index,
    )


def _compile_with_boundaries(pattern: str, or_before: str = "(?!)") -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a longer word or dotted number."""
    return re.compile(
        rf"(?<![^\W_])(?<!\d\.){pattern}(?:(?![^\W_]|\.\d)|(?={or_before}))", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join(_MONTHS)})"
_EMAIL = r"(?<![\w.%+-])(?P<free>[\w.%+-]{1,64})@(?P<kept>(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![A-Za-z])"
_CARD = r"(?P<kept>[2-6])(?P<free>\d{11,17}|\d{3}(?:[ -]\d{4}){2}[ -]\d{3}|\d{3}[ -]\d{6}[ -]\d{3,4})\d"
_IBAN = (
    r"(?P<kept>[A-Z]{2})\d\d(?P<free>[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
)
_NORTH_AMERICAN_PHONE = (
    r"(?:\+?1[ .-]?)?(?P<free>(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4})"
)
_COMPACT_NORTH_AMERICAN_PHONE = r"\+1 ?(?P<free>[2-9]\d\d[2-9]\d{6})"
# Country calling codes: try 1 and 7, then the two-digit codes, then fall back to three digits.
_CALLING_CODE = (
    r"(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
)
_INTERNATIONAL_PHONE = (
    rf"\+(?P<kept>{_CALLING_CODE})(?P<free>(?:(?:[ -]| ?\(|\) ?)?\d){{7,12}})"
)

# If two formats match at the same position, the earlier one takes precedence: 03/04/2020 is parsed month first.
FORMATS = (
    Format("email", re.compile(_EMAIL), _partial_value_domain),
    Format(
        "iban",
        _compile_with_boundaries(_IBAN),
        _checksum_domain_factory(_with_iban_check_digits),
    ),
    Format(
        "card",
        _compile_with_boundaries(_CARD),
        _checksum_domain_factory(_with_luhn_digit),
    ),
    Format(
        "ssn",
        _compile_with_boundaries(
            r"(?P<free>(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4})"
        ),
        _character_domain,
    ),
    Format("phone", _compile_with_boundaries(_NORTH_AMERICAN_PHONE), _character_domain),
    Format(
        "phone",
        _compile_with_boundaries(_COMPACT_NORTH_AMERICAN_PHONE),
        _character_domain,
    ),
    Format(
        "phone", _compile_with_boundaries(_INTERNATIONAL_PHONE), _partial_value_domain
    ),
    Format(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _ip_address_domain
    ),
    Format(
        "date",
        _compile_with_boundaries(
            rf"{_YEAR}(?P<mark>[-/]){_MONTH}(?P=mark){_DAY}", or_before=r"T\d\d:"
        ),
        _date_domain,
    ),
    Format("date", _compile_with_boundaries(rf"{_MONTH}/{_DAY}/{_YEAR}"), _date_domain),
    Format(
        "date",
        _compile_with_boundaries(rf"{_DAY}(?P<mark>[-./]){_MONTH}(?P=mark){_YEAR}"),
        _date_domain,
    ),
    Format(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME} {_DAY}, {_YEAR}"),
        _date_domain,
    ),
    Format(
        "date", _compile_with_boundaries(rf"{_DAY} {_MONTH_NAME} {_YEAR}"), _date_domain
    ),
)
