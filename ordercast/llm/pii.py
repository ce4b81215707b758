"""Format-preserving pseudonymization of personally identifiable information (PII).

Each validated card number, IBAN, social security number, phone number, IP address, date and email local part is
replaced by another valid value of the same format. The replacement depends only on the value and a secret key,
so the mapping is one-to-one and consistent across documents without a lookup table or a shuffle.
"""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercast.errors import SettingsError
from ordercast.llm.batches import with_kernel_columns, unique_column_name, utf8_bytes
from ordercast.llm.feistel import KeyedPermutation
from ordercast.llm.pii_formats import FORMATS, Domain, Format
from ordercast.schema import column_named

_SPANS_SCHEMA = "pii_spans array<struct<kind: string, start: int, end: int>>"

# Every supported format fits on one line and contains a digit or an at sign.
_PII_TRIGGER_BYTES = b"0123456789@"
_CANDIDATE_LINE_TAIL_PATTERN = re.compile(r"[0-9@][^\n]*")


def pseudonymize(docs_df: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace PII in ``text_col`` with pseudonyms and add a ``pii_spans`` column.

    Each span holds a pseudonym's ``kind`` and its zero-based ``start`` and ``end`` character offsets in the new text.
    Separators, letter case, a card's first digit, country codes and email domains are preserved. Matches that fail
    validation, such as a wrong check digit or February 30, are left unchanged.

    Rows are processed independently, regardless of length, ids or duplicates. Null and empty texts are returned
    unchanged with no spans. An existing ``pii_spans`` column is replaced.
    """
    return _rewrite_column(docs_df, key, text_col, step=1)


def depseudonymize(docs_df: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Reverse :func:`pseudonymize`. Restored numeric dates are zero-padded; dates with month names are not."""
    return _rewrite_column(docs_df, key, text_col, step=-1)


def rewrite_text(
    text: str, key: bytes, step: int = 1
) -> tuple[str, list[tuple[str, int, int]]]:
    """Shift each PII value by ``step`` in its format's keyed permutation and return the new text and spans."""
    parts, spans, input_pos, output_pos = [], [], 0, 0
    for match, fmt, domain in _values(text):
        permutation = KeyedPermutation(key, domain.size, f"{fmt.kind}|{domain.context}")
        candidates = map(domain.spell, permutation.neighbours(domain.index, step))
        pseudonym = next(
            (candidate for candidate in candidates if _detect_format(candidate) is fmt),
            match[0],
        )
        start = output_pos + match.start() - input_pos
        parts += [text[input_pos : match.start()], pseudonym]
        input_pos = match.end()
        output_pos = start + len(pseudonym)
        spans.append((fmt.kind, start, output_pos))
    return "".join([*parts, text[input_pos:]]), spans


def _rewrite_column(
    docs_df: DataFrame, key: bytes, text_col: str, step: int
) -> DataFrame:
    if not key:
        raise SettingsError("pseudonyms need a secret key")
    changed_col = unique_column_name(docs_df, "changed")
    rewritten_df = with_kernel_columns(
        docs_df,
        utf8_bytes(text_col),
        partial(_rewrite_batch, key=key, step=step),
        f"{changed_col} binary, {_SPANS_SCHEMA}",
    )
    return rewritten_df.withColumn(
        text_col, F.coalesce(F.col(changed_col).cast("string"), column_named(text_col))
    ).drop(changed_col)


def _rewrite_batch(texts: list[bytes], key: bytes, step: int) -> tuple[list, list]:
    """Return rewritten texts and spans. Unchanged texts are None, to avoid serializing them back to the JVM."""
    changed_texts = [None] * len(texts)
    spans = [[]] * len(texts)
    for row, text in enumerate(texts):
        if any(byte in text for byte in _PII_TRIGGER_BYTES):
            rewritten, spans[row] = rewrite_text(
                text.decode(errors="surrogateescape"), key, step
            )
            changed_texts[row] = (
                rewritten.encode(errors="surrogateescape") if spans[row] else None
            )
    return changed_texts, spans


def _values(text: str) -> Iterator[tuple[re.Match, Format, Domain]]:
    """Yield the valid, non-overlapping PII matches in ``text`` from left to right."""
    for line_tail in _CANDIDATE_LINE_TAIL_PATTERN.finditer(text):
        cursor = text.rfind("\n", 0, line_tail.start()) + 1
        candidates = [
            candidate
            for fmt in FORMATS
            for candidate in _iter_valid_matches(fmt, text, cursor, line_tail.end())
        ]
        for match, fmt, domain in sorted(
            candidates, key=lambda candidate: candidate[0].start()
        ):
            if match.start() >= cursor:
                cursor = match.end()
                yield match, fmt, domain


def _iter_valid_matches(
    fmt: Format, text: str, start: int, end: int
) -> Iterator[tuple[re.Match, Format, Domain]]:
    """Yield the valid matches of ``fmt``, including those that start inside a match that failed validation."""
    while match := fmt.pattern.search(text, start, end):
        if domain := fmt.domain(match):
            yield match, fmt, domain
        start = match.end() if domain else match.start() + 1


def _detect_format(value: str) -> Format | None:
    return next(
        (
            fmt
            for fmt in FORMATS
            if (match := fmt.pattern.fullmatch(value)) and fmt.domain(match)
        ),
        None,
    )
