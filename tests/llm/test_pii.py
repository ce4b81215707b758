"""Pseudonyms. All keys, numbers and addresses here are made up for the tests."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordercast.errors import SettingsError
from ordercast.llm import queries
from ordercast.llm.feistel import KeyedPermutation
from ordercast.llm.pii import pseudonymize, depseudonymize, rewrite_text
from ordercast.queries.catalog import table
from tests.llm.corpora import (
    assert_only_adds_columns,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)
from tests.support import get_physical_plan

KEY = b"a key for tests"

PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "219-09-9999"),
    ("phone", "+1 (212) 555-0142"),
    ("phone", "212.555.0142"),
    ("phone", "+12125550142"),
    ("phone", "+44 20 7946 0958"),
    ("ip", "192.0.2.44"),
    ("email", "Ann.Lee7@mail.example.com"),
    ("date", "1984-02-29"),
    ("date", "02/29/1984"),
    ("date", "29/02/1984"),
    ("date", "29.02.1984"),
]


def pseudonym(value, key=KEY):
    return rewrite_text(value, key)[0]


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


@pytest.mark.parametrize("size", [1, 2, 7, 100, 1001])
def test_permutation_is_bijective_and_reversible(size):
    permutation = KeyedPermutation(KEY, size)
    encrypted = [permutation.encrypt(value) for value in range(size)]
    assert (
        sorted(encrypted)
        == [permutation.decrypt(value) for value in encrypted]
        == list(range(size))
    )


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonymization_preserves_format_and_is_reversible(kind, value):
    text, spans = rewrite_text(f"Ä see ({value}).", KEY)
    assert spans == [(kind, 7, 7 + len(value))]
    pseudonymized = text.removeprefix("Ä see (").removesuffix(").")
    assert pseudonymized != value and shape(pseudonymized) == shape(value)
    assert pseudonymized != pseudonym(value, b"another key")
    assert rewrite_text(pseudonymized, KEY, step=-1)[0] == value


def test_pseudonyms_pass_independent_validation():
    card = [int(digit) for digit in reversed(pseudonym("4111111111111111"))]
    assert (
        sum(card[::2])
        + sum([0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit] for digit in card[1::2])
    ) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert iban.startswith("DE") and int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert pseudonym("+44 20 7946 0958").startswith("+44 ")


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonym("4111-1111-1111-1111")) == pseudonym(
        "4111111111111111"
    )
    assert (
        len(
            {
                extract_digits(pseudonym(phone))[-10:]
                for phone in ("+1 (212) 555-0142", "212-555-0142", "+12125550142")
            }
        )
        == 1
    )
    assert pseudonym("Ann@Example.com").lower() == pseudonym("ann@example.com")
    date_formats = [
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%B %d, %Y",
        "%d %B %Y",
        "%Y-%m-%dT08:30",
    ]
    assert (
        len(
            {
                datetime.strptime(pseudonym(f"{date(1990, 3, 15):{fmt}}"), fmt)
                for fmt in date_formats
            }
        )
        == 1
    )


def test_distinct_values_get_distinct_pseudonyms():
    addresses = [
        f"1.2.{third}.{fourth}" for third in range(10) for fourth in range(256)
    ]
    assert len({IPv4Address(pseudonym(address)) for address in addresses}) == len(
        addresses
    )


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "2023-02-30",
        "300.1.2.3",
        "v1.2.3.4.5",
        "000-12-3456",
        "0.4111111111111111",
        "a @ b, 2.0, 1999",
    ],
)
def test_non_pii_lookalikes_are_unchanged(text):
    assert rewrite_text(text, KEY) == (text, [])


@given(
    st.lists(st.sampled_from(PII_SAMPLES), max_size=4),
    st.sampled_from([", ", "\n", " and "]),
)
def test_detects_adjacent_pii_values(values, separator):
    text = separator.join(value for _, value in values)
    pseudonymized, spans = rewrite_text(text, KEY)
    assert [kind for kind, *_ in spans] == [kind for kind, _ in values]
    assert pseudonymized == separator.join(pseudonym(value) for _, value in values)


def test_pseudonyms_are_consistent_across_documents_without_shuffle(spark):
    texts = ["from 192.0.2.44", "filler " * 100_000 + "192.0.2.44", "from 192.0.2.45"]
    pseudonymized_df = pseudonymize(make_documents(spark, texts), KEY)
    first, second, third = (
        text.split()[-1]
        for _, text in sorted(collect_by_id(pseudonymized_df, "text").items())
    )
    assert "192.0.2.44" != first == second != third
    assert "Exchange" not in get_physical_plan(pseudonymized_df)


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert_only_adds_columns(
        pseudonymize(edge_case_df, KEY), edge_case_df, ["pii_spans"]
    )
    assert pseudonymize(make_documents(spark, []), KEY).collect() == []
    with pytest.raises(SettingsError):
        pseudonymize(edge_case_df, b"")


def test_corpus_pii_is_replaced_and_restored_with_key(spark, data):
    original = collect_by_id(table(spark, data, "documents"), "text")
    pseudonymized_df = queries.pseudonymized_documents(spark, data)
    pii_pattern = re.compile(r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|(?:\d+\.){3}\d+")
    matches = [
        (value, text)
        for doc_id, text in collect_by_id(pseudonymized_df, "text").items()
        for value in pii_pattern.findall(original[doc_id])
    ]
    assert len(matches) > 20 and not any(value in text for value, text in matches)
    assert (
        collect_by_id(
            depseudonymize(pseudonymized_df, queries.get_pseudonym_key(spark)), "text"
        )
        == original
    )
