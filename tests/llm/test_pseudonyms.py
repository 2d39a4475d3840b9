"""All personal data here is made up for the tests."""

import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketbars.llm.feistel import field, permute
from marketbars.llm.pseudonyms import replace_personal_data, with_pseudonyms
from tests.llm.made_up import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.plans import get_physical_plan

PII_KIND_BY_VALUE = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "9792 0000 0000 0003": "card",
    "1000000000000008": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "219-09-9999": "social_security",
    "899-99-0001": "social_security",
    "+1 (316) 555-0121": "phone",
    "316.555.0121": "phone",
    "+1 (116) 555-0121": "phone",
    "+44 20 7946 0958": "international_phone",
    "192.0.2.17": "ipv4",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "Jo.doe+7@mail.example.com": "email",
}
NON_ASCII_EMAIL_PATTERNS = {
    "rené@bücher.example": "[a-z]{3}[ß-ö]",
    "Ольга@example.com": "[Ѐ-Я][а-џ]{4}",
}
INVALID_PII_VALUES = [
    "4111111111111112",
    "1700000000004",
    "GB83WEST12345698765432",
    "666-12-3456",
    "123-00-4567",
    "300.1.1.1",
    "1.2.3.4.5",
    "2023-02-29",
    "1899-12-31",
    "0.4111111111111111",
    "x4111111111111111",
    "version 2.0",
]
SAMPLE_DATES = [
    str(date(1900, 1, 1) + timedelta(days)) for days in (*range(0, 73049, 37), 73048)
]
ADJACENT_PII_VALUES = [
    "+1 (316) 555-0121",
    "4111111111111111",
    "192.0.2.17",
    "Jo.doe+7@mail.example.com",
    "2024-02-29",
]
TEXT_WITH_PII = f"{LONG_TEXT} ({' '.join(ADJACENT_PII_VALUES)}T10:30)."
CARD_NUMBER = "4111 1111 1111 1111"
ADJACENT_NUMBER_TEMPLATES = [
    "until 2025 {0}",
    "{0} 1225",
    "2025 0042 {0} 1225.",
    "{0} {0}",
    "2025 {0} {1}",
    "{0} {1}",
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


@pytest.fixture(scope="module")
def results(spark):
    adjacent_cases = (
        layout.format(CARD_NUMBER, "2024-02-29") for layout in ADJACENT_NUMBER_TEMPLATES
    )
    texts = [
        *PII_KIND_BY_VALUE,
        *NON_ASCII_EMAIL_PATTERNS,
        *INVALID_PII_VALUES,
        *SAMPLE_DATES,
        *adjacent_cases,
        TEXT_WITH_PII,
    ]
    return {
        texts[row.doc_id]: row
        for row in with_pseudonyms(
            documents(spark, enumerate(texts)), "test key"
        ).collect()
    }


def test_feistel_network_produces_different_permutation_per_key(spark):
    id_col = F.col("id")
    fields = F.array(
        field(id_col % 7 + 3, 3, 9),
        field(id_col % 10, 0, 9),
        field(id_col % 3 + 100, 100, 102),
    )
    rows = (
        spark.range(210)
        .select(fields["value"], *(permute(fields, F.lit(key)) for key in "ab"))
        .collect()
    )
    original, permuted_a, permuted_b = (list(column) for column in zip(*rows))
    assert sorted(permuted_a) == sorted(permuted_b) == sorted(original)
    assert sum(a == b or a == c for a, b, c in rows) < 10


@pytest.mark.parametrize("value", PII_KIND_BY_VALUE)
def test_replaces_value_and_preserves_format(results, value):
    row = results[value]
    assert row.text != value
    assert (shape(row.text), row.pseudonyms) == (
        shape(value),
        [PII_KIND_BY_VALUE[value]],
    )


@pytest.mark.parametrize("address", NON_ASCII_EMAIL_PATTERNS)
def test_non_ascii_email_pseudonym_preserves_alphabet(results, address):
    row = results[address]
    assert row.text != address and row.pseudonyms == ["email"]
    assert re.fullmatch(
        f"{NON_ASCII_EMAIL_PATTERNS[address]}@{address.partition('@')[2]}", row.text
    )


@pytest.mark.parametrize("value", INVALID_PII_VALUES)
def test_invalid_values_are_unchanged(results, value):
    assert (results[value].text, results[value].pseudonyms) == (value, [])


@pytest.mark.parametrize("layout", ADJACENT_NUMBER_TEMPLATES)
def test_adjacent_digit_groups_do_not_affect_card_pseudonym(results, layout):
    expected = layout.format(results[CARD_NUMBER].text, results["2024-02-29"].text)
    assert results[layout.format(CARD_NUMBER, "2024-02-29")].text == expected


def test_invalid_match_does_not_hide_overlapping_valid_value(spark):
    values = [
        CARD_NUMBER,
        "5500 0000 0000 0004",
        "4111-1111-1111-1111",
        "BE68 5390 0754 7034",
        "NO93 8601 1117 947",
    ]
    kinds_by_layout = {
        "2025 {0} {1}": ["card", "card"],
        "2025-{2}": ["card"],
        "2025-0042-{2}-{2}-1225": ["card", "card"],
        "2025 {0} 0042 " * 300: ["card"] * 300,
        "{3} 100 EUR": ["iban"],
        "{3} 2025 0042 7": ["iban"],
        "{3} {3} {0} {4} 12": ["iban", "iban", "card", "iban"],
        "BE69 5390 0754 7034 100 EUR": [],
        "2025 4111 1111 1111 1112": [],
    }
    texts = [*values, *(layout.format(*values) for layout in kinds_by_layout)]
    rows = sorted(
        with_pseudonyms(documents(spark, enumerate(texts)), "test key").collect()
    )
    standalone_pseudonyms = [row.text for row in rows[: len(values)]]
    assert not set(standalone_pseudonyms) & set(values)
    expected = [
        (layout.format(*standalone_pseudonyms), kinds)
        for layout, kinds in kinds_by_layout.items()
    ]
    assert [(row.text, row.pseudonyms) for row in rows[len(values) :]] == expected


def test_pseudonyms_are_valid(results):
    for card in ("4111111111111111", "3782-822463-10005"):
        reversed_digits = map(int, reversed(extract_digits(results[card].text)))
        assert (
            sum(
                sum(divmod(digit << index % 2, 10))
                for index, digit in enumerate(reversed_digits)
            )
            % 10
            == 0
        )
    iban = results["GB82WEST12345698765432"].text
    assert (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
    assert ipaddress.ip_address(results["192.0.2.17"].text)
    date_pseudonyms = {date.fromisoformat(results[day].text) for day in SAMPLE_DATES}
    assert len(date_pseudonyms) == len(SAMPLE_DATES) and all(
        1900 <= day.year <= 2099 for day in date_pseudonyms
    )


def test_pseudonyms_are_consistent_across_formats_and_documents(results):
    assert (
        extract_digits(results["4111 1111 1111 1111"].text)
        == results["4111111111111111"].text
    )
    assert (
        results["GB82 WEST 1234 5698 7654 32"].text.replace(" ", "")
        == results["GB82WEST12345698765432"].text
    )
    assert extract_digits(results["+1 (316) 555-0121"].text) == "1" + extract_digits(
        results["316.555.0121"].text
    )
    date_formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(results[day].text, fmt)
                for day, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert (
        results[TEXT_WITH_PII].text
        == f"{LONG_TEXT} ({' '.join(results[value].text for value in ADJACENT_PII_VALUES)}T10:30)."
    )


def test_preserves_edge_case_rows_and_extra_columns_and_plan_is_projection_only(spark):
    docs = documents(spark, EDGE_CASE_ROWS, clashing=True)
    result_df = replace_personal_data(docs, "test key")
    assert result_df.columns == docs.columns and result_df.collect() == docs.collect()
    assert not re.search("Exchange|Join|Python", get_physical_plan(result_df))
    assert [row.pseudonyms for row in with_pseudonyms(docs, "test key").collect()] == [
        []
    ] * len(EDGE_CASE_ROWS)
    assert replace_personal_data(documents(spark, []), "test key").collect() == []


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        with_pseudonyms(documents(spark, []), "")
