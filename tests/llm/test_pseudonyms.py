"""All personal values here are made up for the tests."""

import re
from datetime import date, datetime

import pytest

from assayer.llm.feistel import Permuter
from assayer.llm.pseudonyms import pseudonymize
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text

KEY = b"made up for the tests"
PII_VALUES = [
    ("email", "Zoë.Doe7@mail.example.com"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111 1111 1111 1111"),
    ("account", "4111111111111112"),
    ("ssn", "123-45-6789"),
    ("ip", "192.0.2.17"),
    ("date", "1987-02-28"),
    ("date", "02/28/1987"),
]


def shape(text):
    return [
        (
            "9"
            if char.isdigit()
            else "A" if char.isupper() else "a" if char.isalpha() else char
        )
        for char in text
    ]


def pseudonymize_texts(spark, texts, key=KEY):
    return [
        text
        for _, text in collect_sorted_rows(
            pseudonymize(documents(spark, texts), key), "doc_id", "text"
        )
    ]


@pytest.mark.parametrize("bound", [2, 3, 10, 17, 256, 1_000])
def test_permutation_is_bijective_and_reversible_with_no_fixed_points(bound):
    permuted = [Permuter(KEY).number(value, bound, "test") for value in range(bound)]
    assert sorted(permuted) == list(range(bound)) and all(
        output != value for value, output in enumerate(permuted)
    )
    assert [
        Permuter(KEY, -1).number(output, bound, "test") for output in permuted
    ] == list(range(bound))


def test_pseudonyms_are_format_preserving_valid_and_reversible(spark):
    text = "😀 " + ", then\n".join(value for _, value in PII_VALUES) + "."
    pseudonymized_df = pseudonymize(documents(spark, [text]), KEY)
    row = pseudonymized_df.first()
    assert [
        (span.kind, text[span.start : span.end]) for span in row.spans
    ] == PII_VALUES
    assert shape(row.text) == shape(text) and not any(
        value in row.text for _, value in PII_VALUES
    )
    restored = pseudonymize(pseudonymized_df, KEY, reverse=True).first()
    assert (restored.text, restored.spans) == (text, row.spans)


def test_pseudonyms_are_consistent_across_documents_and_formats_for_same_key(spark):
    cards = ["4111111111111111", "4111-1111-1111-1111"]
    other_values = [
        "A@B.example",
        "a@b.example",
        "+1 202 555 0143",
        "202-555-0143",
        "1987-02-28",
        "February 28, 1987",
    ]
    (
        card,
        dashed_card,
        upper_email,
        lower_email,
        intl_phone,
        national_phone,
        iso_date,
        long_date,
    ) = pseudonymize_texts(spark, cards + other_values)
    assert (
        card == dashed_card.replace("-", "")
        and upper_email.lower() == lower_email
        and intl_phone == "+1 " + national_phone.replace("-", " ")
    )
    assert (
        date.fromisoformat(iso_date)
        == datetime.strptime(long_date, "%B %d, %Y").date()
        != date(1987, 2, 28)
    )
    assert pseudonymize_texts(spark, cards[:1], b"another made-up key") != [card]


def test_invalid_values_are_unchanged(spark):
    texts = [
        "2023-02-30",
        "256.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "GB83 WEST 1234 5698 7654 32",
        "12345",
        "a@b",
    ]
    texts += ["ab4111111111111111cd", "3.1415926535897932"]
    assert pseudonymize_texts(spark, texts) == texts


def test_pseudonymize_handles_edge_cases(spark):
    long_text = f"{generate_text(0, 100_000)} {'9' * 50_000} {'a' * 50_000}@ 192.0.2.17"
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "192.0.2.17"),
        (None, "192.0.2.17"),
    ]
    ip_row, duplicate_row, null_row, empty_row, long_row = collect_sorted_rows(
        pseudonymize(documents(spark, rows), KEY)
    )
    assert ip_row == duplicate_row and re.fullmatch(r"\d{3}\.\d\.\d\.\d\d", ip_row[1])
    assert (null_row, empty_row) == ((1, None, 0, []), (2, "", 0, []))
    assert long_row[1] == long_text.replace("192.0.2.17", ip_row[1])
    assert pseudonymize(documents(spark, []), KEY).isEmpty()
    with pytest.raises(ValueError, match="key"):
        pseudonymize(documents(spark, []), b"")
