import re

import pytest

from assayer.llm import licenses
from assayer.llm.license_notices import NOTICES, Notice
from assayer.llm.licenses import BandingConfig, scan_licenses
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, mutate_text, generate_text, runs_python


def extract_trigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_each_notice_matches_only_its_license_at_every_alignment(spark):
    cases = [(notice, offset) for notice in NOTICES for offset in range(4)]
    texts = [
        f"{generate_text(offset, 20 + offset)}\n{notice.text.upper()}. {generate_text(1, 9)}"
        for notice, offset in cases
    ]
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, texts)),
        "doc_id",
        "license",
        "containment",
        "first_word",
    )
    assert actual == [
        (doc_id, notice.license, 1.0, 20 + offset)
        for doc_id, (notice, offset) in enumerate(cases)
    ]


def test_containment_of_edited_notices_matches_brute_force(spark):
    notices = [
        Notice(f"terms {size}", f"terms {size}", generate_text(size, size))
        for size in (12, 25, 60, 200)
    ]
    texts = [
        f"{generate_text(seed, seed + 3)} {mutate_text(notice.text, seed, seed * len(notice.text) // 900)} {generate_text(-seed, 30)}"
        for notice in notices
        for seed in range(1, 20)
    ]
    containment_rows = [
        (
            doc_id,
            notice.license,
            len(extract_trigrams(text) & extract_trigrams(notice.text))
            / len(extract_trigrams(notice.text)),
        )
        for doc_id, text in enumerate(texts)
        for notice in notices
    ]
    expected = sorted(row for row in containment_rows if row[2] >= 0.8)
    assert (
        20 < len(expected) < len(texts)
        and min(containment for *_, containment in expected) < 0.85
    )
    assert (
        collect_sorted_rows(
            scan_licenses(documents(spark, texts), notices),
            "doc_id",
            "license",
            "containment",
        )
        == expected
    )


def test_handles_edge_cases_and_scattered_fragments_without_python_udfs(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = licenses.materialize
    monkeypatch.setattr(
        licenses,
        "materialize",
        lambda df: original_materialize(materialized_dfs.append(df) or df),
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "all rights"),
        (4, f"{generate_text(0, 60_000)} All rights reserved."),
        (5, "Released under the MIT License. " * 500),
        (5, "Released under the MIT License. " * 500),
        (6, f"under the MIT {generate_text(1, 50)} the MIT license"),
        (7, "under the MIT"),
        (7, "see the MIT license"),
        (None, "CC BY-SA 4.0, or the Apache License, Version 2.0"),
    ]
    matches_df = scan_licenses(documents(spark, rows))
    assert collect_sorted_rows(matches_df) == [
        (None, "Apache-2.0", 1.0, 7, 12),
        (None, "CC-BY-SA-4.0", 1.0, 0, 5),
        (4, "all-rights-reserved", 1.0, 60_000, 60_003),
        (5, "MIT", 1.0, 1, 5),
    ]
    assert not any(map(runs_python, [matches_df, *materialized_dfs]))


def test_empty_input_returns_no_licenses(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_uses_fewest_bands_that_meet_target_probability():
    banding = BandingConfig(similarity=0.6, probability=0.9999, rows=3)
    assert (1 - 0.6**3) ** banding.bands <= 0.0001 < (1 - 0.6**3) ** (banding.bands - 1)


@pytest.mark.parametrize(
    "text", ["too short", "x " * licenses.MAX_NOTICE_CHARACTERS], ids=["short", "long"]
)
def test_rejects_notices_with_invalid_length(spark, text):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [Notice("a", "a", text)])
