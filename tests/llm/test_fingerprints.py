import numpy as np
import pytest

from assayer.llm.fingerprints import Fingerprinter, as_hex, fingerprint_documents
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import documents, mutate_text, jaccard, generate_text, shingles


@pytest.mark.parametrize("bits", [1, 4, 16])
@pytest.mark.parametrize("words", [20, 2_000])
def test_jaccard_estimate_is_unbiased_even_with_sparse_bins(spark, bits, words):
    fingerprinter = Fingerprinter(bits=bits)
    texts = [generate_text(seed, words) for seed in range(150)]
    pairs = [
        (seed, text, mutate_text(text, seed, words // 20))
        for seed, text in enumerate(texts)
    ]
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    estimates = collect_sorted_rows(
        make_df(spark, pairs, "seed int, a string, b string").select("seed", similarity)
    )
    errors = [
        estimate - jaccard(shingles(a, 5), shingles(b, 5))
        for (_, estimate), (_, a, b) in zip(estimates, pairs)
    ]
    assert abs(np.mean(errors)) < 0.015 and np.std(errors) < (
        0.07 if bits == 1 else 0.045
    )


def test_unrelated_texts_have_low_similarity_even_with_single_shingle(spark):
    fingerprinter = Fingerprinter()
    pairs = [
        (f"a{seed} {generate_text(seed, size)}", f"b{seed}")
        for seed in range(100)
        for size in (0, 300)
    ]
    similarity = fingerprinter.likeness(
        fingerprinter.fingerprint("a"), fingerprinter.fingerprint("b")
    )
    estimates = [
        value
        for (value,) in collect_sorted_rows(
            make_df(spark, pairs, "a string, b string").select(similarity)
        )
    ]
    assert min(estimates) == 0 and max(estimates) < 0.1


def test_fingerprint_documents_handles_edge_cases(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  word"),
        (4, "one\tWORD"),
        (None, "one word"),
    ]
    rows += [(5, long_text), (6, f"{long_text} {generate_text(1, 100_000)}")]
    fingerprints_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", as_hex("fingerprint")
    )
    null_id, null_text, empty, blank, original, variant, half, whole = (
        fingerprint for _, fingerprint in collect_sorted_rows(fingerprints_df)
    )
    assert (
        null_text == empty == blank == "0" * 256
        and null_id == original == variant != null_text
        and half != whole
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100, bits=2)
