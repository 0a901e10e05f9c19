import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assayer.llm.batches import iter_chunks
from assayer.llm.bloom import BloomFilter
from assayer.llm.columns import prefix_sums
from assayer.llm.words import (
    split_alphanumeric_lower,
    shingle_sets,
    split_on_whitespace,
)
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpora import shingles

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "\0",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
    "字",
    "😀",
    "abcdefgh",
    "z" * 31,
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(TEXTS, max_size=6), st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(row)
        for row in shingle_sets(
            split_on_whitespace(pa.array(texts, pa.string())).hashes(), width
        )
    ]
    reference_sets = [shingles(text, width) for text in texts]
    assert [[len(a & b) for a in hashed_sets] for b in hashed_sets] == [
        [len(a & b) for a in reference_sets] for b in reference_sets
    ]


def test_alphanumeric_split_lowercases_strips_punctuation_and_preserves_numbers():
    words = split_alphanumeric_lower(
        pa.array(["“ÉTÉ”—it’s 1,200.50\xa0km, 3.", "", "a。b"])
    )
    actual = [
        words.data[start : start + length].decode()
        for start, length in zip(words.starts, words.lengths)
    ]
    assert actual == ["été", "it", "s", "1,200.50", "km", "3", "a", "b"]
    assert words.offsets.tolist() == [0, 6, 6, 8]


def test_chunks_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * size for size in (4, 4, 4, 50, 0, 1)])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]


def test_prefix_sums_handle_any_array_length(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 4, 5, 8, 9, 100)]
    sums_df = make_df(
        spark, [(numbers,) for numbers in arrays], "numbers array<int>"
    ).select(prefix_sums(F.col("numbers")))
    assert collect_sorted_rows(sums_df) == [
        (np.cumsum(numbers).tolist(),) for numbers in arrays
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(22_000).select("id", F.xxhash64("id").alias("key"))
    bloom = BloomFilter.of(keys_df.where("id < 2000"), F.col("key"), 2_000)
    matched_indices = bloom.passing(keys_df.toArrow().sort_by("id")["key"].to_numpy())
    assert (
        matched_indices[:2_000].tolist() == list(range(2_000))
        and len(matched_indices) < 2_050
    )
