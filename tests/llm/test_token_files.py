import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from assayer.llm import rans, tokenizing
from assayer.llm.token_files import read_token_files, write_token_files
from assayer.llm.tokenizing import TextEncoder, load_default_encoder, unpack_ids
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, generate_text

EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x0b",
    "\x1f",
    "\xa0",
    " ",
    "́",
    "'s",
    "'",
    "Σ",
    "İ",
    "1",
    ".",
    "<|endoftext|>",
    "word",
]
EDGE_CASE_FRAGMENTS += ["\0", "x" * 23]


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encoder():
    return load_default_encoder()


def generate_skewed_ids(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    return ids, rans.FrequencyTable.from_counts(np.bincount(ids, minlength=70_000))


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoder, library, texts):
    actual = unpack_ids(encoder.encode(pa.array(texts, pa.string())), encoder.dtype)
    assert [ids.tolist() for ids in actual] == [
        [*library.encode(t, add_special_tokens=False).ids, 1] for t in texts
    ]


def test_ids_match_reference_with_full_cache_and_whitespace_preserving_tokenizer(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 64)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        encoder = TextEncoder(get_vocabulary_path(name), 70_000)
        reference_tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
        for text in (f" {generate_text(seed % 3, 500)}\n\n" for seed in range(7)):
            actual = unpack_ids(encoder.encode(pa.array([text])), encoder.dtype).values
            assert actual.tolist() == [
                *reference_tokenizer.encode(text, add_special_tokens=False).ids,
                70_000,
            ]


@pytest.mark.parametrize("count", [0, 1, 15, 16, 17, 127, 128, 129, 5_000])
def test_blocks_round_trip_in_full_and_from_any_checkpoint(count):
    ids, table = generate_skewed_ids(count)
    block = rans.encode(ids, table, max_lanes=8, steps=16)
    for start, stop in [
        (0, count),
        (count // 3, count // 2),
        (count // 2, count),
        (count, count),
    ]:
        assert (
            rans.decode(block, table, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_block_with_single_repeated_id_round_trips():
    table = rans.FrequencyTable.from_counts(np.array([0, 900, 0]))
    assert (
        rans.decode(rans.encode(np.ones(900, int), table), table).tolist() == [1] * 900
    )


def test_compressed_size_is_close_to_entropy_bound():
    ids, table = generate_skewed_ids(500_000)
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert entropy_bytes < len(rans.encode(ids, table)) < 1.03 * entropy_bytes


def test_corruption_is_detected_and_other_segments_remain_readable():
    ids, table = generate_skewed_ids(5_000)
    block = rans.encode(ids, table, max_lanes=8, steps=16)
    corrupt_block = block[:-200] + bytes([block[-200] ^ 0x40]) * 4 + block[-196:]
    for payload, decode_table in [
        (corrupt_block, table),
        (block[:-400], table),
        (block[:9], table),
        (block, generate_skewed_ids(99)[1]),
    ]:
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(payload, decode_table)
    assert rans.decode(corrupt_block, table, 0, 4_000).tolist() == ids[:4_000].tolist()


def test_token_files_round_trip_all_rows_in_doc_id_order(
    spark, tmp_path, library, uncoalesced
):
    rows = [(i * 7 % 101 - 20, generate_text(i, i)) for i in range(100)]
    rows += [
        (200, None),
        (201, ""),
        (202, generate_text(0, 80_000)),
        (None, "no id"),
        *[(203, "the same row")] * 60,
    ]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, rows), output_dir, load_default_encoder(), block_tokens=700
    )

    expected, offset = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append(
            (
                doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        offset += len(ids)
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected
    offset_range = range(expected[30][1] + 1, expected[70][1] + 1)
    assert (
        collect_sorted_rows(
            read_token_files(spark, output_dir, starting_in=offset_range)
        )
        == expected[31:71]
    )

    files = sorted(Path(output_dir, "blocks").glob("*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 4 and stored_doc_ids == [row[0] for row in expected]


def test_empty_input_writes_empty_stream_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    write_token_files(documents(spark, []), str(tmp_path), load_default_encoder())
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, ["text"]), str(tmp_path), load_default_encoder()
        )
