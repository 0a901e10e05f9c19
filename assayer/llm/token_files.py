"""Write a corpus as a single entropy-coded stream of token ids, and read it back.

A token directory contains three Parquet tables:

    frequencies  the token frequency table shared by all blocks, computed over the whole corpus
    blocks       independent :mod:`rans` blocks and their document metadata, in ascending ``doc_id`` order
    shards       the stream offset of each block file; written last, so it also serves as the completion marker
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayer.llm import rans
from assayer.llm.batches import RaggedArray, iter_chunks, use_small_batches
from assayer.llm.tokenizing import TextEncoder, unpack_ids
from assayer.session import materialize, release_materialized

BLOCK_TOKENS = 2_000_000

_FREQUENCIES_SCHEMA = "token_id long, frequency long"
_BLOCKS_SCHEMA = "shard int, start_in_shard long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
_SHARDS_SCHEMA = "shard int, shard_start long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"

# Rows can be megabytes in size and rarely compress or repeat. Small row groups limit writer and reader memory.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_files(
    docs: DataFrame, path: str, encoder: TextEncoder, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Tokenize each text in full and write the ids to ``path``, a new directory accessible to all executors.

    A null or empty text produces only the end token. Documents are never split across blocks, so a block can
    exceed ``block_tokens``. Null ``doc_id`` values sort first. Duplicate rows are kept, and rows with the same
    ``doc_id`` are ordered by a hash of their tokens. Empty input produces a directory with no blocks.
    """
    spark = docs.sparkSession
    tokenized = docs.select(
        F.col("doc_id").cast("long"), encoder.column(spark).alias("ids")
    )
    # The row id lets range partitioning spread identical rows across multiple files.
    with_sort_keys = tokenized.withColumns(
        {"tie": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    with use_small_batches(spark):
        encoded = materialize(
            with_sort_keys, options={"compression": "zstd", **_LARGE_ROW_WRITE_OPTIONS}
        )
        table = rans.FrequencyTable.from_counts(_count_tokens(encoded, encoder))
    frequencies = {
        "token_id": np.arange(encoder.vocabulary_size),
        "frequency": table.frequencies.view(np.int64),
    }
    spark.createDataFrame(pa.table(frequencies)).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )

    sort_cols = ["doc_id", "tie", "row"]
    ordered = encoded.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    encode = partial(
        _encode_blocks, table=table, dtype=encoder.dtype, block_tokens=block_tokens
    )
    blocks = ordered.select(
        F.spark_partition_id().alias("shard"), "doc_id", "ids"
    ).mapInArrow(encode, _BLOCKS_SCHEMA)
    with use_small_batches(spark):
        blocks.write.options(compression="none", **_LARGE_ROW_WRITE_OPTIONS).parquet(
            f"{path}/blocks"
        )
    release_materialized(encoded)

    # The unpartitioned window is safe because there is only one row per file.
    sizes = (
        _read(spark, path, "blocks", _BLOCKS_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    with_ids: bool = True,
    starting_in: range = range(2**63 - 1),
) -> DataFrame:
    """Decode blocks in parallel into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` per document.

    ``start`` is the document's token offset in the stream, and the checksum comes from :func:`rans.checksum`.
    ``starting_in`` filters documents by start offset, so a reader can resume or read only its own range;
    decoding then begins at the nearest checkpoint. A corrupt block fails the read.
    """
    frequencies = (
        _read(spark, path, "frequencies", _FREQUENCIES_SCHEMA)
        .toArrow()
        .sort_by("token_id")
    )
    table = rans.FrequencyTable(frequencies["frequency"].to_numpy())
    shards = F.broadcast(_read(spark, path, "shards", _SHARDS_SCHEMA))
    start = F.col("shard_start") + F.col("start_in_shard")
    blocks = (
        _read(spark, path, "blocks", _BLOCKS_SCHEMA)
        .join(shards, "shard")
        .where(
            (start < starting_in.stop) & (start + F.col("n_tokens") > starting_in.start)
        )
        .select(start.alias("start"), "doc_ids", "lengths", "block")
    )
    decode = partial(
        _decode_blocks, table=table, with_ids=with_ids, starting_in=starting_in
    )
    return blocks.mapInArrow(
        decode, _DOCUMENTS_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _read(spark: SparkSession, path: str, table_name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table_name}")


def _count_tokens(encoded: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Count occurrences of each token id. Each task's output and the collected result have one row per id."""
    vocabulary_size = encoder.vocabulary_size
    dtype = encoder.dtype

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for chunk in iter_chunks(batch["ids"]):
                local_counts += np.bincount(
                    unpack_ids(batch["ids"][chunk], dtype).values,
                    minlength=vocabulary_size,
                )
        yield pa.record_batch(
            {
                "token_id": np.flatnonzero(local_counts),
                "seen": local_counts[local_counts > 0],
            }
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "token_id long, seen long"
    )
    totals = (
        partial_counts.groupBy("token_id").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["seen"].to_numpy()
    return counts


def _encode_blocks(
    batches: Iterator[pa.RecordBatch],
    table: rans.FrequencyTable,
    dtype: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    start = 0
    for rows in _group_into_blocks(batches, block_tokens * dtype.itemsize):
        shards, doc_ids, packed = zip(*rows)
        ids = np.frombuffer(b"".join(packed), dtype)
        yield pa.record_batch(
            {
                "shard": pa.array(shards[:1], pa.int32()),
                "start_in_shard": [start],
                "n_tokens": [len(ids)],
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": [[len(row) // dtype.itemsize for row in packed]],
                "block": [rans.encode(ids, table)],
            }
        )
        start += len(ids)


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunks(batch["ids"]):
            for row in zip(*batch[chunk].to_pydict().values()):
                rows.append(row)
                buffered_bytes += len(row[-1])
                if buffered_bytes >= block_bytes:
                    yield rows
                    rows, buffered_bytes = [], 0
    if rows:
        yield rows


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
    table: rans.FrequencyTable,
    with_ids: bool,
    starting_in: range,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_start, doc_ids, lengths, block in zip(*batch.columns):
            offsets = np.cumsum([0, *lengths.as_py()])
            starts = block_start.as_py() + offsets[:-1]
            first, end = np.searchsorted(
                starts, [starting_in.start, starting_in.stop]
            ).tolist()
            decoded = rans.decode(
                block.as_py(), table, int(offsets[first]), int(offsets[end])
            )
            ids = RaggedArray(decoded, offsets[first : end + 1] - offsets[first])
            documents = {
                "doc_id": doc_ids.values[first:end],
                "start": starts[first:end],
                "n_tokens": ids.sizes(),
                "ids_crc32": pa.array([rans.checksum(row) for row in ids], pa.int64()),
            }
            yield pa.record_batch(
                documents | ({"ids": ids.to_arrow()} if with_ids else {})
            )
