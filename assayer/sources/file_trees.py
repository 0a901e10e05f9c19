"""I/O for trees of small files: one raw document or Parquet file per key, or one contract file per directory.

Files are listed and read on the executors using PyArrow filesystems. Spark's built-in readers
hold the full listing on the driver and skip empty files, which audits must include.
"""

from __future__ import annotations

import itertools
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from assayer.functions.paths import extract_date_from_path
from assayer.session import (
    materialize_with_metric,
    create_single_row_df,
    register_module_by_value,
)
from assayer.sources.schemas import SCHEMAS

register_module_by_value(__name__)

_FILE_FIELDS = [("path", pa.string()), ("modified_at", pa.timestamp("us", "UTC"))]
_ENTRIES_SCHEMA = pa.schema([*_FILE_FIELDS, ("is_file", pa.bool_())])
_DOCUMENTS_SCHEMA = pa.schema([*_FILE_FIELDS, ("body", pa.string())])

# Number of directory levels listed breadth-first across all tasks before the rest is listed recursively.
_PARALLEL_LISTING_DEPTH = 3
_DOCUMENTS_PER_BATCH = 256
_ENTRIES_PER_TASK = 2_000

_VISIBLE_PARQUET_PATTERN = r"(?s)^(?!.*/[._]).*\.parquet\z"


def read_documents(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return ``path`` (relative to ``root``), ``modified_at`` and ``body`` for each file whose path matches a regex."""
    files_df = _list_files(spark, str(root), pattern)
    return files_df.mapInArrow(
        partial(_read_files, root=str(root)), from_arrow_schema(_DOCUMENTS_SCHEMA)
    )


def write_documents(documents_df: DataFrame, root: str) -> int:
    """Write each ``(path, body)`` row as a file under the new directory ``root``. Paths must be unique."""
    return _write_tree(documents_df.toDF("path", "body"), str(root), _write_text_files)


def read_bronze_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each JSON file under ``root``, the parent directory of ``bronze/``, as a bronze object."""
    return read_documents(spark, root, r"\.json\z").toDF(
        "object_path", "landed_at", "body"
    )


def read_silver_tree(
    spark: SparkSession, root: str, days: Iterable[date] | None = None
) -> DataFrame:
    """Read the Parquet files under ``<root>/silver/``, using the key values stored in the files.

    If ``days`` is given, partitions for other dates are pruned.
    """
    partition_date = extract_date_from_path("path", "as_of_date")
    path_filter = (
        True
        if days is None
        else partition_date.isNull() | partition_date.isin(list(days))
    )
    files_df = _list_files(
        spark, str(root), _VISIBLE_PARQUET_PATTERN, "silver", path_filter
    )
    schema = StructType.fromDDL(SCHEMAS["silver_rows"])
    return files_df.mapInArrow(
        partial(_read_parquet_files, root=str(root), schema=to_arrow_schema(schema)),
        schema,
    )


def write_silver_tree(silver_df: DataFrame, root: str) -> int:
    """Write each silver row to the Parquet file given by its ``file_path``, under the new directory ``root``."""
    output_df = silver_df.to(
        StructType.fromDDL(SCHEMAS["silver_rows"])
    ).withColumnRenamed("file_path", "path")
    return _write_tree(output_df, str(root), _write_parquet_files)


def _list_files(
    spark: SparkSession,
    root: str,
    pattern: str,
    subdir: str = "",
    path_filter: Column | bool = True,
) -> DataFrame:
    """List matching files under ``subdir``, scaling the task count to the number of entries at each level."""
    entries_df = create_single_row_df(
        spark, path=subdir, modified_at=F.lit(None).cast("timestamp"), is_file=False
    )
    entry_filter = F.lit(path_filter) & (
        ~F.col("is_file") | F.col("path").rlike(pattern)
    )
    for recursive in [False] * _PARALLEL_LISTING_DEPTH + [True]:
        listing_df = entries_df.mapInArrow(
            partial(_list_folders, root=root, recursive=recursive),
            from_arrow_schema(_ENTRIES_SCHEMA),
        )
        materialized_df, count = materialize_with_metric(
            listing_df.where(entry_filter), F.count("*")
        )
        entries_df = materialized_df.repartition(
            max(count // _ENTRIES_PER_TASK, spark.sparkContext.defaultParallelism),
            "path",
        )
    return entries_df.where("is_file").drop("is_file")


def _write_tree(df: DataFrame, root: str, write_files: Callable) -> int:
    fs, base_path = _resolve_filesystem(root)
    if fs.get_file_info(base_path).type != pyarrow.fs.FileType.NotFound:
        raise FileExistsError(root)
    fs.create_dir(base_path)
    num_partitions = max(
        df.count() // _ENTRIES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned_df = df.repartition(num_partitions, "path").sortWithinPartitions("path")
    return partitioned_df.mapInArrow(
        partial(write_files, root=root), "path string"
    ).count()


def _resolve_filesystem(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    location = (
        root.rstrip("/") if re.match(r"[a-z0-9]+:/", root) else posixpath.abspath(root)
    )
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))


def _list_folders(
    chunks: Iterator[pa.RecordBatch], root: str, recursive: bool
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    for chunk in chunks:
        yield chunk.filter(chunk.column("is_file")).cast(_ENTRIES_SCHEMA)
        for folder in (
            entry["path"] for entry in chunk.to_pylist() if not entry["is_file"]
        ):
            file_infos = fs.get_file_info(
                pyarrow.fs.FileSelector(
                    f"{base_path}/{folder}".rstrip("/"), recursive=recursive
                )
            )
            entries = (
                {
                    "path": info.path.removeprefix(f"{base_path}/"),
                    "modified_at": info.mtime,
                    "is_file": info.is_file,
                }
                for info in file_infos
            )
            while entry_batch := list(itertools.islice(entries, _ENTRIES_PER_TASK)):
                yield pa.RecordBatch.from_pylist(entry_batch, _ENTRIES_SCHEMA)


def _read_files(
    chunks: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)

    def read_text(path: str) -> str:
        with fs.open_input_stream(f"{base_path}/{path}") as stream:
            return stream.read().decode("utf-8", errors="replace")

    for chunk in chunks:
        for start in range(0, len(chunk), _DOCUMENTS_PER_BATCH):
            files = chunk.slice(start, _DOCUMENTS_PER_BATCH).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{**file, "body": read_text(file["path"])} for file in files],
                _DOCUMENTS_SCHEMA,
            )


def _read_parquet_files(
    chunks: Iterator[pa.RecordBatch], root: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    for path in itertools.chain.from_iterable(
        chunk["path"].to_pylist() for chunk in chunks
    ):
        with pq.ParquetFile(
            f"{base_path}/{path}", filesystem=fs, coerce_int96_timestamp_unit="us"
        ) as parquet_file:
            for batch in parquet_file.iter_batches(use_threads=False):
                columns_by_name = dict(
                    zip(batch.schema.names, batch.columns),
                    file_path=pa.repeat(path, len(batch)),
                )
                columns = [
                    columns_by_name.get(field.name, pa.nulls(len(batch))).cast(
                        field.type, safe=False
                    )
                    for field in schema
                ]
                yield pa.record_batch(columns, schema)


def _write_text_files(
    chunks: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    for chunk in chunks:
        for document in chunk.to_pylist():
            with _open_output_stream(fs, base_path, document["path"]) as stream:
                stream.write(document["body"].encode())
        yield chunk.select(["path"])


def _write_parquet_files(
    chunks: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(root)
    for path, batches in itertools.groupby(
        _split_by_path(chunks), key=lambda batch: batch["path"][0].as_py()
    ):
        first_batch = next(batches)
        with _open_output_stream(fs, base_path, path) as stream, pq.ParquetWriter(
            stream, first_batch.drop_columns("path").schema
        ) as writer:
            for batch in itertools.chain([first_batch], batches):
                writer.write_batch(batch.drop_columns("path"))
        yield first_batch.select(["path"]).slice(0, 1)


def _split_by_path(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        run_ends = pc.run_end_encode(chunk["path"]).run_ends.to_pylist()
        yield from (
            chunk[start:end] for start, end in itertools.pairwise([0, *run_ends])
        )


def _open_output_stream(
    fs: pyarrow.fs.FileSystem, base_path: str, path: str
) -> pa.NativeFile:
    if ".." in path.split("/"):
        raise ValueError(f"The path {path!r} would leave {base_path}")
    fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
    return fs.open_output_stream(f"{base_path}/{path}")
