"""Versioned, date-partitioned Parquet tables with atomic publishing.

Overwriting partitions in place exposes partial loads to readers, and loses a date's other coins if the job
fails midway. Instead, Spark writes each batch to a new directory, and a small numbered manifest lists the
directories that make up the table::

    <root>/data/write_id=<id>/<day column>=<day>/part-*.parquet
    <root>/versions/<number>/record.json

Files are never modified or deleted once written. Manifests and listings scale with the number of dates
and writes, not with the row count.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from assayer.session import create_single_row_df
from assayer.sources.files import RECORD_FILE, HadoopFileStore

VERSIONS_DIR = "versions"
PART_COLUMN = "stored_in"
_WRITE_ID_COLUMN = "write_id"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionDate = date | None


class ConcurrentPublish(RuntimeError):
    """Another writer published after this draft's table was opened. Reopen the table and retry the change."""


class Part(NamedTuple):
    """One write's date partition directory, or a single ``file`` in it once a sibling file has been replaced.

    ``day`` is None for the null partition and for unpartitioned tables.
    """

    write_id: str
    day: PartitionDate
    file: str = ""

    @property
    def folder(self) -> Part:
        return self._replace(file="")


@dataclass(frozen=True)
class Table:
    """An immutable set of parts: a published version, a subset of one, or an unpublished draft based on one.

    ``notes`` holds small metadata values that are published atomically with the data.
    """

    spark: SparkSession
    files: HadoopFileStore
    schema: StructType
    day_column: str | None = None
    version: int = 0
    parts: frozenset[Part] = frozenset()
    notes: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        schema: str = "",
        day_column: str | None = None,
    ) -> Table:
        """Open the latest version, or an empty table with the given schema and partitioning if none is published."""
        store = HadoopFileStore(spark, root)
        latest_version = store.last_number(VERSIONS_DIR)
        initial_schema = (
            StructType.fromDDL(schema)
            if schema and not latest_version
            else StructType()
        )
        table = cls(spark, store, initial_schema, day_column)
        return table.at_version(latest_version) if latest_version else table

    def at_version(self, version: int) -> Table:
        """Return this table as of a published version."""
        return replace(
            self.restore(self.files.read_record(f"{VERSIONS_DIR}/{version}")),
            version=version,
        )

    @property
    def days(self) -> set[PartitionDate]:
        """The partition dates that contain rows."""
        return {part.day for part in self.parts}

    @property
    def newest_day(self) -> PartitionDate:
        """The latest partition date, determined from metadata without a scan."""
        return max(self.days - {None}, default=None)

    def read(self, dates: Iterable[PartitionDate] | None = None) -> DataFrame:
        """Read all rows, or only the given dates. Other partitions are pruned before file listing."""
        return (self if dates is None else self.only(dates))._scan().to(self.schema)

    def read_marking(self, batch: Table, flag_column: str) -> DataFrame:
        """Read all rows, adding a boolean ``flag_column`` that is true for rows from ``batch``."""
        is_from_batch = F.col(_WRITE_ID_COLUMN).isin(
            sorted({part.write_id for part in batch.parts})
        )
        return self._scan().select(*self.schema.names, is_from_batch.alias(flag_column))

    def only(self, dates: Iterable[PartitionDate]) -> Table:
        """Select the parts for the given partition dates."""
        selected_dates = set(dates)
        return replace(
            self,
            parts=frozenset(part for part in self.parts if part.day in selected_dates),
        )

    def holding(self, df: DataFrame, key_columns: Sequence[str]) -> Table:
        """Select the files that contain any key in ``df``, scanning only the key columns."""
        if not self.parts:
            return self
        return self.located_at(
            self.read_located().join(
                df.select(*key_columns).distinct(), list(key_columns), "left_semi"
            )
        )

    def read_located(self) -> DataFrame:
        """Read all rows, adding each row's source file as ``PART_COLUMN``. The table must not be empty."""
        part = F.struct(
            _WRITE_ID_COLUMN, self.day_column or F.lit(None), "_metadata.file_name"
        )
        return self._scan().select(*self.schema.names, part.alias(PART_COLUMN))

    def located_at(self, df: DataFrame) -> Table:
        """Select the source files of the rows in ``df``, which must come from :meth:`read_located`."""
        return replace(
            self,
            parts=frozenset(
                Part(*row) for row in df.select(f"{PART_COLUMN}.*").distinct().collect()
            ),
        )

    def stage(self, df: DataFrame) -> Table:
        """Write ``df`` without making it visible to readers, and return a draft containing only those rows."""
        write_id = uuid.uuid4().hex
        write_dir = f"data/{_WRITE_ID_COLUMN}={write_id}"
        if self.day_column is None:
            df.write.parquet(f"{self.files.root}/{write_dir}")
        else:
            # Rebalancing coalesces small partitions and splits large ones, spreading a skewed date across tasks.
            rebalanced_df = df.hint("rebalance", self.day_column)
            clustered_df = rebalanced_df.sortWithinPartitions(
                self.day_column, df.columns[0]
            )
            clustered_df.write.partitionBy(self.day_column).parquet(
                f"{self.files.root}/{write_dir}"
            )
        return replace(
            self, schema=df.schema.toNullable(), parts=self._folders_of(write_id)
        )

    def plus(self, batch: Table) -> Table:
        """Return a draft that appends a staged batch's parts and uses the batch's schema."""
        return replace(self, schema=batch.schema, parts=self.parts | batch.parts)

    def minus(self, selection: Table) -> Table:
        """Return a draft that excludes the parts in ``selection``."""
        affected_dirs = self.parts & {
            part.folder for part in selection.parts if part.file
        }
        files = {
            part._replace(file=name)
            for part in affected_dirs
            for name in self.files.names_in(self._relative_path(part))
        }
        return replace(
            self, parts=(self.parts - affected_dirs | files) - selection.parts
        )

    def publish(self, **notes: object) -> Table:
        """Atomically commit this draft as the next version, or raise :class:`ConcurrentPublish`."""
        published = replace(
            self, version=self.version + 1, notes={**self.notes, **notes}
        )
        if not self.files.create_record(
            f"{VERSIONS_DIR}/{published.version}", published.describe()
        ):
            raise ConcurrentPublish(
                f"{self.files.root} already has a version {published.version}"
            )
        return published

    def expired_folders(self, retain_last: int) -> list[str]:
        """List data directories not referenced by the latest ``retain_last`` versions, including abandoned drafts.

        Data written after the oldest retained version is excluded, as it may be a draft in progress. Nothing is
        deleted here: pass the list to the process that enforces the lake's retention policy.
        """
        if not self.version:
            return []
        retained_versions = range(
            max(self.version - max(retain_last, 1), 0) + 1, self.version + 1
        )
        live_dirs = {
            part.folder
            for version in retained_versions
            for part in self.at_version(version).parts
        }
        retention_cutoff = self.files.modified_at(
            f"{VERSIONS_DIR}/{retained_versions[0]}/{RECORD_FILE}"
        )
        write_dirs = [
            name
            for name in self.files.names_in("data")
            if self._written_at(name) <= retention_cutoff
        ]
        return self._paths(
            set().union(
                *(self._folders_of(name.partition("=")[2]) for name in write_dirs)
            )
            - live_dirs
        )

    def describe(self) -> dict:
        """Return a JSON-serializable manifest, so a draft can be persisted beyond the job that staged it."""
        return {
            "schema": self.schema.jsonValue(),
            "day_column": self.day_column,
            "parts": sorted(
                (write_id, _format_partition_date(day), file)
                for write_id, day, file in self.parts
            ),
            "notes": dict(self.notes),
        }

    def restore(self, manifest: dict) -> Table:
        """Restore a manifest from :meth:`describe` as a draft based on this version."""
        return replace(
            self,
            schema=StructType.fromJson(manifest["schema"]),
            day_column=manifest["day_column"],
            parts=frozenset(
                Part(write_id, _parse_partition_date(day), *file)
                for write_id, day, *file in manifest["parts"]
            ),
            notes=manifest["notes"],
        )

    def _written_at(self, write_dir: str) -> float:
        """Return a write's completion time, or infinity if it is incomplete, since it may still be running."""
        success_marker = f"data/{write_dir}/_SUCCESS"
        return (
            self.files.modified_at(success_marker)
            if self.files.exists(success_marker)
            else math.inf
        )

    def _folders_of(self, write_id: str) -> frozenset[Part]:
        if self.day_column is None:
            return frozenset([Part(write_id, None)])
        names = self.files.names_in(f"data/{_WRITE_ID_COLUMN}={write_id}")
        return frozenset(
            Part(write_id, _parse_partition_date(name.partition("=")[2]))
            for name in names
        )

    def _relative_path(self, part: Part) -> str:
        partition_dir = (
            f"{self.day_column}={_format_partition_date(part.day)}/"
            if self.day_column
            else ""
        )
        return f"data/{_WRITE_ID_COLUMN}={part.write_id}/{partition_dir}{part.file}"

    def _paths(self, parts: Iterable[Part]) -> list[str]:
        return sorted(
            f"{self.files.root}/{self._relative_path(part)}" for part in parts
        )

    def _scan(self) -> DataFrame:
        schema = StructType([*self.schema, StructField(_WRITE_ID_COLUMN, StringType())])
        if not self.parts:
            return (
                create_single_row_df(self.spark, row=F.lit(None).cast(schema))
                .select("row.*")
                .where(F.lit(False))
            )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.files.root}/data"
        )
        return reader.parquet(*self._paths(self.parts))


def _format_partition_date(day: PartitionDate) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _parse_partition_date(value: str) -> PartitionDate:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
