"""Incremental table updates: lookback windows, keyed upserts and schema evolution."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assayer.model import LOOKBACK_DAYS
from assayer.operators.calendar import collect_distinct_dates, max_date_subquery
from assayer.operators.ordering import first_per_key, last_per_key
from assayer.session import cached
from assayer.sources.versioned import PART_COLUMN, Table

# Sentinel used as the latest date when the target is empty.
EMPTY_TARGET_DAY = date(1900, 1, 1)


@dataclass(frozen=True)
class SchemaChanges:
    """The names of columns added, removed or changed in type between two schemas. Falsy if there are none."""

    added: list[str]
    removed: list[str]
    retyped: list[str]

    @classmethod
    def between(cls, old: StructType, new: StructType) -> SchemaChanges:
        """Compare two schemas by column name, ignoring order and nullability."""
        old_types, new_types = (
            {field.name: field.dataType for field in schema.toNullable()}
            for schema in (old, new)
        )
        return cls(
            added=[name for name in new_types if name not in old_types],
            removed=[name for name in old_types if name not in new_types],
            retyped=[
                name
                for name in new_types
                if name in old_types and old_types[name] != new_types[name]
            ],
        )

    def __bool__(self) -> bool:
        return bool(self.added or self.removed or self.retyped)


def get_lookback_cutoff(table: Table, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the earliest date an incremental load may change. The target sets a single cutoff for all coins."""
    return (table.newest_day or EMPTY_TARGET_DAY) - timedelta(days=lookback_days)


def in_lookback(target: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate for source rows on or after the lookback cutoff of a DataFrame target."""
    max_date = F.coalesce(max_date_subquery(target), F.lit(EMPTY_TARGET_DAY))
    return F.col("as_of_date") >= F.date_sub(max_date, lookback_days)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` onto ``schema``, filling missing columns with null and casting mismatched types."""
    schema = schema.toNullable()
    changes = SchemaChanges.between(df.schema, schema)
    columns = {
        **dict.fromkeys(changes.added, F.lit(None)),
        **{name: df[name] for name in changes.retyped},
    }
    conformed = df.withColumns(
        {name: column.cast(schema[name].dataType) for name, column in columns.items()}
    )
    return conformed.to(schema)


def get_unmatched_target_rows(
    target: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return target rows whose key is not in the batch, conformed to the batch's schema. Null keys never match."""
    # Spark cannot split a hot key on the right side of an anti join, so deduplicate the keys first.
    batch_keys = batch.select(*key).distinct()
    return (
        conform_to_schema(target, batch.schema)
        .join(batch_keys, list(key), "left_anti")
        .select(batch.columns)
    )


def get_changed_rows(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``source`` rows with no identical row in ``target``, or all of them if the schemas differ."""
    if SchemaChanges.between(target.schema, source.schema):
        return source
    source_structs, target_structs = (
        df.select(F.struct(*source.columns).alias("row")) for df in (source, target)
    )
    return source_structs.join(target_structs, "row", "left_anti").select("row.*")


def upsert(
    table: Table, batch: Table, key: Sequence[str], sync_schema: bool = False
) -> Table:
    """Upsert the staged ``batch`` into ``table`` by ``key`` and return an unpublished draft.

    All batch rows are inserted, including duplicates. ``key`` must determine a row's date partition. Only files
    with matched rows are rewritten, so new keys need no rewrite. With ``sync_schema`` the table adopts the batch's
    schema: existing files read an added column as null, but a removed column or type change rewrites all files.
    """
    changes = SchemaChanges.between(table.schema, batch.schema)
    if changes and table.parts and not sync_schema:
        raise ValueError(f"The batch does not fit {table.files.root}: {changes}")
    batch_df = batch.read()
    outdated = (
        table
        if changes.removed or changes.retyped
        else table.only(batch.days).holding(batch_df, key)
    )
    if outdated.parts:
        table = append(
            table.minus(outdated),
            get_unmatched_target_rows(outdated.read(), batch_df, key),
        )
    return table.plus(batch)


def append(table: Table, df: DataFrame) -> Table:
    """Append ``df`` to ``table`` and return an unpublished draft."""
    return table.plus(table.stage(df))


def append_new(table: Table, df: DataFrame, key: Sequence[str]) -> Table:
    """Idempotently append the rows whose key is not yet in ``table`` and return an unpublished draft."""
    batch = table.stage(df)
    if table.days & batch.days:
        batch = table.stage(
            get_unmatched_target_rows(batch.read(), table.read(batch.days), key)
        )
    return table.plus(batch)


def rewrite_files(
    table: Table, outdated: Table, keys: DataFrame, replacement: DataFrame
) -> Table:
    """Rewrite the ``outdated`` files into a draft, replacing rows that match ``keys`` with ``replacement``."""
    unmatched = conform_to_schema(outdated.read(), replacement.schema).join(
        keys, keys.columns, "left_anti"
    )
    return append(table.minus(outdated), replacement.unionByName(unmatched))


def upsert_by_order(
    table: Table,
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    last: bool = False,
) -> Table:
    """Upsert ``df`` into a draft of ``table``, keeping the first (or ``last``) row per key in ascending ``order_by``.

    An incoming row is not written if the existing row ties or takes precedence. Otherwise, only the file
    containing the replaced row is rewritten.
    """
    pruned_table = (
        table.only(collect_distinct_dates(df, table.day_column))
        if table.parts
        else table
    )
    if not pruned_table.parts:
        return append(
            table, (last_per_key if last else first_per_key)(df, key, order_by)
        )
    existing = pruned_table.read_located().join(
        df.select(*key).distinct(), list(key), "left_semi"
    )
    (agg_fn, agg_by_fn), sort_key = (
        (F.max, F.max_by) if last else (F.min, F.min_by)
    ), F.struct(*order_by)
    merged = (
        df.unionByName(existing, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            agg_by_fn(F.struct(*df.columns), sort_key).alias("row"),
            agg_fn(sort_key)
            .eqNullSafe(agg_fn(F.when(F.isnotnull(PART_COLUMN), sort_key)))
            .alias("defended"),
            F.collect_set(PART_COLUMN).alias("parts"),
        )
    )
    with cached(merged.where(~F.col("defended")).select("row.*", "parts")) as upserts:
        outdated = table.located_at(
            upserts.select(F.explode("parts").alias(PART_COLUMN))
        )
        return rewrite_files(
            table,
            outdated,
            upserts.where(F.size("parts") > 0).select(*key),
            upserts.drop("parts"),
        )


def replace_rows(table: Table, df: DataFrame, key: str) -> Table:
    """Rewrite a whole summary table into a draft, upserting ``df`` with a null-safe match on ``key``."""
    existing = table.read()
    return table.stage(
        existing.join(df, existing[key].eqNullSafe(df[key]), "left_anti").unionByName(
            df
        )
    )


def compact_partitions(table: Table, max_folders: int = 8) -> Table:
    """Compact and publish the date partitions that appends have spread over more than ``max_folders`` folders."""
    folder_counts = Counter(
        folder.day for folder in {part.folder for part in table.parts}
    )
    fragmented = table.only(
        day for day, count in folder_counts.items() if count > max_folders
    )
    return (
        append(table.minus(fragmented), fragmented.read()).publish()
        if fragmented.parts
        else table
    )
