"""Read published gold for reports, with a status that explains why no data is available."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.sources.files import HadoopFileStore
from assayer.sources.versioned import VERSIONS_DIR, Table


@dataclass(frozen=True)
class Reading:
    """A read result: its status (``ok``, ``empty``, ``missing`` or ``unreadable``) and any available details."""

    status: str
    rows: DataFrame | None = None
    row_count: int | None = None
    newest_day: date | None = None
    error: str | None = None


def open_gold(spark: SparkSession, location: str) -> Reading:
    """Open a versioned table or plain Parquet read-only. Read errors are returned in the result, not raised."""
    try:
        store = HadoopFileStore(spark, location)
        if not store.exists():
            return Reading("missing")
        df = (
            Table.open(spark, location).read()
            if store.exists(VERSIONS_DIR)
            else spark.read.parquet(store.root)
        )
        # Counting every column decodes every Parquet page, so corruption is detected here rather than in the report.
        column_counts = [F.count(df[index]) for index in range(len(df.columns))]
        row_count, latest_date, *_ = df.agg(
            F.count("*"), F.max("as_of_date"), *column_counts
        ).first()
    except (PySparkException, Py4JJavaError, ValueError, KeyError) as error:
        return Reading("unreadable", error=str(error))
    return Reading("ok" if row_count else "empty", df, row_count, latest_date)
