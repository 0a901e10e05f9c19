"""Declarative data quality checks, evaluated in a single table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayer.functions.predicates import any_null, any_of

_MAX_FAILURE_EXAMPLES = 10


class AuditFailed(RuntimeError):
    """Raised when a data quality check fails, to stop downstream processing."""


@dataclass(frozen=True)
class RowCheck:
    """A row-level check that fails when the SQL predicate ``fails`` is true; a null result passes."""

    name: str
    subject: str
    fails: str

    @property
    def label(self) -> str:
        """The name of the column that counts this check's failures."""
        return f"{self.name}_{self.subject}"


@dataclass(frozen=True)
class CheckSuite:
    """A set of row-level checks with an optional unique key constraint."""

    row_checks: Sequence[RowCheck]
    unique_key: Sequence[str] = ()


def not_null(*columns: str) -> list[RowCheck]:
    """Build a not-null check for each column."""
    return [RowCheck("not_null", column, f"`{column}` IS NULL") for column in columns]


def not_negative(*columns: str) -> list[RowCheck]:
    """Build a non-negative check for each column; zero, null and NaN pass."""
    return [RowCheck("not_negative", column, f"`{column}` < 0") for column in columns]


def passes_checks(checks: Sequence[RowCheck]) -> Column:
    """Return a predicate that is true when a row passes all checks. It is never null."""
    return ~any_of(F.expr(check.fails) for check in checks).eqNullSafe(True)


def count_failures_by_key(
    df: DataFrame, suite: CheckSuite, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows and each row check's failures per group and key. Counts are additive across batches."""
    counts = [
        "count(*) AS row_count",
        *[f"count_if({check.fails}) AS `{check.label}`" for check in suite.row_checks],
    ]
    return df.groupBy(*dict.fromkeys([*by, *suite.unique_key])).agg(
        *map(F.expr, counts)
    )


def roll_up_failure_counts(
    key_counts: DataFrame, suite: CheckSuite, by: Sequence[str] = ()
) -> DataFrame:
    """Sum per-key counts by group, adding ``repeated_keys``: the number of duplicate keys with no null column."""
    is_duplicate = (
        (F.col("row_count") > 1) & ~any_null(suite.unique_key)
        if suite.unique_key
        else F.lit(False)
    )
    count_columns = ["row_count", *[check.label for check in suite.row_checks]]
    sums = [
        F.expr(f"zeroifnull(sum(`{column}`)) AS `{column}`") for column in count_columns
    ]
    return key_counts.groupBy(*by).agg(
        *sums, F.count_if(is_duplicate).alias("repeated_keys")
    )


def count_check_failures(
    df: DataFrame, suite: CheckSuite, by: Sequence[str] = ()
) -> DataFrame:
    """Count each check's failures, one row per group. Partial aggregation in both steps limits hot-key skew."""
    return roll_up_failure_counts(count_failures_by_key(df, suite, by), suite, by)


def failed_checks(suite: CheckSuite) -> Column:
    """Return an array of the failed ``check:subject`` names for a row of :func:`count_check_failures`."""
    failed = F.filter(_check_results_array(suite), lambda result: result.failures > 0)
    return F.transform(
        failed, lambda result: F.concat_ws(":", result.check_name, result.subject)
    )


def audit(df: DataFrame, suite: CheckSuite, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and check, with ``check_name``, ``subject``, ``failures`` and ``passed``.

    Every check runs even if others fail. Without ``by``, an empty table still yields one row per check.
    """
    results = count_check_failures(df, suite, by).select(
        *by, F.inline(_check_results_array(suite))
    )
    return results.withColumn("passed", F.col("failures") == 0)


def failing_rows(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each invalid row once per failed check, with ``check_name`` and ``subject``."""
    results = [
        _check_result_struct(check.name, check.subject, f"bigint({check.fails})")
        for check in checks
    ]
    labelled = df.where(~passes_checks(checks)).select("*", F.inline(F.array(results)))
    return labelled.where(F.col("failures") > 0).drop("failures")


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys with a null column."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"))
    return key_counts.where(~any_null(key) & (F.col("row_count") > 1))


def require_checks_passed(
    results: DataFrame, audit_name: str, verdict: str = "passed"
) -> None:
    """Raise :class:`AuditFailed` unless the ``verdict`` column is true for every result."""
    failed = results.where(~F.col(verdict).eqNullSafe(True))
    if examples := failed.take(_MAX_FAILURE_EXAMPLES):
        details = "; ".join(str(row.asDict()) for row in examples)
        raise AuditFailed(
            f"{audit_name} failed. {len(examples)} of {failed.count()} failures: {details}"
        )


def _check_results_array(suite: CheckSuite) -> Column:
    results = [
        _check_result_struct(check.name, check.subject, f"`{check.label}`")
        for check in suite.row_checks
    ]
    if suite.unique_key:
        results.append(_check_result_struct("unique", "key", "repeated_keys"))
    return F.array(results)


def _check_result_struct(name: str, subject: str, failures_sql: str) -> Column:
    return F.expr(
        f"struct({name!r} AS check_name, {subject!r} AS subject, {failures_sql} AS failures)"
    )
