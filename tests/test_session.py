from types import SimpleNamespace

import pytest

from assayer.session import (
    at_most,
    configure,
    materialize,
    materialize_result,
    release_materialized,
    trigger_executor_gc,
    new_scratch_path,
)
from assayer.sources.tables import read_table
from tests.helpers import list_scratch_tables, settings


def make_mock_session(conf):
    context = SimpleNamespace(
        master="yarn", applicationId="app-7", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_under_cluster_checkpoint_dir():
    session = make_mock_session({"spark.checkpoint.dir": "hdfs://shared/checkpoints/"})
    first = new_scratch_path(session, "rows")
    second = new_scratch_path(session, "rows")
    assert first.startswith("hdfs://shared/checkpoints/app-7/rows-") and first != second


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_session({}), "rows")


def test_configure_preserves_existing_session_settings(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert configure(spark).conf.get("spark.sql.shuffle.partitions") == "3"


def test_materialized_rows_are_read_from_files(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.inputFiles() and materialized_df.count() == 5


def test_read_table_does_not_change_session_tuning(spark, small_dir):
    session = spark.newSession()
    conf_before = session.conf.getAll
    read_table(session, small_dir, "coins")
    assert dict(session.conf.getAll.items() - conf_before.items()) == {
        "spark.sql.variant.allowDuplicateKeys": "true"
    }


def test_materialize_result_releases_intermediate_tables(spark):
    def duplicate_rows(df):
        return materialize(df).union(materialize_result(materialize, df))

    input_df = materialize(spark.range(5))
    tables_before = list_scratch_tables(spark)
    result_df = materialize_result(duplicate_rows, input_df)
    assert (
        len(list_scratch_tables(spark) - tables_before) == 1
        and result_df.count() == 10
        and input_df.count() == 5
    )


def test_materialize_result_releases_intermediate_tables_on_failure(spark):
    def materialize_then_fail():
        materialize(spark.range(5))
        raise ValueError("no result")

    tables_before = list_scratch_tables(spark)
    with pytest.raises(ValueError, match="no result"):
        materialize_result(materialize_then_fail)
    assert list_scratch_tables(spark) == tables_before


def test_release_materialized_ignores_external_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/given")
    external_df = spark.read.parquet(f"{tmp_path}/given")
    materialized_df = materialize(spark.range(5))
    tables_before = list_scratch_tables(spark)
    release_materialized(external_df, materialized_df.where("id > 1"))
    assert external_df.count() == 3 and materialized_df.count() == 5
    release_materialized(materialized_df, materialized_df)
    assert len(tables_before - list_scratch_tables(spark)) == 1


@pytest.mark.parametrize(
    ("configured", "held"), [("9000", "500"), ("20", "20"), ("0", "500")]
)
def test_at_most_caps_setting_and_restores_it_on_exit(spark, configured, held):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    with settings(spark, {setting: configured}):
        with at_most(spark, setting, 500):
            assert spark.conf.get(setting) == held
        assert spark.conf.get(setting) == configured


def test_trigger_executor_gc_runs_garbage_collection(spark):
    collectors = (
        spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
    )
    gc_count_before = sum(collector.getCollectionCount() for collector in collectors)
    trigger_executor_gc(spark)
    assert (
        sum(collector.getCollectionCount() for collector in collectors)
        > gc_count_before
    )
