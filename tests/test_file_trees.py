import pyarrow.parquet as pq
import pytest

from assayer.operators.staging import stage_silver
from assayer.sources.file_trees import (
    read_silver_tree,
    write_documents,
    write_silver_tree,
)
from assayer.sources.tables import read_table
from tests.helpers import (
    make_arrow_table,
    file_path,
    make_df,
    march,
    collect_sorted_rows,
    settings,
    make_silver_row,
)


def test_bronze_round_trips_with_one_file_per_key(spark, tmp_path, awkward_dir):
    bronze_df = read_table(spark, awkward_dir, "bronze_objects").select(
        "object_path", "body"
    )
    assert {"", " \n"} <= {body for _, body in collect_sorted_rows(bronze_df)}
    root = str(tmp_path / "a tree")
    assert write_documents(bronze_df, root) == bronze_df.count()
    assert collect_sorted_rows(
        read_table(spark, root, "bronze_objects"), "object_path", "body"
    ) == collect_sorted_rows(bronze_df)


def test_silver_round_trips_when_file_spans_arrow_batches(spark, tmp_path, small_dir):
    silver_df = read_table(spark, small_dir, "silver_rows")
    silver_df = silver_df.union(silver_df).union(silver_df)
    root = str(tmp_path / "tree")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert (
            write_silver_tree(silver_df, root)
            == silver_df.select("file_path").distinct().count()
        )
    assert collect_sorted_rows(
        read_table(spark, root, "silver_rows")
    ) == collect_sorted_rows(silver_df)


def test_write_rejects_existing_directory_and_path_traversal(spark, tmp_path):
    documents_df = make_df(
        spark, [("../outside.json", "{}")], "path string, body string"
    )
    with pytest.raises(FileExistsError):
        write_documents(documents_df, str(tmp_path))
    with pytest.raises(Exception, match="would leave"):
        write_documents(documents_df, str(tmp_path / "new"))
    assert not (tmp_path / "outside.json").exists()


def test_stage_silver_preserves_stored_keys_and_fills_null_keys_from_path(
    spark, tmp_path
):
    stored_ids = {
        "007": None,
        "a b": None,
        "a%20b": None,
        "a+b": None,
        "a:b": None,
        "币": None,
        "x": "y",
    }
    for path_id, stored_id in stored_ids.items():
        path = tmp_path / file_path(path_id, march(1))
        path.parent.mkdir(parents=True)
        row = ("", stored_id, None, *make_silver_row("", march(1))[3:])
        pq.write_table(
            make_arrow_table([row], "silver_rows").drop_columns("file_path"), path
        )
    staged_df = stage_silver(read_table(spark, str(tmp_path), "silver_rows"))
    expected = [
        (file_path(path_id, march(1)), stored_id or path_id, march(1))
        for path_id, stored_id in stored_ids.items()
    ]
    assert collect_sorted_rows(
        staged_df, "file_path", "coin_id", "as_of_date"
    ) == sorted(expected)


def test_read_silver_tree_reads_on_executors_and_prunes_date_partitions(
    spark, tmp_path
):
    rows = [make_silver_row(coin, march(day)) for coin in "ab" for day in (1, 2)]
    write_silver_tree(make_df(spark, rows, "silver_rows"), str(tmp_path / "tree"))
    # Deliberately corrupt a file outside the requested date partition.
    (tmp_path / "tree" / file_path("a", march(1))).write_bytes(b"no Parquet")
    result_df = read_silver_tree(spark, str(tmp_path / "tree"), [march(2)])
    assert collect_sorted_rows(result_df) == rows[1::2] and not any(
        "coin=" in path for path in result_df.inputFiles()
    )
