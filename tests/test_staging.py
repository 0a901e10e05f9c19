import json
from datetime import datetime, timedelta, timezone

from assayer.functions.paths import rebase_to_bronze_root, rebase_to_silver_root
from assayer.operators.queries import bronze_staging
from assayer.operators.staging import (
    register_staging_views,
    stage_bronze,
    stage_silver,
    with_path_key,
)
from assayer.sources.queries import bronze_scan
from tests.helpers import (
    at,
    file_path,
    make_df,
    march,
    object_path,
    collect_sorted_rows,
    make_silver_row,
    make_snapshot_json,
    write_tables,
)


def test_bronze_staging_flattens_documents_and_tolerates_malformed_input(
    spark, tmp_path
):
    # The invalid documents are synthetic test data.
    bodies = [
        make_snapshot_json(2000.5, 2.4e11),
        make_snapshot_json("12.5"),
        make_snapshot_json("n/a"),
        make_snapshot_json(None),
        "{}",
        make_snapshot_json()[:-1],
    ]
    objects = [
        (object_path("a", march(day)), at(), body) for day, body in enumerate(bodies, 1)
    ]
    staged_df = bronze_staging(spark, write_tables(tmp_path, bronze_objects=objects))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            staged_df, "as_of_date", "price_usd", "market_cap_usd", "malformed"
        )
    ] == [
        (2000.5, 2.4e11, False),
        (12.5, 10.0, False),
        (None, 10.0, True),
        (None, 10.0, False),
        (None, None, False),
        (None, None, True),
    ]


def test_payload_preserves_market_data_of_any_type(spark):
    values = [
        {"z": None, "current_price": {"eur": 1.5}, "list": [{"é": '"'}]},
        "text",
        [1],
        0,
        None,
    ]
    objects = [
        (str(i), at(), json.dumps({"market_data": value}))
        for i, value in enumerate(values)
    ]
    payloads = collect_sorted_rows(
        stage_bronze(make_df(spark, objects, "bronze_objects")),
        "object_path",
        "payload",
    )
    assert [json.loads(payload) for _, payload in payloads[:-1]] == values[:-1]
    assert payloads[-1][1] is None


def test_keys_are_parsed_from_path_without_url_decoding(spark):
    expected_keys = {
        object_path("007", "2026-03-01"): ("007", march(1)),
        object_path("a%20b c", "2026-03-01_copy"): ("a%20b c", march(1)),
        object_path("", "2026-02-30"): (None, None),
        object_path("a", "01-03-2026"): ("a", None),
        object_path("a", "0000-01-01"): ("a", None),
        "bronze/upload/raw.json": (None, None),
    }
    actual = collect_sorted_rows(
        with_path_key(
            make_df(spark, [(path,) for path in expected_keys], "object_path string")
        )
    )
    assert {path: (coin, day) for path, coin, day in actual} == expected_keys


def test_external_paths_are_rebased_to_layer_roots(spark):
    paths_df = make_df(
        spark,
        [("bronze/elsewhere/coin=a/x",), ("coin=a/coin=b/x",), ("stray/x",)],
        "path string",
    )
    assert collect_sorted_rows(
        paths_df.select(rebase_to_bronze_root("path"), rebase_to_silver_root("path"))
    ) == [
        ("bronze/market/coin=a/coin=b/x", "silver/history/coin=a/coin=b/x"),
        ("bronze/market/coin=a/x", "silver/history/coin=a/x"),
        ("stray/x", "stray/x"),
    ]


def test_stage_silver_prefers_stored_key_and_falls_back_to_partition_path(spark):
    non_key_values = make_silver_row("x", march(1))[3:]
    rows = [
        (file_path("x", march(1)), None, None, *non_key_values),
        (file_path("x", march(1)), "y", march(2), *non_key_values),
    ]
    staged_df = stage_silver(make_df(spark, rows, "silver_rows"))
    assert collect_sorted_rows(staged_df, "coin_id", "as_of_date") == [
        ("x", march(1)),
        ("y", march(2)),
    ]


def test_staging_views_expose_all_columns_and_query_timestamp(spark):
    bronze_df = make_df(
        spark,
        [(object_path("a", march(1)), at(), make_snapshot_json())],
        "bronze_objects",
    )
    register_staging_views(
        bronze_df, make_df(spark, [make_silver_row("a", march(1))], "silver_rows")
    )
    ((coin, day, timestamp, *metrics, payload),) = collect_sorted_rows(
        spark.sql("SELECT * FROM bronze_staging")
    )
    assert [(coin, day, *metrics)] == collect_sorted_rows(
        spark.sql("SELECT * FROM silver_staging")
    )
    assert json.loads(payload) == json.loads(make_snapshot_json())["market_data"]
    assert abs(datetime.now(timezone.utc) - timestamp) < timedelta(minutes=5)


def test_scan_infers_a_schema_for_each_document(spark, tmp_path):
    objects = [("a", at(), '{"n": 1, "tags": ["é"]}'), ("b", at(), "")]
    scanned_df = bronze_scan(spark, write_tables(tmp_path, bronze_objects=objects))
    assert collect_sorted_rows(scanned_df) == [
        ("a", at(), 24, "OBJECT<n: BIGINT, tags: ARRAY<STRING>>"),
        ("b", at(), 0, None),
    ]
