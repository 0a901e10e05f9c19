import pytest

from assayer.cli import main
from assayer.sources.lake import Lake
from tests.helpers import (
    make_fact_row,
    march,
    make_response_row,
    collect_sorted_rows,
    make_snapshot_json,
    write_tables,
)


def test_load_audit_report_and_migrate_lake(spark, tmp_path, lake, capsys):
    responses = [make_response_row(day, "a", march(day)) for day in (7, 8, 9)]
    responses += [
        make_response_row(-day, "b", march(day), make_snapshot_json(-1))
        for day in (7, 8)
    ]
    source_args = [
        "--recorded",
        f"{write_tables(tmp_path, api_responses=responses)}/api_responses.parquet",
    ]
    assert main(["report", f"{lake.root}/gold"]) == 1

    load_command = [
        "load",
        lake.root,
        *source_args,
        "--coin",
        "a",
        "--coin",
        "b",
        "--today",
        "2026-03-10",
        "--backfill-days",
        "2",
    ]
    assert main(load_command) == 1
    assert "silver_rejected" in capsys.readouterr().err
    assert [
        main(["audit", lake.root, layer]) for layer in ("bronze", "silver", "gold")
    ] == [0, 1, 0]
    assert main(["build-gold", lake.root, "--strict"]) == 1

    assert main(["freshness", lake.root, "2026-03-09"]) == 1
    assert main(["repair", lake.root, *source_args, "--until", "2026-03-09"]) == 0
    assert main(["freshness", lake.root, "2026-03-09"]) == 0
    assert main(["report", f"{lake.root}/gold", "--out", str(tmp_path / "series")]) == 0
    series_df = spark.read.parquet(str(tmp_path / "series"))
    assert collect_sorted_rows(series_df) == [
        (day - 6, "a", march(day), 1.0) for day in (7, 8, 9)
    ]

    target_lake = Lake(spark, str(tmp_path / "moved"))
    export_dir = str(tmp_path / "tree")
    for command in (
        ["export", lake.root, "bronze", export_dir],
        ["import", target_lake.root, "bronze", export_dir],
        ["quarantine", target_lake.root],
        [
            "reload-silver",
            target_lake.root,
            "--coin=a",
            "--first-day=2026-03-08",
            "--last-day=2026-03-09",
            "--strict",
        ],
        ["build-gold", target_lake.root, "--full-refresh", "--strict"],
        ["refresh-gold", target_lake.root],
    ):
        assert main(command) == 0
    assert collect_sorted_rows(target_lake.gold().read()) == [
        make_fact_row("a", march(day)) for day in (7, 8, 9)
    ]

    for layer in ("silver", "gold"):
        assert main(["export", target_lake.root, layer, str(tmp_path / layer)]) == 0
        assert main(["import", lake.root, layer, str(tmp_path / layer)]) == 0
    cross_layer_sql = "SELECT count(*) FROM bronze_staging NATURAL JOIN silver_staging NATURAL JOIN gold"
    assert (
        main(["sql", lake.root, cross_layer_sql, "--out", str(tmp_path / "count")]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "count"))) == [(3,)]


def test_contracts_command_fails_on_missing_or_invalid_contracts(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "models").mkdir()
    assert main(["contracts", str(tmp_path)]) == 1
    for text, exit_code in (("models: []", 0), ("models: [{name: bare}]", 1)):
        (tmp_path / "models" / "schema.yml").write_text(text)
        assert main(["contracts", str(tmp_path)]) == exit_code


def test_query_runs_by_name(spark, small_dir, capsys):
    assert main(["query", "reports.report_header", small_dir]) == 0
    assert "first_day" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "reports.nothing", small_dir])


def test_stream_upserts_new_batches_and_maintain_lists_superseded_partitions(
    spark, tmp_path, lake, capsys
):
    for price in (1, 2):
        batch_dir = tmp_path / "inbox" / "api_responses" / str(price)
        write_tables(
            batch_dir,
            api_responses=[
                make_response_row(price, "a", march(1), make_snapshot_json(price))
            ],
        )
        assert main(["stream", lake.root, "gold-upsert", str(tmp_path / "inbox")]) == 0
    assert collect_sorted_rows(lake.gold().read(), "price_usd") == [(2.0,)]
    assert main(["maintain", lake.root, "gold", "--versions-kept=1"]) == 0
    assert capsys.readouterr().out.count("as_of_date=2026-03-01") == 1


def test_contracts_command_saves_violations_for_every_invalid_file(
    spark, tmp_path, capsys
):
    pytest.importorskip("yaml")
    # The invalid files are synthetic test data.
    alias_bomb = "a0: &a0 [x]\n" + "".join(
        f"a{n + 1}: &a{n + 1} [{f'*a{n}, ' * 9}]\n" for n in range(12)
    )
    invalid_docs = [
        "a: !!bool maybe",
        "a: !!timestamp soon",
        'a: !!int ""',
        alias_bomb,
        "&a [*a]",
        "[" * 100_000,
    ]
    for i, text in enumerate(invalid_docs * 10):
        (tmp_path / f"{i}/models").mkdir(parents=True)
        (tmp_path / f"{i}/models/schema.yml").write_text(text)
    assert main(["contracts", str(tmp_path)]) == 1
    violations_df = spark.read.parquet(
        capsys.readouterr().out.partition("All 60 rows are in ")[2].strip()
    )
    assert (
        violations_df.select("doc_path").distinct().count() == 60
        and violations_df.drop("doc_path").distinct().count() == 1
    )
