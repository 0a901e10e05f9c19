"""Test the layer, time series and contract audits against hand-computed results. All bad data is synthetic."""

import json
import math

from assayer.catalog import queries as catalog
from assayer.quality import queries as quality
from tests.helpers import (
    at,
    make_fact_row,
    file_path,
    march,
    object_path,
    series,
    make_silver_row,
    make_snapshot_json,
)


def make_revision_row(revision_id, models, path="p/models/schema.yml"):
    return (
        revision_id,
        path,
        at(revision_id),
        models if isinstance(models, str) else json.dumps({"models": models}),
    )


def model(name, *columns, **meta):
    return {"name": name, "meta": meta, "columns": columns}


def column(name, **meta):
    return {"name": name, "meta": meta}


def test_layer_reconciliation(answer):
    bodies = {
        "same": make_snapshot_json("1"),
        "changed": make_snapshot_json(2),
        "broken": "{",
        "new": make_snapshot_json(),
        "twice": make_snapshot_json(),
    }
    bronze = [
        (object_path(coin, march(1)), at(), body) for coin, body in bodies.items()
    ] + [("stray", at(), "{}")]
    silver = [
        make_silver_row(coin, march(1))
        for coin in ("same", "changed", "twice", "twice")
    ]
    silver += [
        (file_path("broken", march(1)), *[None] * 7),
        make_silver_row("nan", march(1), math.nan),
    ]
    gold = [
        make_fact_row(coin, march(1), price)
        for coin, price in dict(same=1, changed=None, nan=math.nan, old=1).items()
    ]
    columns = (
        "coin_id bronze_count silver_count gold_count bronze_to_silver silver_to_gold"
    )
    layers = {"bronze_objects": bronze, "silver_rows": silver, "gold_metrics": gold}
    assert answer(quality.layer_reconciliation, columns, **layers) == [
        ("broken", 1, 1, 0, "equal", "source_only"),
        ("changed", 1, 1, 1, "different", "different"),
        ("nan", 0, 1, 1, "target_only", "equal"),
        ("new", 1, 0, 0, "source_only", "absent"),
        ("old", 0, 0, 1, "absent", "target_only"),
        ("same", 1, 1, 1, "equal", "equal"),
        ("twice", 1, 2, 0, "repeated", "source_only"),
    ]


def test_payload_consistency(answer):
    payload = '{"current_price": {"usd": "1.0"}, "market_cap": {"USD": 2}, "total_volume": {"usd": 4}}'
    silver = [
        ("a", None, None, None, 1, 2, 3, payload),
        *[("b", None, None, None, None, None, 0, "{")] * 2,
    ]
    assert answer(
        quality.payload_consistency,
        "file_path metric stored_value payload_value",
        silver_rows=silver,
    ) == [
        ("a", "market_cap_usd", 2, None),
        ("a", "volume_usd", 3, 4),
        ("b", "volume_usd", 0, None),
        ("b", "volume_usd", 0, None),
    ]


def test_gold_change_feed(answer):
    gold = series("a", {36: 1, 20: None, 10: math.nan})
    prices = [
        (0, 5),
        (1, 0),
        (2, -1),
        (3, None),
        (4, 1),
        (4, 1),
        (10, math.nan),
        (20, 7),
        (36, 1),
    ]
    silver = [make_silver_row("a", march(day), price) for day, price in prices]
    columns = "as_of_date change_kind old_price_usd old_volume_usd new_price_usd"
    assert answer(
        quality.gold_change_feed, columns, silver_rows=silver, gold_metrics=gold
    ) == [
        (march(1), "insert", None, None, 0),
        (march(20), "update", None, 100, 7),
    ]


def test_daily_row_count_audit(answer):
    gold = [
        make_fact_row(coin, march(day), None)
        for day, coins in {1: "abcd", 2: "aA", 9: "a"}.items()
        for coin in coins
    ]
    columns = "as_of_date row_count coins_added coins_dropped baseline is_low"
    assert answer(quality.daily_row_count_audit, columns, gold_metrics=gold) == [
        (march(1), 4, 4, 0, None, False),
        (march(2), 2, 1, 3, 4, False),
        (march(3), 0, 0, 2, 3, True),
        *[
            (march(day), 0, 0, 0, mean, True)
            for day, mean in enumerate([2, 1.5, 1.2, 1, 0.857143], 4)
        ],
        (march(9), 1, 1, 0, 0.285714, False),
    ]


def test_stale_price_runs(answer):
    gold = series(
        "a",
        {**dict(enumerate([5, 5, 5, 6, 6, 6, 6, 0, 0, 0, 7, 7, None, 7, 7], 1)), 17: 7},
    )
    assert answer(
        quality.stale_price_runs,
        "first_day last_day run_days price_usd",
        gold_metrics=gold,
    ) == [
        (march(1), march(3), 3, 5),
        (march(4), march(7), 4, 6),
    ]


def test_price_spike_audit(answer):
    gold = series("spike", {1: 4, 2: 4, 4: 20, 6: 6, 7: 6}) + series(
        "border", {1: 3, 2: 3, 4: 9, 7: 3}
    )
    gold += series("dip", {1: 8, 2: 8, 4: 2, 7: 8}) + series(
        "lonely", {0: 1, 3: 1, 4: 99, 5: 1, 6: 0}
    )
    columns = (
        "coin_id as_of_date price_usd neighbour_count neighbour_median price_ratio"
    )
    assert answer(quality.price_spike_audit, columns, gold_metrics=gold) == [
        ("dip", march(4), 2, 3, 8, 0.25),
        ("spike", march(4), 20, 4, 5, 4),
    ]


def test_bronze_schema_census(answer):
    bodies = [
        '{"a": [1, 2, "3", [null]], "A": true}',
        ' {"a": [4]} ',
        '{"lost": 1',
        "7",
    ]
    objects = [(str(minute), at(minute), body) for minute, body in enumerate(bodies)]
    columns = "field_path json_type object_count first_landed last_landed"
    assert answer(quality.bronze_schema_census, columns, bronze_objects=objects) == [
        ("$", "number", 1, at(3), at(3)),
        ("$", "object", 2, at(0), at(1)),
        ("$.A", "boolean", 1, at(0), at(0)),
        ("$.a", "array", 2, at(0), at(1)),
        ("$.a[]", "array", 1, at(0), at(0)),
        ("$.a[]", "number", 2, at(0), at(1)),
        ("$.a[]", "string", 1, at(0), at(0)),
        ("$.a[][]", "null", 1, at(0), at(0)),
    ]


def test_contract_catalog(answer):
    valid_column = column(" id", unit="usd", nullable=False, valid_min=0)
    mistyped_column = column(7, unit=1, nullable="false", valid_min="0")
    latest_revision = make_revision_row(
        2, ["x", model(None, valid_column, 3, mistyped_column, layer="gold")]
    )
    docs = [
        make_revision_row(1, [model("old", valid_column)]),
        latest_revision,
        latest_revision,
    ]
    columns = (
        "model_pos column_pos model_name column_name layer unit is_nullable valid_min"
    )
    assert answer(
        catalog.contract_catalog,
        columns,
        contract_docs=[*docs, make_revision_row(3, "{", "broken")],
    ) == [
        (1, 0, "<missing-model-name>", " id", "gold", "usd", False, 0),
        (
            1,
            2,
            "<missing-model-name>",
            "<missing-column-name>",
            "gold",
            None,
            None,
            None,
        ),
    ]


def test_contract_key_coverage(answer):
    owned_model = model(
        "m",
        column("c", unit=None),
        {"name": "c", "meta": []},
        owner_team="core",
        pii=None,
    )
    columns = "owner_team subject_kind meta_key subject_count missing_count"
    docs = [make_revision_row(1, [owned_model, model("m", owner_team=7)])]
    actual = answer(catalog.contract_key_coverage, columns, contract_docs=docs)
    missing_keys = ["ai_contract_version", "grain", "layer", "refresh_cadence"]
    assert set(actual) == {
        *[
            (team, "model", key, 1, 1)
            for team in ("core", "<unowned>")
            for key in missing_keys
        ],
        *[(team, "model", "owner_team", 1, 0) for team in ("core", "<unowned>")],
        *[
            ("core", "column", key, 2, 2)
            for key in ("nullable", "semantic_type", "valid_min")
        ],
        ("core", "column", "unit", 2, 1),
        ("core", "model", "pii", 1, 0),
        ("<unowned>", "model", "pii", 1, 1),
    }


def test_contract_vocabulary(answer):
    semantic_types = ["date", "date", " Date ", "\tdate", "money", "", 7]
    docs = [
        make_revision_row(
            1,
            [model("m", *[column("c", semantic_type=name) for name in semantic_types])],
        )
    ]
    docs += [
        make_revision_row(2, [model("m", column("c", semantic_type="date"))], "other")
    ]
    columns = "semantic_type column_count doc_count allowed suggestion"
    assert answer(catalog.contract_vocabulary, columns, contract_docs=docs) == [
        ("\tdate", 1, 1, False, None),
        (" Date ", 1, 1, False, "date"),
        ("date", 3, 2, True, None),
        ("money", 1, 1, False, None),
    ]


def test_contract_enforcement_including_bound_that_overflows_double(answer):
    column_specs = [
        column("price_usd", nullable=False, valid_min=0),
        column("coin_id", nullable=False, valid_min=0),
    ]
    column_specs += [
        column("Price_usd", nullable=False),
        column("volume_usd", nullable="false", valid_min=12345),
    ]
    body = json.dumps(
        {
            "models": [
                model("gold_metrics", *column_specs),
                model("other", *column_specs),
            ]
        }
    )
    tables = {
        "contract_docs": [make_revision_row(1, body.replace("12345", "1e999"))],
        "gold_metrics": series("a", {1: 0, 2: -1, 3: -2, 4: None, 5: math.nan}),
        "silver_rows": [],
        "api_responses": [],
    }
    assert answer(
        catalog.contract_enforcement,
        "column_name check_name failures verdict",
        **tables
    ) == [
        ("Price_usd", "not_null", None, "invalid"),
        ("coin_id", "min", None, "invalid"),
        ("coin_id", "not_null", 0, "pass"),
        ("price_usd", "min", 2, "fail"),
        ("price_usd", "not_null", 1, "fail"),
        ("volume_usd", "min", 5, "fail"),
    ]


def test_contract_drift(answer):
    before = model(
        "m",
        column("a", unit="usd", nullable=True),
        column("a", unit="ignored"),
        column("gone"),
    )
    after = model(
        "m",
        column("a", unit=7, nullable="true", semantic_type="count"),
        column("new", unit="usd"),
    )
    docs = [
        make_revision_row(1, [before]),
        make_revision_row(2, "{"),
        *[make_revision_row(3, [after])] * 2,
        make_revision_row(4, [after], "other"),
    ]
    columns = "revision_id column_name change_kind old_value new_value"
    assert answer(catalog.contract_drift, columns, contract_docs=docs) == [
        (3, "a", "semantic_type", None, "count"),
        (3, "a", "unit", "usd", None),
        (3, "gone", "removed", None, None),
        (3, "new", "added", None, None),
    ]


def test_lineage_edge_audit(answer):
    models = [
        model("a", downstream_models=["b", "b", "B", 7]),
        model("b", upstream_models=["a", "ghost"]),
    ]
    docs = [
        make_revision_row(1, models),
        make_revision_row(
            2, [model("a", upstream_models=["a"], downstream_models="b")], "other"
        ),
    ]
    columns = "upstream_model downstream_model declared_by upstream_defined downstream_defined"
    assert answer(catalog.lineage_edge_audit, columns, contract_docs=docs) == [
        ("a", "B", "upstream", True, False),
        ("a", "a", "downstream", True, True),
        ("a", "b", "both", True, True),
        ("ghost", "b", "downstream", False, True),
    ]
