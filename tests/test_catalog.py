import json

import pytest

from assayer.catalog.audit import summarize_catalog_audit, violations
from assayer.catalog.intake import read_contract_files
from assayer.catalog.standard import COLUMN_KEYS, MODEL_KEYS
from tests.helpers import make_df, collect_sorted_rows

MODEL = {"name": "m", "meta": dict.fromkeys(MODEL_KEYS)}


def make_spec_with_column(**column_fields):
    return {"models": [{**MODEL, "columns": [{"name": "c", **column_fields}]}]}


def make_spec_with_semantic_type(semantic_type):
    return make_spec_with_column(
        meta={**dict.fromkeys(COLUMN_KEYS), "semantic_type": semantic_type}
    )


def documents(spark, *specs):
    rows = [(f"{i:02}", json.dumps(spec)) for i, spec in enumerate(specs)]
    return make_df(spark, rows, "doc_path string, body string")


def test_each_rule_reports_expected_violations(spark):
    all_keys = "nullable,semantic_type,unit,valid_min"
    cases = [
        ({}, []),
        ([], [("unreadable", None)]),
        ({"models": None}, [("models_not_list", None)]),
        ({"models": "[]"}, [("models_not_list", None)]),
        ({"models": [{**MODEL, "columns": "c"}]}, [("columns_not_list", None)]),
        (make_spec_with_column(), [("missing_keys", all_keys), ("missing_meta", None)]),
        (
            make_spec_with_column(meta={"semantic_type": "date", "nullable": False}),
            [("missing_keys", "unit,valid_min")],
        ),
        *[
            (make_spec_with_semantic_type(value), [])
            for value in (None, "", 0, False, "count")
        ],
        (make_spec_with_semantic_type("money"), [("invalid_semantic_type", "money")]),
        (make_spec_with_semantic_type(7), [("invalid_semantic_type", None)]),
    ]
    actual = collect_sorted_rows(
        violations(documents(spark, *[spec for spec, _ in cases])),
        "doc_path",
        "rule_name",
        "detail",
    )
    assert actual == [
        (f"{i:02}", *violation)
        for i, (_, expected) in enumerate(cases)
        for violation in expected
    ]


def test_reports_one_violation_per_incomplete_column(spark):
    def make_model(name, **missing_keys):
        meta_by_column = {
            column: {key: None for key in COLUMN_KEYS if key not in keys}
            for column, keys in missing_keys.items()
        }
        return {
            **MODEL,
            "name": name,
            "columns": [
                {"name": column, "meta": meta}
                for column, meta in meta_by_column.items()
            ],
        }

    numeric_keys = ["unit", "valid_min"]
    metrics = ["price", "cap", "volume"]
    missing_by_column = {
        "coin": numeric_keys,
        "day": numeric_keys,
        **dict.fromkeys(metrics, []),
    }
    staging = [
        make_model(
            "bronze", **missing_by_column, stamp=numeric_keys, payload=numeric_keys
        ),
        make_model("silver", **missing_by_column),
    ]
    marts = [
        make_model("gold", **missing_by_column | dict.fromkeys(metrics, ["nullable"]))
    ]
    violations_df = violations(documents(spark, {"models": staging}, {"models": marts}))
    assert collect_sorted_rows(
        violations_df.groupBy("model_name", "detail").count()
    ) == [
        ("bronze", "unit,valid_min", 4),
        ("gold", "nullable", 3),
        ("gold", "unit,valid_min", 2),
        ("silver", "unit,valid_min", 2),
    ]


@pytest.mark.parametrize(
    ("contents", "passed"),
    [([], False), ([{}], True), ([{}, make_spec_with_semantic_type("money")], False)],
)
def test_catalog_audit_requires_documents_and_no_violations(spark, contents, passed):
    assert summarize_catalog_audit(documents(spark, *contents)).first().passed is passed


def test_read_contract_files_scans_model_directories_and_tolerates_invalid_yaml(
    spark, tmp_path
):
    pytest.importorskip("yaml")
    # The malformed and malicious files are synthetic test data.
    files = {
        "a/models/schema.yml": "base: &b {unit: USD}\nmeta: {<<: *b, since: 2026-03-01, 5: .inf}",
        "b/c/models/deep/er/schema.yaml": "# nothing yet\n",
        "d/models/schema.yml": "models: [unclosed",
        "e/models/schema.yml": "!!python/object/apply:os.getcwd []",
        "a/seeds/schema.yml": "ignored: true",
        "a/models/other.yml": "ignored: true",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    contracts_df = read_contract_files(spark, str(tmp_path))
    bodies = dict(collect_sorted_rows(contracts_df))
    assert list(bodies) == list(files)[:4]
    assert json.loads(bodies["a/models/schema.yml"])["meta"] == {
        "unit": "USD",
        "since": "2026-03-01",
        "5": "inf",
    }
    assert collect_sorted_rows(violations(contracts_df), "doc_path", "rule_name") == [
        (name, "unreadable") for name in list(files)[2:4]
    ]
