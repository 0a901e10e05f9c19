"""The declared schemas of the input tables."""

from assayer.model import FACT_SCHEMA

SCHEMAS = {
    "coins": "coin_id string, symbol string, coin_name string, backfill_flag string",
    "api_responses": (
        "response_id bigint, coin_id string, as_of_date date, received_at timestamp, http_status int, "
        "elapsed_ms int, body string"
    ),
    "bronze_objects": "object_path string, landed_at timestamp, body string",
    "silver_rows": (
        "file_path string, coin_id string, as_of_date date, ingested_at timestamp, price_usd double, "
        "market_cap_usd double, volume_usd double, payload string"
    ),
    "gold_metrics": FACT_SCHEMA,
    "load_runs": (
        "run_id bigint, coin_id string, logical_date date, triggered_at timestamp, "
        "run_conf struct<run_backfill: boolean, backfill_days: int>, backfill_flag string"
    ),
    "task_attempts": (
        "attempt_id bigint, run_id bigint, stage_name string, batch_no int, try_no int, "
        "started_at timestamp, ended_at timestamp, outcome string, processed int"
    ),
    "contract_docs": "revision_id bigint, doc_path string, committed_at timestamp, body string",
    "check_rules": (
        "rule_id bigint, target_table string, rule_kind string, target_columns array<string>, "
        "valid_min double"
    ),
    "snapshot_reviews": (
        "review_id bigint, coin_id string, as_of_date date, reviewed_at timestamp, is_bad boolean"
    ),
}
