"""DuckDB reference SQL for tests: the expected result of each streaming query after all input is processed."""

from assayer.sql_parts import (
    BRONZE,
    CUTOFF,
    FACT_COLUMNS,
    LOADABLE,
    RESPONSES,
    SILVER_DAILY_AUDIT,
)

STREAM_BRONZE_TO_SILVER = f"""
    WITH {BRONZE}
    SELECT {FACT_COLUMNS}, object_path, landed_at FROM bronze
    WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL AND {LOADABLE}
    QUALIFY row_number() OVER (PARTITION BY coin_id, as_of_date ORDER BY landed_at DESC, object_path) = 1
"""

STREAM_GOLD_UPSERT = f"""
    WITH {RESPONSES}, winners AS (
        SELECT {FACT_COLUMNS}, response_id FROM responses WHERE as_of_date >= {CUTOFF} AND {LOADABLE}
        QUALIFY row_number() OVER (PARTITION BY coin_id, as_of_date ORDER BY received_at DESC, response_id DESC) = 1
    )
    SELECT * FROM winners
    UNION ALL SELECT {FACT_COLUMNS}, NULL FROM gold_metrics ANTI JOIN winners USING (coin_id, as_of_date)
"""

STREAM_SILVER_AUDIT = f"WITH {SILVER_DAILY_AUDIT} SELECT * FROM silver_days"

STREAM_FETCH_HEALTH = f"""
    WITH {RESPONSES}
    SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start, count(*) AS responses,
           count(doc) AS ok_count, count(*) FILTER (http_status = 200 AND doc IS NULL) AS bad_json,
           count(*) FILTER (http_status = 429) AS throttled, count(*) FILTER (http_status IS NULL) AS timeouts,
           count(*) FILTER (http_status NOT IN (200, 429)) AS other_errors, avg(elapsed_ms) AS mean_elapsed_ms
    FROM responses GROUP BY ALL
"""

STREAM_COIN_FRESHNESS = f"""
    WITH {RESPONSES}, states AS (
        SELECT coin_id, max(received_at) AS last_received_at, max(as_of_date) FILTER (price_usd >= 0) AS newest_day,
               last(price_usd ORDER BY as_of_date, received_at, response_id) FILTER (price_usd >= 0) AS price_usd
        FROM responses GROUP BY coin_id
    )
    SELECT *, (max(newest_day) OVER () - newest_day)::INT AS days_behind FROM states
"""

STREAM_FAILURE_BURSTS = """
    WITH failures AS (
        SELECT *, received_at > lag(received_at) OVER (PARTITION BY coin_id ORDER BY received_at)
                                + INTERVAL 15 MINUTE AS apart
        FROM (SELECT DISTINCT * FROM api_responses WHERE http_status IS DISTINCT FROM 200)
    )
    SELECT coin_id, min(received_at) AS first_failure_at, max(received_at) AS last_failure_at,
           count(*) AS failures, count(DISTINCT as_of_date) AS days_affected
    FROM (SELECT *, count(*) FILTER (apart) OVER (PARTITION BY coin_id ORDER BY received_at) AS burst FROM failures)
    GROUP BY coin_id, burst HAVING count(*) >= 3
"""

STREAM_GOLD_READY_EVENTS = """
    SELECT run_id, coin_id, logical_date, min(ended_at) AS ready_at,
           min((epoch_us(ended_at) - epoch_us(triggered_at)) // 1000000) AS latency_seconds
    FROM load_runs JOIN task_attempts USING (run_id)
    WHERE stage_name = 'completeness' AND outcome = 'success' AND ended_at >= triggered_at GROUP BY ALL
"""
