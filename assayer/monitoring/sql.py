"""DuckDB reference queries used to test the run and service monitoring reports."""

from assayer.sql_parts import (
    HAS_METRICS,
    LOADABLE,
    PLANNED_REQUESTS,
    RESPONSES,
    SILVER,
    object_path,
    to_utc_date,
)

_LAST_ATTEMPTS = """last_attempts AS (
    SELECT * FROM task_attempts
    QUALIFY row_number() OVER (PARTITION BY run_id, stage_name, batch_no ORDER BY try_no DESC, attempt_id DESC) = 1
)"""

_ARRIVAL_WINDOW = (
    "arrival AS (PARTITION BY coin_id, as_of_date ORDER BY received_at, response_id)"
)

RUN_COMPLETENESS = f"""
    WITH {PLANNED_REQUESTS}, {SILVER}, found AS (
        SELECT run_id,
               {object_path("coin_id", "as_of_date")} IN (
                   SELECT object_path FROM bronze_objects WHERE body <> ''
               ) AS in_bronze,
               EXISTS (FROM silver s WHERE s.coin_id = p.coin_id AND s.as_of_date = p.as_of_date) AS in_silver
        FROM planned p
    )
    SELECT run_id, expected_dates, min_date, max_date,
           count(*) FILTER (in_bronze) AS bronze_stored, count(*) FILTER (in_silver) AS silver_stored,
           CASE WHEN bronze_stored < expected_dates THEN 'bronze_incomplete'
                WHEN silver_stored < expected_dates THEN 'silver_incomplete' ELSE 'ok' END AS verdict
    FROM extents LEFT JOIN found USING (run_id) GROUP BY run_id, expected_dates, min_date, max_date
"""

RUN_SUMMARY_LOG = f"""
    WITH {PLANNED_REQUESTS}, {_LAST_ATTEMPTS}, sums AS (
        SELECT extents.*,
               coalesce(sum(processed) FILTER (stage_name = 'ingest'), 0)::BIGINT AS bronze_processed,
               coalesce(sum(processed) FILTER (stage_name = 'silver_write'), 0)::BIGINT AS silver_processed
        FROM extents LEFT JOIN (FROM last_attempts WHERE outcome = 'success') USING (run_id) GROUP BY ALL
    )
    SELECT run_id,
           CASE WHEN bronze_processed <> expected_dates THEN 'bronze_incomplete'
                WHEN silver_processed <> expected_dates THEN 'silver_incomplete'
                ELSE 'run_completeness_ok' END AS event_name,
           expected_dates, bronze_processed, silver_processed, min_date, max_date,
           event_name = 'run_completeness_ok' AND expected_dates > 1 AS sets_flag
    FROM sums
"""

RUN_RESUME_PLAN = f"""
    WITH {PLANNED_REQUESTS}, {_LAST_ATTEMPTS}, needed AS (
        SELECT DISTINCT run_id, 0 AS stage_no, 'ingest' AS stage_name, pos // 20 AS batch_no FROM planned
        UNION ALL
        SELECT run_id, unnest([1, 2, 3, 4, 5]),
               unnest(['bronze_audit', 'silver_write', 'silver_audit', 'gold_build', 'completeness']), NULL
        FROM load_runs
    ), tasks AS (
        SELECT n.*, outcome AS last_outcome, coalesce(try_no, 0) + 1 AS next_try,
               outcome IS DISTINCT FROM 'success' AS unfinished
        FROM needed n LEFT JOIN last_attempts a
          ON a.run_id = n.run_id AND a.stage_name = n.stage_name AND a.batch_no IS NOT DISTINCT FROM n.batch_no
    )
    SELECT run_id, stage_name, batch_no, last_outcome, next_try FROM tasks t
    WHERE unfinished OR EXISTS (FROM tasks e WHERE e.run_id = t.run_id AND e.stage_no < t.stage_no AND e.unfinished)
"""

GOLD_SLA_REPORT = """
    WITH delays AS (
        SELECT logical_date, coin_id,
               epoch_us(min(ended_at) FILTER (stage_name = 'gold_build' AND outcome = 'success'))
               - epoch_us(logical_date + INTERVAL 7 HOUR) AS delay
        FROM load_runs LEFT JOIN task_attempts USING (run_id) GROUP BY logical_date, coin_id
    )
    SELECT logical_date, count(*) AS coins_due, count(*) FILTER (delay <= 0) AS on_time,
           count(*) FILTER (delay > 0) AS late, count(*) FILTER (delay IS NULL) AS never_ready,
           max(delay // 1000000) FILTER (delay > 0) AS worst_delay_seconds
    FROM delays GROUP BY ALL
"""

STAGE_RELIABILITY = f"""
    SELECT {to_utc_date("started_at")} AS started_on, stage_name, count(*) AS attempts,
           count(*) FILTER (try_no > 1) AS retries, count(*) FILTER (outcome = 'failed') AS failed,
           count(*) FILTER (outcome = 'running') AS never_ended,
           avg(took) FILTER (outcome = 'success') AS mean_success_seconds,
           coalesce(sum(took) FILTER (outcome = 'failed'), 0)::BIGINT AS seconds_lost
    FROM (SELECT DISTINCT *, floor((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS took FROM task_attempts)
    GROUP BY ALL
"""

RUN_KNOWN_PRICES = f"""
    WITH {RESPONSES}
    SELECT run_id, l.coin_id, response_id, as_of_date, price_usd
    FROM load_runs l LEFT JOIN (FROM responses WHERE price_usd >= 0) r
      ON r.coin_id = l.coin_id AND received_at <= triggered_at
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY as_of_date DESC, received_at DESC, response_id DESC) = 1
"""

SNAPSHOT_REVISION_HISTORY = f"""
    WITH {RESPONSES}, marked AS (
        SELECT *, [price_usd, market_cap_usd, volume_usd]
                  IS DISTINCT FROM lag([price_usd, market_cap_usd, volume_usd]) OVER arrival AS opens
        FROM responses WHERE {HAS_METRICS} WINDOW {_ARRIVAL_WINDOW}
    ), versions AS (
        SELECT coin_id, as_of_date, version_no, price_usd, market_cap_usd, volume_usd,
               min(received_at) AS valid_from, count(*) AS response_count
        FROM (SELECT *, (sum(opens::INT) OVER arrival)::INT AS version_no FROM marked WINDOW {_ARRIVAL_WINDOW})
        GROUP BY ALL
    )
    SELECT * EXCLUDE (response_count),
           lead(valid_from) OVER (PARTITION BY coin_id, as_of_date ORDER BY version_no) AS valid_to, response_count
    FROM versions
"""

CORRECTION_LAG_PROFILE = f"""
    WITH {RESPONSES}, changed AS (
        SELECT *, ({to_utc_date("received_at")} - as_of_date)::INT AS lag_days
        FROM responses WHERE price_usd >= 0 WINDOW {_ARRIVAL_WINDOW} QUALIFY price_usd <> lag(price_usd) OVER arrival
    )
    SELECT lag_days, count(*) AS corrections, count(DISTINCT (coin_id, as_of_date)) AS key_count,
           sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share,
           lag_days <= 35 AS within_lookback
    FROM changed GROUP BY lag_days
"""

COIN_SOURCE_SCORECARD = f"""
    WITH {RESPONSES}
    SELECT coin_id, count(*) AS responses, count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_requests,
           count(*) FILTER (http_status = 200 AND NOT good) AS bad_documents,
           count(DISTINCT as_of_date) AS days_requested, count(DISTINCT as_of_date) FILTER (good) AS days_good,
           count(*) FILTER (good AND turn = 1) AS days_first_try, days_good / days_requested AS coverage
    FROM (SELECT *, {LOADABLE} AS good, row_number() OVER arrival AS turn FROM responses WINDOW {_ARRIVAL_WINDOW})
    GROUP BY coin_id
"""

MOST_REFETCHED_KEYS = """
    SELECT coin_id, as_of_date, count(*) AS request_estimate FROM api_responses
    GROUP BY ALL HAVING count(*) >= 0.0003::DOUBLE * (SELECT count(*) FROM api_responses)
"""
