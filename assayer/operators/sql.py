"""DuckDB reference SQL used to test the worklist and staging queries."""

from assayer.sql_parts import (
    BRONZE,
    CUTOFF,
    FACT_COLUMNS,
    PLANNED_REQUESTS,
    RESPONSES,
    RUN_TIME,
    SILVER,
)

DATE_WORKLIST = f"""
    WITH {PLANNED_REQUESTS}
    SELECT run_id, coin_id, as_of_date, if(daily, 'daily', 'backfill') AS run_mode, pos FROM planned
"""

WORKLIST_BATCHES = f"""
    WITH {PLANNED_REQUESTS}, turns AS (
        SELECT *, row_number() OVER (PARTITION BY coin_id, as_of_date ORDER BY triggered_at, run_id) AS turn
        FROM planned
    )
    SELECT run_id, pos // 20 AS batch_no, coin_id, count(*) AS day_count, max(as_of_date) AS newest_day,
           min(as_of_date) AS oldest_day, count(*) FILTER (turn > 1) AS repeat_days
    FROM turns GROUP BY ALL
"""

BRONZE_STAGING = f"""
    WITH {BRONZE}
    SELECT object_path, coin_id, as_of_date, {RUN_TIME} AS ingested_at,
           price_usd, market_cap_usd, volume_usd, payload,
           NOT readable
           OR (price_usd IS NULL AND (doc ->> '$.market_data.current_price.usd') IS NOT NULL)
           OR (market_cap_usd IS NULL AND (doc ->> '$.market_data.market_cap.usd') IS NOT NULL)
           OR (volume_usd IS NULL AND (doc ->> '$.market_data.total_volume.usd') IS NOT NULL) AS malformed
    FROM bronze
"""

SILVER_STAGING = f"WITH {SILVER} SELECT {FACT_COLUMNS} FROM silver"

LAYERS_BY_DAY = f"""
    WITH {BRONZE}, {SILVER}, b AS (
        SELECT as_of_date, count(*) AS n, count(DISTINCT coin_id) AS coins,
               max(price_usd) FILTER (isfinite(price_usd)) AS top
        FROM bronze GROUP BY ALL
    ), s AS (
        SELECT as_of_date, count(*) AS n, count(DISTINCT coin_id) AS coins,
               max(price_usd) FILTER (isfinite(price_usd)) AS top
        FROM silver GROUP BY ALL
    )
    SELECT coalesce(b.as_of_date, s.as_of_date) AS as_of_date,
           coalesce(b.n, 0) AS bronze_count, coalesce(s.n, 0) AS silver_count,
           coalesce(b.coins, 0) AS bronze_coins, coalesce(s.coins, 0) AS silver_coins,
           b.top AS bronze_max_price, s.top AS silver_max_price
    FROM b FULL JOIN s ON b.as_of_date IS NOT DISTINCT FROM s.as_of_date
"""

PATH_KEYS = f"WITH {BRONZE} SELECT object_path, coin_id, as_of_date FROM bronze"

METRIC_EXTRACT = f"""
    WITH {RESPONSES}
    SELECT response_id, {FACT_COLUMNS} FROM (SELECT response_id FROM api_responses) JOIN responses USING (response_id)
"""

PAYLOAD_JSON = f"""
    WITH {RESPONSES}
    SELECT response_id, coin_id, as_of_date, nullif((doc -> '$.market_data')::VARCHAR, 'null') AS payload
    FROM (SELECT response_id FROM api_responses) JOIN responses USING (response_id)
"""

INGEST_STAMP = (
    f"SELECT object_path, landed_at, {RUN_TIME} AS ingested_at FROM bronze_objects"
)

LOOKBACK_FILTER = (
    f"WITH {SILVER} SELECT {FACT_COLUMNS} FROM silver WHERE as_of_date >= {CUTOFF}"
)
