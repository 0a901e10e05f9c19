"""DuckDB reference SQL used to test the load queries."""

from assayer.sql_parts import (
    LATEST_OK_RESPONSES,
    BRONZE,
    CUTOFF,
    FACT_COLUMNS,
    HAS_METRICS,
    LOADABLE,
    LATEST_GOLD_DATE,
    RESPONSES,
    RUN_TIME,
    SILVER,
    SILVER_DAILY_AUDIT,
    coin_days,
    explode_date_range,
    object_path,
)

_GOLD_AFTER_BATCH = f"""
    SELECT {FACT_COLUMNS} FROM batch
    UNION ALL SELECT {FACT_COLUMNS} FROM gold_metrics ANTI JOIN batch USING (coin_id, as_of_date)
"""

_BATCH_OF_PASSING_COINS = f"""batch AS (
    SELECT * FROM wanted LEFT JOIN answers USING (coin_id, as_of_date)
    QUALIFY bool_and({LOADABLE}) OVER (PARTITION BY coin_id) AND as_of_date >= {CUTOFF}
)"""

_AUDITED_SILVER = f"""{SILVER}, audited AS (
    SELECT * FROM silver WHERE coin_id IN (
        SELECT coin_id FROM silver GROUP BY coin_id
        HAVING bool_and({LOADABLE}) AND count(*) = count(DISTINCT as_of_date)
    )
)"""

DAILY_LOAD = f"""
    WITH {LATEST_OK_RESPONSES}, flagged AS (SELECT coin_id FROM coins WHERE lower(backfill_flag) = 'true'), wanted AS (
        SELECT coin_id, DATE '2026-03-10' AS as_of_date FROM flagged
        UNION ALL
        SELECT * FROM ({coin_days("2026-02-07", "2026-03-08")}) ANTI JOIN flagged USING (coin_id)
    ), {_BATCH_OF_PASSING_COINS}
    {_GOLD_AFTER_BATCH}
"""

BACKFILL_LOAD = f"""
    WITH {LATEST_OK_RESPONSES}
    SELECT coin_id, count(doc) AS answered_days,
           CASE WHEN count(doc) < 30 THEN 'fetch_failed'
                WHEN NOT bool_and({HAS_METRICS}) THEN 'bronze_rejected'
                WHEN bool_or(price_usd < 0) THEN 'silver_rejected'
                ELSE 'published' END AS outcome,
           outcome = 'published' AS backfill_complete,
           if(backfill_complete, count(*), 0) AS gold_count,
           if(backfill_complete, min(as_of_date), NULL) AS first_day,
           if(backfill_complete, max(as_of_date), NULL) AS last_day,
           if(backfill_complete, avg(price_usd), NULL) AS mean_price_usd
    FROM ({coin_days("2026-02-07", "2026-03-08")}) LEFT JOIN answers USING (coin_id, as_of_date)
    GROUP BY coin_id
"""

LOAD_RESTART = f"""
    WITH {LATEST_OK_RESPONSES}, wanted AS ({coin_days("2026-03-04", "2026-03-10")}), {_BATCH_OF_PASSING_COINS}
    {_GOLD_AFTER_BATCH}
"""

SCHEDULED_RUN_SEQUENCE = f"""
    WITH {RESPONSES}, runs AS (
        SELECT coin_id, as_of_date AS loaded_on FROM ({coin_days("2026-03-08", "2026-03-10")})
    ), wanted AS (
        SELECT *, false AS backfill, loaded_on AS as_of_date FROM runs
        UNION ALL SELECT *, true, {explode_date_range("(loaded_on - 31)", "(loaded_on - 2)")} FROM runs
    ), seen AS (
        SELECT w.*, price_usd, market_cap_usd, volume_usd
        FROM wanted w LEFT JOIN responses r
          ON r.coin_id = w.coin_id AND r.as_of_date = w.as_of_date AND http_status = 200
         AND epoch_us(received_at) < epoch_us(loaded_on + 1)
        QUALIFY row_number() OVER (
            PARTITION BY w.coin_id, w.as_of_date, loaded_on ORDER BY received_at DESC, response_id DESC
        ) = 1
    ), passing AS (
        SELECT * FROM seen QUALIFY bool_and({LOADABLE}) OVER (PARTITION BY coin_id, loaded_on, backfill)
    ), flags AS (SELECT coin_id, min(loaded_on) AS flagged_on FROM passing WHERE backfill GROUP BY ALL)
    SELECT {FACT_COLUMNS}, loaded_on FROM passing JOIN flags USING (coin_id)
    WHERE if(backfill, loaded_on = flagged_on, loaded_on > flagged_on)
"""

GAP_REPAIR_LOAD = f"""
    WITH {LATEST_OK_RESPONSES}, starts AS (SELECT coin_id, min(as_of_date) AS first_day FROM gold_metrics GROUP BY ALL)
    SELECT {FACT_COLUMNS}, false AS repaired FROM gold_metrics
    UNION ALL
    SELECT {FACT_COLUMNS}, true
    FROM answers JOIN starts USING (coin_id) ANTI JOIN gold_metrics USING (coin_id, as_of_date)
    WHERE as_of_date BETWEEN first_day AND DATE '2026-03-10' AND {LOADABLE}
"""

BRONZE_INGEST = f"""
    WITH {LATEST_OK_RESPONSES}, {BRONZE}, landed AS (
        SELECT {object_path("coin_id", "as_of_date")} AS object_path, true AS fetched, price_usd, body
        FROM ({coin_days("2026-03-04", "2026-03-10")}) JOIN answers USING (coin_id, as_of_date)
        WHERE doc IS NOT NULL
    )
    SELECT * FROM landed
    UNION ALL SELECT object_path, false, price_usd, body FROM bronze ANTI JOIN landed USING (object_path)
"""

BRONZE_KEYED_READ = f"""
    WITH {BRONZE}
    SELECT r.coin_id, logical_date AS as_of_date,
           CASE WHEN object_path IS NULL THEN 'missing' WHEN body = '' THEN 'empty'
                WHEN readable THEN 'found' ELSE 'unreadable' END AS read_status,
           landed_at, price_usd
    FROM (SELECT DISTINCT coin_id, logical_date FROM load_runs) r
    LEFT JOIN bronze ON object_path = {object_path("r.coin_id", "logical_date")}
"""

BRONZE_QUARANTINE = f"""
    WITH {BRONZE}, judged AS (
        SELECT *, CASE WHEN coin_id IS NULL OR as_of_date IS NULL THEN 'bad_path'
                       WHEN NOT readable THEN 'unreadable'
                       WHEN NOT {HAS_METRICS} THEN 'null_metric'
                       WHEN price_usd < 0 THEN 'negative_price' END AS fault
        FROM bronze
    )
    SELECT object_path, coin_id, as_of_date,
           coalesce(fault, if(row_number() OVER rivals = 1, 'accepted', 'superseded')) AS verdict
    FROM judged WINDOW rivals AS (PARTITION BY coin_id, as_of_date, fault ORDER BY landed_at DESC, object_path)
"""

SILVER_LOAD = f"""
    WITH {BRONZE}, fresh AS (
        SELECT w.*, {RUN_TIME} AS ingested_at, price_usd, market_cap_usd, volume_usd, payload, true AS reloaded
        FROM ({coin_days("2026-02-25", "2026-03-09")}) w
        JOIN bronze ON object_path = {object_path("w.coin_id", "w.as_of_date")} AND readable
    )
    SELECT * FROM fresh
    UNION ALL
    SELECT * EXCLUDE (file_path), false FROM silver_rows ANTI JOIN fresh
      ON starts_with(file_path, 'silver/history/coin=' || fresh.coin_id || '/as_of_date=' || fresh.as_of_date || '/')
"""

SILVER_COMPACTION = f"""
    WITH {SILVER}
    SELECT {FACT_COLUMNS}, ingested_at, count(*) OVER (PARTITION BY coin_id, as_of_date) AS source_count
    FROM silver WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coin_id, as_of_date
        ORDER BY ingested_at DESC NULLS LAST, file_path, price_usd DESC NULLS LAST,
                 market_cap_usd DESC NULLS LAST, volume_usd DESC NULLS LAST
    ) = 1
"""

GOLD_FULL_BUILD = f"WITH {_AUDITED_SILVER} SELECT {FACT_COLUMNS} FROM audited"

GOLD_INCREMENTAL_LOAD = f"""
    WITH {_AUDITED_SILVER}, batch AS (SELECT * FROM audited WHERE as_of_date >= {CUTOFF})
    {_GOLD_AFTER_BATCH}
"""

GOLD_TARGETED_REFRESH = f"""
    WITH {_AUDITED_SILVER}, batch AS (
        SELECT {FACT_COLUMNS} FROM audited WHERE as_of_date < {LATEST_GOLD_DATE} - 35 EXCEPT SELECT {FACT_COLUMNS} FROM gold_metrics
    )
    SELECT {FACT_COLUMNS}, true AS refreshed FROM batch
    UNION ALL SELECT {FACT_COLUMNS}, false FROM gold_metrics ANTI JOIN batch USING (coin_id, as_of_date)
"""

GOLD_DELETE_INSERT = f"""
    WITH {SILVER}, batch AS (SELECT * FROM silver WHERE as_of_date >= {CUTOFF})
    SELECT {FACT_COLUMNS}, true AS from_batch FROM batch
    UNION ALL SELECT {FACT_COLUMNS}, false FROM gold_metrics ANTI JOIN batch USING (coin_id, as_of_date)
"""

WRITE_AUDIT_PUBLISH = f"""
    WITH {SILVER_DAILY_AUDIT}, batch AS (
        SELECT * FROM silver JOIN silver_days USING (as_of_date) WHERE passed
    ), gold AS ({_GOLD_AFTER_BATCH})
    SELECT as_of_date, row_count AS batch_count, null_rows, repeated_keys, negative_prices, passed AS published,
           count(coin_id) AS gold_count, coalesce(sum(price_usd) FILTER (isfinite(price_usd)), 0) AS gold_price_sum
    FROM silver_days LEFT JOIN gold USING (as_of_date) WHERE as_of_date IS NOT NULL GROUP BY ALL
"""

CONCURRENT_GOLD_PUBLISH = f"""
    SELECT version, as_of_date, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count, 1 AS publishers
    FROM (SELECT 1 AS version, * FROM gold_metrics UNION ALL SELECT 2, * FROM ({GOLD_INCREMENTAL_LOAD}))
    GROUP BY version, as_of_date
"""
