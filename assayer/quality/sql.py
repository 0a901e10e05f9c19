"""DuckDB SQL reference implementations of the audit queries, used by the tests."""

from assayer.sql_parts import (
    BRONZE,
    CALENDAR,
    CUTOFF,
    FACT_COLUMNS,
    LOADABLE,
    LATEST_GOLD_DATE,
    PRICES,
    SILVER,
    explode_date_range,
    metrics,
    try_parse_json,
    usable,
)


def _row_check(name: str, subject: str, table: str, failure_condition: str) -> str:
    return (
        f"SELECT '{name}', '{subject}', count(*) FROM {table} WHERE {failure_condition}"
    )


def _null_checks(table: str, columns: str) -> list[str]:
    return [
        _row_check("not_null", column, table, f"{column} IS NULL")
        for column in columns.split(", ")
    ]


def _unique_check(table: str) -> str:
    key_counts = (
        f"(SELECT coin_id, as_of_date, count(*) AS n FROM {table} GROUP BY ALL)"
    )
    return _row_check(
        "unique",
        "key",
        key_counts,
        "n > 1 AND coin_id IS NOT NULL AND as_of_date IS NOT NULL",
    )


def _build_audit_query(*checks: str) -> str:
    return f"""
        WITH {BRONZE}, {SILVER}, stamped AS (SELECT *, landed_at AS ingested_at FROM bronze)
        SELECT *, failures = 0 AS passed FROM ({" UNION ALL ".join(checks)}) results(check_name, subject, failures)
    """


BRONZE_AUDIT = _build_audit_query(
    *_null_checks("stamped", f"{FACT_COLUMNS}, ingested_at, payload"),
    _unique_check("bronze"),
    _row_check("readable", "body", "bronze", "NOT readable"),
)

SILVER_AUDIT = _build_audit_query(
    *_null_checks("silver", FACT_COLUMNS),
    _unique_check("silver"),
    _row_check("not_negative", "price_usd", "silver", "price_usd < 0"),
)

LAKE_AUDIT = f"""
    SELECT 'landed' AS layer, * FROM ({_build_audit_query(*_null_checks("stamped", "coin_id, as_of_date, payload, ingested_at"))})
    UNION ALL SELECT 'bronze', * FROM ({BRONZE_AUDIT})
    UNION ALL SELECT 'silver', * FROM ({SILVER_AUDIT})
    UNION ALL SELECT 'gold', *
    FROM ({_build_audit_query(*_null_checks("gold_metrics", "coin_id, as_of_date"), _unique_check("gold_metrics"))})
"""

NEGATIVE_PRICE_ROWS = (
    f"WITH {SILVER} SELECT {FACT_COLUMNS} FROM silver WHERE price_usd < 0"
)

SILVER_FAILING_ROWS = f"""
    WITH {SILVER}, cells AS (
        SELECT file_path, coin_id, as_of_date,
               unnest(['coin_id', 'as_of_date', 'price_usd', 'market_cap_usd', 'volume_usd']) AS subject,
               unnest([length(coin_id), year(as_of_date), price_usd, market_cap_usd, volume_usd]) AS bad_value
        FROM silver
    )
    SELECT file_path, coin_id, as_of_date, if(bad_value IS NULL, 'not_null', 'not_negative') AS check_name,
           subject, bad_value, bad_value IS NULL OR subject = 'price_usd' AS blocking
    FROM cells WHERE bad_value IS NULL OR bad_value < 0
"""

DUPLICATE_KEYS = f"""
    WITH {BRONZE}, {SILVER}
    SELECT layer, coin_id, as_of_date, count(*) AS row_count, count(DISTINCT path) AS file_count,
           min(path) AS first_path
    FROM (
        SELECT 'bronze' AS layer, coin_id, as_of_date, object_path AS path FROM bronze
        UNION ALL SELECT 'silver', coin_id, as_of_date, file_path FROM silver
    )
    WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

GOLD_FRESHNESS = f"""
    SELECT *, if(newest_day > DATE '2026-02-26', 0, DATE '2026-02-26' - newest_day)::INT AS days_behind,
           coalesce(newest_day >= DATE '2026-02-26', false) AS fresh
    FROM (
        SELECT 'coin' AS check_scope, coin_id, max(as_of_date) AS newest_day
        FROM coins FULL JOIN gold_metrics USING (coin_id) GROUP BY coin_id
        UNION ALL SELECT 'table', NULL, {LATEST_GOLD_DATE}
    )
"""

_COMPARISON_TEMPLATE = """CASE WHEN {0}.n IS NULL AND {1}.n IS NULL THEN 'absent'
    WHEN {1}.n IS NULL THEN 'source_only' WHEN {0}.n IS NULL THEN 'target_only'
    WHEN {0}.n > 1 OR {1}.n > 1 THEN 'repeated'
    WHEN {0}.figures IS NOT DISTINCT FROM {1}.figures THEN 'equal' ELSE 'different' END"""

_PER_KEY_TEMPLATE = """SELECT coin_id, as_of_date, count(*) AS n, first([price_usd, market_cap_usd, volume_usd]) AS figures
    FROM {0} WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL GROUP BY ALL"""

LAYER_RECONCILIATION = f"""
    WITH {BRONZE}, {SILVER}, b AS ({_PER_KEY_TEMPLATE.format("bronze")}), s AS ({_PER_KEY_TEMPLATE.format("silver")}),
         g AS ({_PER_KEY_TEMPLATE.format("gold_metrics")})
    SELECT coin_id, as_of_date,
           coalesce(b.n, 0) AS bronze_count, coalesce(s.n, 0) AS silver_count, coalesce(g.n, 0) AS gold_count,
           {_COMPARISON_TEMPLATE.format("b", "s")} AS bronze_to_silver, {_COMPARISON_TEMPLATE.format("s", "g")} AS silver_to_gold
    FROM b FULL JOIN s USING (coin_id, as_of_date) FULL JOIN g USING (coin_id, as_of_date)
"""

PAYLOAD_CONSISTENCY = f"""
    WITH both_sides AS (
        SELECT file_path, [s.price_usd, s.market_cap_usd, s.volume_usd] AS stored, {metrics("doc", "$")}
        FROM (SELECT *, {try_parse_json("payload")} AS doc FROM silver_rows) s
    )
    SELECT * FROM (
        SELECT file_path, unnest(['price_usd', 'market_cap_usd', 'volume_usd']) AS metric,
               unnest(stored) AS stored_value, unnest([price_usd, market_cap_usd, volume_usd]) AS payload_value
        FROM both_sides
    ) WHERE stored_value IS DISTINCT FROM payload_value
"""

_UNPIVOT_TEMPLATE = """SELECT '{0}' AS target_table, row_no, column_name, cell
    FROM (SELECT row_number() OVER () AS row_no, COLUMNS(*)::VARCHAR FROM {0})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))"""

# CTEs that evaluate each rule in a relation named `rules` by checking every value in its target columns.
RULE_OUTCOMES = f"""cells AS (
    {" UNION ALL ".join(_UNPIVOT_TEMPLATE.format(table) for table in ("api_responses", "silver_rows", "gold_metrics"))}
), known AS (
    SELECT table_name AS target_table, list(column_name) AS names,
           list(column_name) FILTER (data_type IN ('INTEGER', 'BIGINT', 'DOUBLE')) AS numeric_names
    FROM information_schema.columns WHERE table_name IN ('api_responses', 'silver_rows', 'gold_metrics')
    GROUP BY ALL
), valid_rules AS (
    SELECT rules.* FROM rules JOIN known USING (target_table)
    WHERE len(target_columns) > 0 AND list_count(target_columns) = len(target_columns) AND (
        rule_kind IN ('not_null', 'unique') AND list_has_all(names, target_columns)
        OR rule_kind = 'min' AND list_has_all(numeric_names, target_columns) AND valid_min IS NOT NULL
    )
), ruled_rows AS (
    SELECT rule_id, row_no, bool_or(cell IS NULL) AS has_null,
           list(if(cell = '-0.0', '0.0', cell) ORDER BY column_name) AS combination,
           bool_or(try_cast(cell AS DOUBLE) < valid_min) AS too_low
    FROM (SELECT *, unnest(target_columns) AS column_name FROM valid_rules)
    JOIN cells USING (target_table, column_name) GROUP BY ALL
), counted AS (
    SELECT rule_id, CASE rule_kind WHEN 'not_null' THEN count(*) FILTER (has_null)
                                   WHEN 'min' THEN count(*) FILTER (too_low)
                                   ELSE count(*) FILTER (turn = 2 AND NOT has_null) END AS failures
    FROM valid_rules LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY rule_id, combination) AS turn FROM ruled_rows
    ) USING (rule_id) GROUP BY rule_id, rule_kind
), outcomes AS (
    SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0 THEN 'fail' ELSE 'invalid' END AS verdict
    FROM rules LEFT JOIN counted USING (rule_id)
)"""

RULE_DRIVEN_AUDIT = f"""
    WITH rules AS (SELECT * REPLACE (if(isfinite(valid_min), valid_min, NULL) AS valid_min) FROM check_rules),
    {RULE_OUTCOMES}
    SELECT rule_id, failures, verdict FROM outcomes
"""

_CHANGES = f"""{SILVER}, clean AS (
    SELECT * FROM silver QUALIFY count(*) OVER (PARTITION BY coin_id, as_of_date) = 1
    AND coin_id IS NOT NULL AND {LOADABLE}
), changes AS (
    SELECT coin_id, as_of_date, if(g.coin_id IS NULL, 'insert', 'update') AS change_kind,
           g.price_usd AS old_price_usd, g.market_cap_usd AS old_market_cap_usd, g.volume_usd AS old_volume_usd,
           c.price_usd AS new_price_usd, c.market_cap_usd AS new_market_cap_usd, c.volume_usd AS new_volume_usd
    FROM clean c LEFT JOIN gold_metrics g USING (coin_id, as_of_date)
    WHERE [g.price_usd, g.market_cap_usd, g.volume_usd] IS DISTINCT FROM [c.price_usd, c.market_cap_usd, c.volume_usd]
)"""

GOLD_CHANGE_FEED = f"WITH {_CHANGES} SELECT * FROM changes WHERE as_of_date >= {CUTOFF}"

LOOKBACK_MISSED_CHANGES = f"""
    WITH {_CHANGES}
    SELECT coin_id, count(*) FILTER (change_kind = 'insert') AS missing_days,
           count(*) FILTER (change_kind = 'update') AS changed_days, min(as_of_date) AS oldest_day,
           ({LATEST_GOLD_DATE} - min(as_of_date))::INT AS lookback_needed
    FROM changes WHERE as_of_date < {LATEST_GOLD_DATE} - 35 GROUP BY coin_id
"""

GOLD_GAP_RANGES = f"""
    WITH expected AS (
        SELECT coin_id, last_day, {explode_date_range("first_day", "last_day")} AS as_of_date
        FROM (SELECT coin_id, min(as_of_date) AS first_day, {LATEST_GOLD_DATE} AS last_day FROM gold_metrics GROUP BY coin_id)
    ), missing AS (
        SELECT *, as_of_date - (row_number() OVER (PARTITION BY coin_id ORDER BY as_of_date))::INT AS island
        FROM expected ANTI JOIN gold_metrics USING (coin_id, as_of_date)
    )
    SELECT coin_id, min(as_of_date) AS gap_start, max(as_of_date) AS gap_end, count(*)::INT AS missing_days,
           bool_or(as_of_date = last_day) AS open_ended
    FROM missing GROUP BY coin_id, island
"""

DAILY_ROW_COUNT_AUDIT = f"""
    WITH {CALENDAR}, days AS (
        SELECT as_of_date, coalesce(list(coin_id) FILTER (coin_id IS NOT NULL), []) AS ids
        FROM calendar LEFT JOIN gold_metrics USING (as_of_date) GROUP BY ALL
    ), compared AS (
        SELECT *, coalesce(lag(ids) OVER (ORDER BY as_of_date), []) AS earlier_ids,
               avg(len(ids)) OVER (ORDER BY as_of_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS baseline
        FROM days
    )
    SELECT as_of_date, len(ids) AS row_count, len(ids) - len(list_intersect(ids, earlier_ids)) AS coins_added,
           len(earlier_ids) - len(list_intersect(ids, earlier_ids)) AS coins_dropped,
           baseline, coalesce(len(ids) < baseline / 2, false) AS is_low
    FROM compared
"""

STALE_PRICE_RUNS = f"""
    WITH {PRICES}, islands AS (
        SELECT *, as_of_date - (row_number() OVER (PARTITION BY coin_id, price_usd ORDER BY as_of_date))::INT AS island
        FROM prices
    )
    SELECT coin_id, min(as_of_date) AS first_day, max(as_of_date) AS last_day, count(*)::INT AS run_days, price_usd
    FROM islands GROUP BY coin_id, price_usd, island HAVING count(*) >= 3
"""

PRICE_SPIKE_AUDIT = f"""
    WITH {PRICES}
    SELECT p.coin_id, p.as_of_date, p.price_usd, count(*)::INT AS neighbour_count,
           median(n.price_usd) AS neighbour_median, p.price_usd / neighbour_median AS price_ratio
    FROM prices p JOIN prices n ON n.coin_id = p.coin_id AND abs(n.as_of_date - p.as_of_date) BETWEEN 1 AND 3
    GROUP BY p.coin_id, p.as_of_date, p.price_usd
    HAVING count(*) >= 3 AND (p.price_usd > 3 * neighbour_median OR p.price_usd < neighbour_median / 3)
"""

MIRRORED_FEED_GROUPS = f"""
    WITH RECURSIVE sound AS (
        FROM gold_metrics WHERE {usable("price_usd")} AND {usable("market_cap_usd")} AND {usable("volume_usd")}
    ), links AS (
        SELECT a.coin_id, b.coin_id AS other
        FROM sound a JOIN sound b USING (as_of_date, price_usd, market_cap_usd, volume_usd)
        WHERE a.coin_id <> b.coin_id GROUP BY ALL HAVING count(*) >= 5
    ), reach AS (
        SELECT coin_id, coin_id AS other FROM links
        UNION SELECT r.coin_id, l.other FROM reach r JOIN links l ON l.coin_id = r.other
    )
    SELECT coin_id, min(other) AS group_id, count(*) AS group_size,
           (SELECT count(*) FROM links WHERE links.coin_id = reach.coin_id) AS link_count
    FROM reach GROUP BY coin_id
"""

BRONZE_SCHEMA_CENSUS = f"""
    WITH RECURSIVE {BRONZE}, visited AS (
        SELECT object_path, landed_at, '$' AS field_path, doc AS node FROM bronze WHERE doc IS NOT NULL
        UNION ALL
        SELECT object_path, landed_at, field_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key), child.value
        FROM (FROM visited WHERE json_type(node) IN ('OBJECT', 'ARRAY')), json_each(node) child
    )
    SELECT field_path,
           CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
           count(DISTINCT object_path) AS object_count, min(landed_at) AS first_landed, max(landed_at) AS last_landed
    FROM visited GROUP BY ALL
"""
