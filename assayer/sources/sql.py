"""DuckDB reference SQL for the fetch and scan queries, used by the tests."""

from assayer.sql_parts import RESPONSES, coin_days, coin_from_path, date_from_path

# One attempt per batch: request dates in descending order and stop at the first failure.
_ATTEMPT_CTE_TEMPLATE = """try_{this} AS (
    SELECT coin_id, as_of_date, batch_no, outcomes,
           requests + asked::INT AS requests, fetched OR (asked AND ok) AS fetched,
           tries + (NOT done)::INT AS tries, if(done, NULL, stop_day) AS failed_date,
           done OR stop_day IS NULL AS done
    FROM (
        SELECT *, NOT done AND coalesce(as_of_date >= stop_day, true) AS asked
        FROM (
            SELECT *, max(as_of_date) FILTER (NOT ok) OVER (PARTITION BY coin_id, batch_no) AS stop_day
            FROM (SELECT *, coalesce(outcomes[least(requests + 1, len(outcomes))], false) AS ok FROM try_{last})
        )
    )
)"""

SNAPSHOT_FETCH = f"""
    WITH {RESPONSES}, try_0 AS (
        SELECT coin_id, as_of_date, ((DATE '2026-03-08' - as_of_date) // 20)::INT AS batch_no,
               list(doc IS NOT NULL ORDER BY received_at, response_id) AS outcomes,
               0 AS requests, false AS fetched, 0 AS tries, false AS done
        FROM ({coin_days("2026-02-07", "2026-03-08")}) LEFT JOIN responses USING (coin_id, as_of_date)
        GROUP BY coin_id, as_of_date
    ), {", ".join(_ATTEMPT_CTE_TEMPLATE.format(this=attempt + 1, last=attempt) for attempt in range(4))}
    SELECT coin_id, batch_no, max(tries) AS tries, sum(requests)::BIGINT AS requests,
           count(*) FILTER (fetched) AS fetched_days, bool_and(done) AS succeeded, max(failed_date) AS failed_date,
           'https://market.example/api/v3/coins/' || coin_id || '/history?date=' || max(as_of_date) AS first_url
    FROM try_4 GROUP BY coin_id, batch_no
"""

SILVER_SCAN = f"""
    SELECT *, {coin_from_path("file_path")} AS folder_coin, {date_from_path("file_path", "as_of_date")} AS folder_day
    FROM silver_rows
"""
