"""DuckDB SQL fragments shared by the ``sql`` module of each package.

Those modules contain reference queries written for clarity rather than performance. The library never
runs them; the tests compare their results with the output of the Spark jobs.
"""

FACT_COLUMNS = "coin_id, as_of_date, price_usd, market_cap_usd, volume_usd"
HAS_METRICS = (
    "(price_usd IS NOT NULL AND market_cap_usd IS NOT NULL AND volume_usd IS NOT NULL)"
)
LOADABLE = f"({HAS_METRICS} AND price_usd >= 0)"
RUN_TIME = "TIMESTAMPTZ '2026-03-10 06:00:00+00'"
LATEST_GOLD_DATE = "(SELECT max(as_of_date) FROM gold_metrics)"
CUTOFF = f"(coalesce({LATEST_GOLD_DATE}, DATE '1900-01-01') - 35)"


def try_parse_json(text: str) -> str:
    """Return SQL that parses text as JSON, yielding null if it is invalid."""
    return f"CASE WHEN json_valid({text}) THEN {text}::JSON END"


def number(text: str) -> str:
    """Return SQL that casts text to a double, yielding null unless it is a valid JSON number."""
    pattern = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def metrics(document: str, json_path: str = "$.market_data") -> str:
    """Return SQL that extracts the three metric columns from a parsed document."""
    fields = {
        "price_usd": "current_price",
        "market_cap_usd": "market_cap",
        "volume_usd": "total_volume",
    }
    exprs = {
        name: f"json_extract_string({document}, '{json_path}.{field}.usd')"
        for name, field in fields.items()
    }
    return ", ".join(f"{number(expr)} AS {name}" for name, expr in exprs.items())


def coin_from_path(path: str) -> str:
    """Return SQL that extracts the coin ID from a path."""
    return f"nullif(regexp_extract({path}, 'coin=([^/]*)', 1), '')"


def date_from_path(path: str, partition_key: str) -> str:
    """Return SQL that extracts the date from a path's ``<partition_key>=<date>`` segment."""
    return rf"try_cast(regexp_extract({path}, '{partition_key}=(\d{{4}}-\d\d-\d\d)', 1) AS DATE)"


def object_path(coin_id: str, as_of_date: str) -> str:
    """Return SQL that builds the bronze object path for a coin and date."""
    return (
        f"'bronze/market/coin=' || {coin_id} || '/date=' || {as_of_date} || '/raw.json'"
    )


def to_utc_date(timestamp: str) -> str:
    """Return SQL that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def usable(column: str) -> str:
    """Return a SQL predicate that checks whether a metric is finite and positive."""
    return f"(isfinite({column}) AND {column} > 0)"


def explode_date_range(start_date: str, end_date: str) -> str:
    """Return a select expression that produces one row per date in an inclusive range."""
    return f"{start_date} + unnest(range({end_date} - {start_date} + 1))::INT"


def coin_days(start_date: str, end_date: str) -> str:
    """Return a query that pairs every tracked coin with every date between two ISO dates, inclusive."""
    date_expr = explode_date_range(f"DATE '{start_date}'", f"DATE '{end_date}'")
    return f"SELECT coin_id, {date_expr} AS as_of_date FROM coins"


BRONZE = f"""bronze AS (
    SELECT *, {coin_from_path("object_path")} AS coin_id, {date_from_path("object_path", "date")} AS as_of_date,
           {metrics("doc")}, nullif(json_extract(doc, '$.market_data')::VARCHAR, 'null') AS payload,
           coalesce(json_type(doc) = 'OBJECT', false) AS readable
    FROM (SELECT *, {try_parse_json("body")} AS doc FROM bronze_objects)
)"""

SILVER = f"""silver AS (
    SELECT * REPLACE (coalesce(coin_id, {coin_from_path("file_path")}) AS coin_id,
                      coalesce(as_of_date, {date_from_path("file_path", "as_of_date")}) AS as_of_date)
    FROM silver_rows
)"""

RESPONSES = f"""responses AS (
    SELECT *, {metrics("doc")}
    FROM (SELECT DISTINCT *, CASE WHEN http_status = 200 THEN {try_parse_json("body")} END AS doc FROM api_responses)
)"""

LATEST_OK_RESPONSES = f"""{RESPONSES}, answers AS (
    SELECT * FROM responses WHERE http_status = 200
    QUALIFY row_number() OVER (PARTITION BY coin_id, as_of_date ORDER BY received_at DESC, response_id DESC) = 1
)"""

PLANNED_REQUESTS = f"""runs AS (
    SELECT *, coalesce(lower(backfill_flag) = 'true' OR NOT run_conf.run_backfill, false) AS daily,
           least(logical_date, {to_utc_date("triggered_at")} - 1) AS anchor
    FROM load_runs
), planned AS (
    SELECT *, if(daily, logical_date, anchor - 1 - pos) AS as_of_date
    FROM (SELECT *, unnest(range(if(daily, 1, coalesce(run_conf.backfill_days, 30))))::INT AS pos FROM runs)
), extents AS (
    SELECT run_id, count(as_of_date) AS expected_dates, min(as_of_date) AS min_date, max(as_of_date) AS max_date
    FROM load_runs LEFT JOIN planned USING (run_id) GROUP BY run_id
)"""

PRICES = f"prices AS (SELECT * FROM gold_metrics WHERE {usable('price_usd')})"

CALENDAR = f"""calendar AS (
    SELECT {explode_date_range("first_day", "last_day")} AS as_of_date
    FROM (SELECT min(as_of_date) AS first_day, max(as_of_date) AS last_day FROM gold_metrics)
)"""

SILVER_DAILY_AUDIT = f"""{SILVER}, silver_days AS (
    SELECT as_of_date, count(*) AS row_count,
           count(*) FILTER (coin_id IS NULL OR as_of_date IS NULL OR NOT {HAS_METRICS}) AS null_rows,
           count(*) FILTER (price_usd < 0) AS negative_prices,
           count(DISTINCT coin_id) FILTER (copies > 1 AND as_of_date IS NOT NULL) AS repeated_keys,
           null_rows + negative_prices + repeated_keys = 0 AS passed
    FROM (SELECT *, count(*) OVER (PARTITION BY coin_id, as_of_date) AS copies FROM silver)
    GROUP BY as_of_date
)"""
