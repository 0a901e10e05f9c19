"""DuckDB reference queries that produce the expected report results for tests."""

from assayer.sql_parts import (
    BRONZE,
    CALENDAR,
    LATEST_GOLD_DATE,
    PRICES,
    SILVER,
    explode_date_range,
    number,
    try_parse_json,
    usable,
)

_RETURNS = f"""{PRICES}, returns AS (
    SELECT p.coin_id, p.as_of_date, p.price_usd / e.price_usd - 1 AS daily_return, e.market_cap_usd AS earlier_cap,
           p.price_usd <= 3 * e.price_usd AND e.price_usd <= 3 * p.price_usd AS is_plausible
    FROM prices p JOIN prices e ON e.coin_id = p.coin_id AND e.as_of_date = p.as_of_date - 1
), plausible AS (FROM returns WHERE is_plausible)"""

PRICE_REPORT = """
    SELECT row_number() OVER (ORDER BY as_of_date, coin_id) AS row_no, coin_id, as_of_date, price_usd
    FROM gold_metrics ORDER BY row_no
"""

REPORT_HEADER = """
    SELECT first(coin_id ORDER BY as_of_date, coin_id) AS coin_id, min(as_of_date) AS first_day,
           max(as_of_date) AS last_day, count(*) AS row_count, count(DISTINCT coin_id) AS coin_count
    FROM gold_metrics
"""

_CHANGE = """l.price_usd / (
    SELECT e.price_usd FROM prices e WHERE e.coin_id = l.coin_id AND e.as_of_date = l.as_of_date - {0}
) - 1 AS change_{0}d"""

LATEST_COIN_BOARD = f"""
    WITH {PRICES}, latest AS (FROM prices QUALIFY as_of_date = max(as_of_date) OVER (PARTITION BY coin_id))
    SELECT coin_id, symbol, coin_name, as_of_date, price_usd, market_cap_usd, volume_usd,
           {", ".join(_CHANGE.format(days) for days in (1, 7, 30))}
    FROM coins LEFT JOIN latest l USING (coin_id)
"""

FILLED_PRICE_SERIES = f"""
    WITH {PRICES}, days AS (
        SELECT coin_id, {explode_date_range("first_day", "last_day")} AS as_of_date
        FROM (SELECT coin_id, min(as_of_date) AS first_day, max(as_of_date) AS last_day FROM gold_metrics GROUP BY ALL)
    )
    SELECT d.coin_id, d.as_of_date, price_usd, (d.as_of_date - p.as_of_date)::INT AS age_days
    FROM days d ASOF JOIN prices p ON p.coin_id = d.coin_id AND d.as_of_date >= p.as_of_date
"""

PRICE_CANDLES = f"""
    WITH {PRICES}
    SELECT coin_id, period_kind, date_trunc(period_kind, as_of_date)::DATE AS period_start,
           first(price_usd ORDER BY as_of_date) AS open_usd, max(price_usd) AS high_usd, min(price_usd) AS low_usd,
           last(price_usd ORDER BY as_of_date) AS close_usd, count(*) AS day_count,
           sum(volume_usd) FILTER (isfinite(volume_usd) AND volume_usd >= 0) AS volume_usd
    FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM prices) GROUP BY 1, 2, 3
"""

ROLLING_PRICE_METRICS = f"""
    WITH {_RETURNS}
    SELECT coin_id, as_of_date, daily_return,
           avg(p.price_usd) OVER (days RANGE INTERVAL 6 DAY PRECEDING) AS mean_price_7d,
           avg(p.price_usd) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS mean_price_30d,
           stddev_samp(daily_return) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS volatility_30d
    FROM gold_metrics LEFT JOIN prices p USING (coin_id, as_of_date) LEFT JOIN returns USING (coin_id, as_of_date)
    WINDOW days AS (PARTITION BY coin_id ORDER BY as_of_date)
"""

MAX_DRAWDOWN = f"""
    WITH {PRICES}, falls AS (
        SELECT *, max(price_usd) OVER (PARTITION BY coin_id ORDER BY as_of_date) AS peak, 1 - price_usd / peak AS fall
        FROM prices
    ), worst AS (FROM falls QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY fall DESC, as_of_date) = 1)
    SELECT coin_id, fall AS max_drawdown,
           min(p.as_of_date) FILTER (fall > 0 AND p.price_usd = peak) AS peak_day,
           min(w.as_of_date) FILTER (fall > 0) AS trough_day,
           min(p.as_of_date) FILTER (fall > 0 AND p.price_usd >= peak AND p.as_of_date > w.as_of_date) AS recovery_day
    FROM worst w JOIN prices p USING (coin_id) GROUP BY coin_id, fall
"""

SMOOTHED_PRICE_TREND = f"""
    WITH {PRICES}
    SELECT coin_id, as_of_date,
           list_reduce(history, lambda ema, price: 2 / 13 * price + 11 / 13 * ema) AS ema_12,
           list_reduce(history, lambda ema, price: 2 / 27 * price + 25 / 27 * ema) AS ema_26
    FROM (SELECT *, list(price_usd) OVER (PARTITION BY coin_id ORDER BY as_of_date) AS history FROM prices)
"""

MARKET_CAP_RANKING = f"""
    WITH ranked AS (
        SELECT coin_id, as_of_date, rank() OVER (PARTITION BY as_of_date ORDER BY market_cap_usd DESC) AS cap_rank,
               market_cap_usd / sum(market_cap_usd) OVER (PARTITION BY as_of_date) AS market_share
        FROM gold_metrics WHERE {usable("market_cap_usd")}
    )
    SELECT r.*, e.cap_rank - r.cap_rank AS rank_change
    FROM ranked r LEFT JOIN ranked e ON e.coin_id = r.coin_id AND e.as_of_date = r.as_of_date - 1
"""

TOP_MOVERS = f"""
    WITH {_RETURNS}
    SELECT as_of_date, if(daily_return > 0, 'gain', 'loss') AS direction,
           (row_number() OVER (
               PARTITION BY as_of_date, direction ORDER BY abs(daily_return) DESC, coin_id
           ))::INT AS place,
           coin_id, daily_return
    FROM returns WHERE daily_return <> 0 QUALIFY place <= 10
"""

MARKET_INDEX = f"""
    WITH {_RETURNS}, {CALENDAR}, days AS (
        SELECT as_of_date, count(coin_id) AS member_count,
               coalesce(sum(daily_return * earlier_cap) / sum(earlier_cap), 0) AS market_return
        FROM calendar LEFT JOIN (FROM plausible WHERE {usable("earlier_cap")}) USING (as_of_date) GROUP BY ALL
    )
    SELECT *, 100 * product(1 + market_return) OVER (ORDER BY as_of_date) AS index_level FROM days
"""

RETURN_CORRELATIONS = f"""
    WITH {_RETURNS}, leaders AS (
        SELECT coin_id FROM gold_metrics WHERE as_of_date = {LATEST_GOLD_DATE} AND {usable("market_cap_usd")}
        ORDER BY market_cap_usd DESC, coin_id LIMIT 20
    )
    SELECT c.coin_id, l.coin_id AS leader_id, count(*) AS common_days,
           if(count(DISTINCT c.daily_return) > 1 AND count(DISTINCT l.daily_return) > 1,
              corr(c.daily_return, l.daily_return), NULL) AS correlation
    FROM plausible c JOIN (FROM plausible SEMI JOIN leaders USING (coin_id)) l USING (as_of_date)
    WHERE c.coin_id <> l.coin_id GROUP BY 1, 2 HAVING count(*) >= 30
"""

COIN_MARKET_BETA = f"""
    WITH {_RETURNS}
    SELECT coin_id, count(*) AS return_days,
           if(count(DISTINCT market) > 1, regr_slope(daily_return, market), NULL) AS beta,
           if(count(DISTINCT market) > 1, regr_intercept(daily_return, market), NULL) AS alpha,
           if(count(DISTINCT market) > 1 AND count(DISTINCT daily_return) > 1,
              corr(daily_return, market) ** 2, NULL) AS r_squared
    FROM (SELECT *, avg(daily_return) OVER (PARTITION BY as_of_date) AS market FROM plausible)
    GROUP BY coin_id HAVING count(*) >= 30
"""

CURRENCY_QUOTES = f"""
    WITH {BRONZE}, blocks AS (
        SELECT *, json_extract(doc, '$.market_data.' || field) AS block
        FROM (SELECT *, unnest(['current_price', 'market_cap', 'total_volume']) AS field FROM bronze)
        WHERE coin_id IS NOT NULL AND as_of_date IS NOT NULL AND json_type(block) = 'OBJECT'
    ), amounts AS (
        SELECT blocks.*, quote.key AS currency, {number("(quote.value ->> '$')")} AS amount
        FROM blocks, json_each(block) quote
    )
    SELECT object_path, currency, coin_id, as_of_date, max(amount) FILTER (field = 'current_price') AS price,
           max(amount) FILTER (field = 'market_cap') AS market_cap,
           max(amount) FILTER (field = 'total_volume') AS volume
    FROM amounts GROUP BY ALL
"""

IMPLIED_FX_RATES = f"""
    WITH {SILVER}, blocks AS (
        SELECT as_of_date, json_extract({try_parse_json("payload")}, '$.current_price') AS block FROM silver
    ), amounts AS (
        SELECT as_of_date, quote.key AS currency, {number("(quote.value ->> '$')")} AS amount,
               {number("(block ->> '$.usd')")} AS usd
        FROM blocks, json_each(block) quote
    )
    SELECT as_of_date, currency, count(*) AS quote_count, median(amount / usd) AS median_rate,
           min(amount / usd) AS min_rate, max(amount / usd) AS max_rate
    FROM amounts WHERE as_of_date IS NOT NULL AND currency <> 'usd' AND amount > 0 AND usd > 0 GROUP BY ALL
"""
