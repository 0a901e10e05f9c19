"""Data model shared by all jobs: one snapshot of three USD metrics per coin and UTC day."""

KEY = ["coin_id", "as_of_date"]

# Maps each metric column to the field in a snapshot's market_data that holds its values by currency.
METRIC_FIELDS = {
    "price_usd": "current_price",
    "market_cap_usd": "market_cap",
    "volume_usd": "total_volume",
}
METRICS = list(METRIC_FIELDS)

FACT_COLUMNS = KEY + METRICS
FACT_SCHEMA = "coin_id string, as_of_date date, price_usd double, market_cap_usd double, volume_usd double"

# Sort columns that order API responses by arrival.
ARRIVAL_ORDER = ["received_at", "response_id"]

# Load defaults, in days: fetch batch size, initial backfill length, and the lookback gold reloads for corrections.
BATCH_SIZE = 20
BACKFILL_DAYS = 30
LOOKBACK_DAYS = 35
