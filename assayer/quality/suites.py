"""Data quality check suites for each layer."""

from assayer.model import FACT_COLUMNS, KEY
from assayer.operators.checks import RowCheck, CheckSuite, not_negative, not_null

_HAS_PAYLOAD = RowCheck("not_null", "payload", "NOT has_payload")
_READABLE = RowCheck("readable", "body", "NOT readable")

BRONZE_SUITE = CheckSuite(
    [*not_null(*FACT_COLUMNS, "ingested_at"), _HAS_PAYLOAD, _READABLE], KEY
)

SILVER_SUITE = CheckSuite([*not_null(*FACT_COLUMNS), *not_negative("price_usd")], KEY)

# Non-blocking lower-bound checks: violations are only reported.
SILVER_ADVISORY_CHECKS = not_negative("market_cap_usd", "volume_usd")

# Metrics are already validated in silver, so gold only revalidates the key.
GOLD_SUITE = CheckSuite(not_null(*KEY), KEY)

# Silver checks for the daily validation result: a row with multiple nulls counts as one failure.
SILVER_DAY_SUITE = CheckSuite(
    [
        RowCheck(
            "null",
            "rows",
            " OR ".join(check.fails for check in not_null(*FACT_COLUMNS)),
        ),
        RowCheck("negative", "prices", "price_usd < 0"),
    ],
    KEY,
)

# Minimum requirements for any table of landed snapshots, regardless of the fields extracted downstream.
LANDED_SUITE = CheckSuite([*not_null(*KEY, "ingested_at"), _HAS_PAYLOAD])
