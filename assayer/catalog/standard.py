"""The metadata standard that table contracts must meet."""

# Required keys in model and column meta blocks. A key with a null value counts as present.
MODEL_KEYS = [
    "ai_contract_version",
    "layer",
    "owner_team",
    "grain",
    "refresh_cadence",
    "pii",
]
COLUMN_KEYS = ["semantic_type", "nullable", "unit", "valid_min"]

# Allowed values for a column's semantic_type.
SEMANTIC_TYPES = [
    "identifier",
    "date",
    "timestamp",
    "currency_usd",
    "percentage",
    "count",
    "ratio",
    "json",
    "string",
    "boolean",
]

# Placeholders used in reports when a name or owner is missing or not a string.
UNNAMED_MODEL = "<missing-model-name>"
UNNAMED_COLUMN = "<missing-column-name>"
UNOWNED = "<unowned>"
