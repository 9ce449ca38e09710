"""Names, types and accepted values shared by every job."""

from __future__ import annotations

KEY = "account_id"
SYNCED_AT = "synced_at"

# Raw extracts as the loader lands them: table name -> ordered (column, type).
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "subscriptions": [
        ("account_id", "string"), ("arr", "double"), ("plan_tier", "string"),
        ("seats", "double"), ("billing_interval", "string"), ("churned", "bigint"),
        ("synced_at", "timestamp"),
    ],
    "usage_stats": [
        ("account_id", "string"), ("login_frequency", "bigint"),
        ("feature_adoption", "bigint"), ("session_depth", "double"),
        ("synced_at", "timestamp"),
    ],
    "cs_touches": [
        ("account_id", "string"), ("received_cs_touch", "bigint"),
        ("is_pilot", "bigint"), ("synced_at", "timestamp"),
    ],
    "support_tickets": [
        ("account_id", "string"), ("ticket_volume", "bigint"),
        ("severe_tickets", "bigint"), ("synced_at", "timestamp"),
    ],
}

RAW_TABLES = list(RAW_SCHEMAS)

# Staged model name for each raw table, as the warehouse and its checks name them.
MODEL_OF_TABLE = {
    "subscriptions": "subscriptions",
    "usage_stats": "usage",
    "cs_touches": "touches",
    "support_tickets": "tickets",
}
TABLE_OF_MODEL = {model: table for table, model in MODEL_OF_TABLE.items()}

# Staged columns per model, in output order.
STAGED_COLUMNS: dict[str, list[str]] = {
    "subscriptions": ["account_id", "arr", "plan_tier", "seats", "billing_interval", "is_churned"],
    "usage": ["account_id", "login_frequency", "feature_adoption", "session_depth"],
    "touches": ["account_id", "is_treated", "is_pilot"],
    "tickets": ["account_id", "ticket_volume", "severe_tickets"],
}

# The account mart, in output order, with its Spark types.
MART_SCHEMA: list[tuple[str, str]] = [
    ("account_id", "string"),
    ("arr", "decimal(10,2)"),
    ("plan_tier", "string"),
    ("seats", "int"),
    ("billing_interval", "string"),
    ("login_frequency", "int"),
    ("feature_adoption", "int"),
    ("session_depth", "decimal(10,2)"),
    ("ticket_volume", "int"),
    ("severe_tickets", "int"),
    ("is_treated", "int"),
    ("is_pilot", "int"),
    ("is_churned", "int"),
]
MART_COLUMNS = [name for name, _ in MART_SCHEMA]

# Accepted values of the categorical and flag columns (exact, case-sensitive).
PLAN_TIERS = ["Starter", "Professional", "Enterprise"]
BILLING_INTERVALS = ["monthly", "annual"]
FLAG_VALUES = [0, 1]

ACCEPTED_VALUES: list[tuple[str, str, list]] = [
    ("subscriptions", "plan_tier", PLAN_TIERS),
    ("subscriptions", "billing_interval", BILLING_INTERVALS),
    ("subscriptions", "is_churned", FLAG_VALUES),
    ("touches", "is_treated", FLAG_VALUES),
    ("touches", "is_pilot", FLAG_VALUES),
]

# Model features: seven numeric, two categorical.
NUMERIC_FEATURES = [
    "arr", "seats", "login_frequency", "feature_adoption",
    "session_depth", "ticket_volume", "severe_tickets",
]
CATEGORICAL_FEATURES = ["plan_tier", "billing_interval"]
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# Some accounts have notes in it, so that its levels grow with the accounts.
FREE_TEXT_FEATURE = "plan_tier"
TREATMENT = "is_treated"
OUTCOME = "is_churned"
COHORT = "is_pilot"

# Quadrant labels.
PERSUADABLE = "Persuadable"
LOST_CAUSE = "Lost Cause"
SURE_THING = "Sure Thing"
SLEEPING_DOG = "Sleeping Dog"
QUADRANTS = [PERSUADABLE, LOST_CAUSE, SURE_THING, SLEEPING_DOG]
