"""Declared schemas of the input tables and the live feed messages."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of the raw transaction export, in export order.
TRANSACTION_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("transaction_date", T.DateType()),
    ("transaction_time", T.StringType()),
    ("transaction_hour", T.IntegerType()),
    ("transaction_amount", T.DoubleType()),
    ("transaction_direction", T.StringType()),
    ("transaction_status", T.StringType()),
    ("account_type", T.StringType()),
    ("account_balance", T.DoubleType()),
    ("kyc_status", T.StringType()),
    ("credit_score", T.IntegerType()),
    ("is_fraud", T.IntegerType()),
    ("merchant_category", T.StringType()),
    ("state", T.StringType()),
    ("channel", T.StringType()),
    ("branch_code", T.StringType()),
    ("device_id", T.StringType()),
    ("narration", T.StringType()),
    ("posted_at", T.TimestampType()),
)
TRANSACTION_COLUMNS: tuple[str, ...] = tuple(n for n, _ in TRANSACTION_FIELDS)
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])

# Columns the enrichment appends, in order.
ENRICHED_EXTRA_COLUMNS: tuple[str, ...] = (
    "txn_year",
    "txn_month",
    "txn_quarter",
    "txn_day_of_week",
    "is_weekend",
    "hour_band",
    "amount_usd",
    "risk_score",
    "risk_label",
    "is_large_transaction",
    "days_since_txn",
    "previous_amount",
    "amount_delta",
    "spike_flag",
)
ENRICHED_COLUMNS: tuple[str, ...] = TRANSACTION_COLUMNS + ENRICHED_EXTRA_COLUMNS

# Projection of a fraud alert, in output order.
ALERT_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "transaction_amount",
    "transaction_direction",
    "transaction_status",
    "merchant_category",
    "state",
    "channel",
    "credit_score",
    "account_balance",
    "kyc_status",
    "is_fraud",
    "risk_score",
    "risk_label",
    "spike_flag",
    "previous_amount",
    "amount_delta",
)

CUSTOMER_MASTER_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("customer_id", T.LongType()),
    ("account_type", T.StringType()),
    ("kyc_status", T.StringType()),
    ("credit_score", T.IntegerType()),
    ("account_balance", T.DoubleType()),
    ("home_state", T.StringType()),
    ("branch_code", T.StringType()),
    ("opened_on", T.DateType()),
    ("updated_at", T.TimestampType()),
)
CUSTOMER_MASTER_COLUMNS: tuple[str, ...] = tuple(n for n, _ in CUSTOMER_MASTER_FIELDS)

KYC_UPDATE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("change_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("changed_at", T.TimestampType()),
    ("op", T.StringType()),
    ("kyc_status", T.StringType()),
    ("credit_score", T.IntegerType()),
    ("account_balance", T.DoubleType()),
    ("source", T.StringType()),
)

BRANCH_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("branch_code", T.StringType()),
    ("branch_name", T.StringType()),
    ("state", T.StringType()),
    ("zone", T.StringType()),
    ("opened_on", T.DateType()),
    ("closed_on", T.DateType()),
)

FEED_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("seq_no", T.LongType()),
    ("partition_id", T.IntegerType()),
    ("ingested_at", T.TimestampType()),
    ("msg_key", T.StringType()),
    ("payload", T.StringType()),
)
FEED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FEED_FIELDS])

# Fields of a feed payload. Every field is read as raw JSON text first so
# that wrong types can be told apart from missing ones.
FEED_MESSAGE_FIELDS: tuple[tuple[str, T.DataType], ...] = (
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("event_time", T.TimestampType()),
    ("amount", T.DoubleType()),
    ("direction", T.StringType()),
    ("status", T.StringType()),
    ("channel", T.StringType()),
    ("merchant_category", T.StringType()),
    ("state", T.StringType()),
    ("is_fraud", T.IntegerType()),
    ("device_id", T.StringType()),
)

TABLE_FIELDS = {
    "bank_txns": TRANSACTION_FIELDS,
    "customer_master": CUSTOMER_MASTER_FIELDS,
    "kyc_updates": KYC_UPDATE_FIELDS,
    "branches": BRANCH_FIELDS,
    "txn_feed": FEED_FIELDS,
}
