"""Definitions of all tables published by the jobs: name, description, schema and storage layout."""

from fraudlens.operators.reports import (
    CUSTOMER_DIMENSIONS,
    CUSTOMER_METRICS,
    DAILY_DIMENSIONS,
    MEASURES,
)
from fraudlens.operators.versions import TRACKED_ATTRIBUTES
from fraudlens.schemas import (
    CUSTOMER,
    TRANSACTION_SCHEMA,
    WATCHLIST_FIELDS,
    Columns,
    select_columns,
)
from fraudlens.storage.kinds import KeyedTable, LogTable, SinkTable, Table


def _columns_of_type(kind: str, *names: str) -> Columns:
    return dict.fromkeys(names, kind)


_POSITION_COLUMNS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
}
_LINEAGE_COLUMNS = {
    "source_file_path": "string",
    "source_file_modified_time": "timestamp",
}
_ENTRY_COLUMNS = {
    **_columns_of_type("string", *WATCHLIST_FIELDS),
    "effective_from": "timestamp",
}
_CUSTOMER_COLUMNS = {
    **CUSTOMER,
    "account_open_date": "date",
    "bronze_update_timestamp": "timestamp",
}
_OVER_LIMIT_COLUMNS = _columns_of_type(
    "double", "amount_over_limit", "percent_over_limit"
)

# Bronze: raw ingested data.

BRONZE_TRANSACTIONS = LogTable(
    "bronze_transactions",
    "Every broker message unchanged, with its position in the topic",
    {
        **_columns_of_type("string", "key", "value", "topic"),
        "partition": "int",
        "offset": "bigint",
        **_columns_of_type("timestamp", "timestamp", "ingestion_timestamp"),
    },
    dated_by="timestamp",
)
BRONZE_WATCHLIST = SinkTable(
    "bronze_watchlist",
    "Every watchlist file under the frozen schema, with whatever fell outside it",
    {
        **_columns_of_type("string", *WATCHLIST_FIELDS, "_rescued_data"),
        "rescued_keys": "array<string>",
        **_LINEAGE_COLUMNS,
        "ingestion_timestamp": "timestamp",
    },
)
FROZEN_WATCHLIST_SCHEMA = Table(
    "bronze_watchlist_frozen_schema",
    "The fields that watchlist ingestion fixed on its first run",
    {"field_name": "string"},
)
INFERRED_WATCHLIST_FIELDS = Table(
    "bronze_inferred_watchlist_fields",
    "The fields and types that ingestion without a declared schema found on its first run",
    _columns_of_type("string", "field_name", "field_type"),
)
INFERRED_WATCHLIST_SCHEMA = Table(
    "bronze_watchlist_inferred_schema",
    "The fields and types found in the watchlist files",
    {
        **_columns_of_type("string", "field_name", "inferred_type"),
        **_columns_of_type("bigint", "file_count", "null_count"),
        "first_seen": "timestamp",
        "in_frozen_schema": "boolean",
    },
)

# Silver: typed, cleaned and validated.

SILVER_TRANSACTIONS = LogTable(
    "silver_transactions",
    "Valid transactions, with the position of the message that each came from",
    {
        "kafka_key": "string",
        **TRANSACTION_SCHEMA,
        "ingestion_timestamp": "timestamp",
        **_POSITION_COLUMNS,
    },
    cluster_by="card_number",
    dated_by="transaction_timestamp",
)
REJECTED_MESSAGES = LogTable(
    "silver_rejected_messages",
    "Messages that gave no valid transaction, kept for repair and replay",
    {
        **_POSITION_COLUMNS,
        "raw_value": "string",
        "readable": "boolean",
        "failed_rules": "array<string>",
        "kafka_key": "string",
        "ingestion_timestamp": "timestamp",
    },
)
REPAIRED_MESSAGES = LogTable(
    "silver_repaired_messages",
    "Quarantined messages as they were replayed, with the repairs that they needed",
    {
        **select_columns(
            BRONZE_TRANSACTIONS.columns,
            "key",
            "value",
            "partition",
            "offset",
            "timestamp",
            "ingestion_timestamp",
        ),
        "repairs": "array<string>",
    },
)
TRANSACTION_SCHEMAS = Table(
    "silver_transaction_schemas",
    "The fields of each numbered version of the transaction message",
    {
        **_columns_of_type("int", "version", "position"),
        **_columns_of_type("string", "field_name", "field_type"),
    },
)
SILVER_WATCHLIST = LogTable(
    "silver_watchlist",
    "Valid watchlist entries, amendments and repeats included",
    {
        **_ENTRY_COLUMNS,
        **_LINEAGE_COLUMNS,
        **_columns_of_type("timestamp", "ingestion_timestamp", "processing_timestamp"),
    },
)
SILVER_CUSTOMERS = LogTable(
    "silver_customers",
    "The published customer dimension: every valid version of every customer",
    {**_CUSTOMER_COLUMNS, "silver_load_timestamp": "timestamp"},
    cluster_by="customer_id",
)
CURRENT_CUSTOMERS = KeyedTable(
    "silver_customers_current",
    "The latest valid version of each customer",
    {**_CUSTOMER_COLUMNS, "change_id": "bigint"},
    key="customer_id",
)
CUSTOMER_HISTORY = KeyedTable(
    "silver_customers_history",
    "Every version of each customer with its period of validity",
    {
        "change_id": "bigint",
        "customer_id": "string",
        "version_number": "int",
        **_columns_of_type("timestamp", "valid_from", "valid_to"),
        "is_current": "boolean",
        **select_columns(CUSTOMER, *TRACKED_ATTRIBUTES),
    },
    key="customer_id",
)
CURRENT_WATCHLIST = KeyedTable(
    "silver_watchlist_current",
    "The latest state of each watchlist entry",
    {**_ENTRY_COLUMNS, **_LINEAGE_COLUMNS},
    key="watchlist_id",
)
WATCHLIST_HISTORY = KeyedTable(
    "silver_watchlist_history",
    "Every state of each watchlist entry with the period in which it was the known one",
    {
        "watchlist_id": "string",
        "version_number": "int",
        **_columns_of_type("timestamp", "known_from", "known_to"),
        "is_current": "boolean",
        **select_columns(
            _ENTRY_COLUMNS,
            "entity_id",
            "watch_type",
            "effective_from",
            "action",
            "status",
        ),
        **select_columns(_ENTRY_COLUMNS, "risk_level", "reason_code"),
    },
    key="watchlist_id",
)

# Gold: alerts and reports.

HIGH_VALUE_ALERTS = LogTable(
    "gold_high_value_alerts",
    "Transactions that reached their customer's limit",
    {
        **_columns_of_type(
            "string",
            "alert_id",
            "transaction_id",
            "customer_id",
            "transaction_card_number",
        ),
        **select_columns(
            TRANSACTION_SCHEMA,
            "amount",
            "currency",
            "transaction_timestamp",
            "transaction_type",
        ),
        **_columns_of_type(
            "string",
            "transaction_status",
            "merchant_id",
            "merchant_name",
            "merchant_category",
        ),
        **_columns_of_type("string", "transaction_city", "transaction_country"),
        **select_columns(
            TRANSACTION_SCHEMA, "is_international", "payment_channel", "device_id"
        ),
        **_columns_of_type(
            "string", "customer_full_name", "customer_first_name", "customer_last_name"
        ),
        **_columns_of_type(
            "string", "customer_email", "customer_city", "customer_country"
        ),
        "customer_card_number": "string",
        **_columns_of_type(
            "double", "customer_risk_score", "transaction_limit", "annual_income"
        ),
        **_OVER_LIMIT_COLUMNS,
        "alert_timestamp": "timestamp",
    },
)
LIVE_HIGH_VALUE_ALERTS = LogTable(
    "gold_live_high_value_alerts",
    "High-value alerts raised straight from the topic, ahead of the triggered runs",
    {
        **HIGH_VALUE_ALERTS.columns,
        **_columns_of_type("double", "seconds_since_arrival", "seconds_in_stream"),
    },
)
CARD_ALERTS = LogTable(
    "gold_fraud_card_alerts",
    "Transactions on cards that are on the watchlist",
    {
        **select_columns(
            TRANSACTION_SCHEMA,
            "transaction_id",
            "customer_id",
            "card_number",
            "amount",
            "currency",
        ),
        **select_columns(
            TRANSACTION_SCHEMA,
            "merchant_name",
            "merchant_category",
            "transaction_timestamp",
        ),
        **_columns_of_type("string", "transaction_city", "transaction_country"),
        **select_columns(
            TRANSACTION_SCHEMA, "payment_channel", "device_id", "is_international"
        ),
        **_columns_of_type("string", "customer_full_name", "customer_email"),
        **_columns_of_type("string", "customer_city", "customer_country"),
        **_columns_of_type("double", "transaction_limit", "customer_risk_score"),
        **_columns_of_type(
            "string", "watchlist_id", "watchlist_risk_level", "watchlist_reason_code"
        ),
        **_columns_of_type(
            "string", "watchlist_reason_description", "watchlist_action"
        ),
        "watchlist_effective_from": "timestamp",
        "watchlist_status": "string",
        **_OVER_LIMIT_COLUMNS,
        "alert_timestamp": "timestamp",
    },
)
ALERTS_IN_VALIDITY = SinkTable(
    "gold_card_alerts_in_validity",
    "Transactions on a listed card soon after the listing took effect",
    {
        **select_columns(_POSITION_COLUMNS, "msg_partition", "msg_offset"),
        "source_file_path": "string",
        **select_columns(
            TRANSACTION_SCHEMA, "transaction_id", "customer_id", "card_number", "amount"
        ),
        "transaction_timestamp": "timestamp",
        **select_columns(_ENTRY_COLUMNS, "watchlist_id", "effective_from"),
    },
)
DEDUPLICATED_ALERTS = LogTable(
    "gold_deduplicated_alerts",
    "High-value alerts, once per transaction however often it was delivered",
    {
        **select_columns(TRANSACTION_SCHEMA, "transaction_id", "transaction_timestamp"),
        **_columns_of_type("string", "alert_id", "customer_id"),
        **_columns_of_type(
            "double", "amount", "transaction_limit", "amount_over_limit"
        ),
        **select_columns(_POSITION_COLUMNS, "msg_partition", "msg_offset"),
    },
)
RISK_PROFILE = KeyedTable(
    "gold_customer_risk_profile",
    "Each customer's attributes, spending, alert history and risk tier",
    {
        **_columns_of_type(
            "string", "customer_id", "customer_full_name", "customer_email"
        ),
        **select_columns(
            CUSTOMER,
            "customer_segment",
            "age",
            "gender",
            "city",
            "country",
            "card_type",
        ),
        "account_age_days": "int",
        **select_columns(CUSTOMER, "annual_income", "transaction_limit", "risk_score"),
        **CUSTOMER_METRICS,
        "risk_tier": "string",
    },
    key="customer_id",
)
PROFILE_DATE = Table(
    "gold_customer_risk_profile_date",
    "The day to which account ages are counted",
    {"as_of": "date"},
)
CUSTOMER_TOTALS = LogTable(
    "gold_customer_totals",
    "Partial aggregates of all transactions and alerts ever seen, from which the risk profile is updated",
    {**CUSTOMER_DIMENSIONS, **MEASURES},
    cluster_by="customer_id",
)
EXPIRED_CUSTOMER_TOTALS = LogTable(
    "gold_expired_customer_totals",
    "The share in the risk profile of the transactions that each run of retention removed",
    CUSTOMER_TOTALS.columns,
)
EXPIRED_DAILY_TOTALS = LogTable(
    "gold_expired_day_totals",
    "The share in the daily summary of the transactions that each run of retention removed",
    {**DAILY_DIMENSIONS, **MEASURES},
    cluster_by="transaction_date",
)
TIER_CHANGES = LogTable(
    "gold_risk_tier_changes",
    "Customers whose risk tier moved in an update of the profile",
    {
        **_columns_of_type("string", "customer_id", "old_tier", "new_tier"),
        **_columns_of_type("bigint", "new_fraud_alerts", "new_high_value_alerts"),
    },
)
DAILY_SUMMARY = Table(
    "gold_daily_transaction_summary",
    "Daily volume by geography, status and channel, with the day's alerts",
    {
        "transaction_date": "date",
        "total_transactions": "bigint",
        **_columns_of_type(
            "double", "total_volume", "avg_transaction_amount", "max_transaction_amount"
        ),
        **_columns_of_type("bigint", "unique_customers", "unique_merchants"),
        "international_transaction_count": "bigint",
        "international_transaction_volume": "double",
        "domestic_transaction_count": "bigint",
        "domestic_transaction_volume": "double",
        **_columns_of_type(
            "bigint", "completed_transaction_count", "failed_transaction_count"
        ),
        **_columns_of_type(
            "bigint", "online_transaction_count", "pos_transaction_count"
        ),
        **_columns_of_type(
            "bigint", "mobile_transaction_count", "atm_transaction_count"
        ),
        "fraud_alert_count": "bigint",
        "fraud_transaction_volume": "double",
        **_columns_of_type(
            "bigint", "fraud_affected_customers", "high_value_alert_count"
        ),
        "high_value_transaction_volume": "double",
    },
    partition_by="transaction_date",
)
CATEGORY_TRENDS = Table(
    "gold_fraud_trends_by_category",
    "Card alerts per day and merchant category",
    {
        "alert_date": "date",
        "merchant_category": "string",
        "fraud_alert_count": "bigint",
        **_columns_of_type(
            "double", "total_fraud_amount", "avg_fraud_amount", "max_fraud_amount"
        ),
        **_columns_of_type(
            "bigint",
            "unique_customers_affected",
            "unique_cards_flagged",
            "unique_countries",
        ),
        **_columns_of_type(
            "bigint", "high_risk_count", "medium_risk_count", "low_risk_count"
        ),
        **_columns_of_type(
            "double", "total_amount_over_limit", "avg_percent_over_limit"
        ),
    },
    partition_by="alert_date",
)
DAILY_SKETCHES = Table(
    "gold_daily_sketches",
    "Mergeable summaries of each day's distinct customers and cards",
    {
        "transaction_date": "date",
        "transaction_count": "bigint",
        **_columns_of_type("binary", "customers", "cards"),
    },
)

# Streaming detection on the transaction log.

STREAM_SCORES = LogTable(
    "gold_fraud_scores",
    "Each transaction's rule score and reasons",
    {
        "record_id": "bigint",
        **select_columns(
            TRANSACTION_SCHEMA, "transaction_id", "customer_id", "transaction_timestamp"
        ),
        "fraud_score": "int",
        "fraud_reason": "string",
        "fraud_reasons": "array<string>",
    },
)
MODEL_SCORES = LogTable(
    "gold_model_scores",
    "Each transaction's fraud probability under the learned rule weights",
    {
        "record_id": "bigint",
        "customer_id": "string",
        "fraud_reasons": "array<string>",
        "fraud_probability": "double",
    },
)
ARRIVAL_FLAGS = LogTable(
    "gold_arrival_order_flags",
    "The three history rules as judged in order of arrival",
    {
        "record_id": "bigint",
        "customer_id": "string",
        **_columns_of_type("boolean", "impossible_travel", "velocity", "card_testing"),
    },
)
COOLDOWN_DECISIONS = LogTable(
    "gold_cooldown_decisions",
    "For each use of a listed card, whether the customer is told or it is held back",
    {
        "record_id": "bigint",
        **select_columns(TRANSACTION_SCHEMA, "customer_id", "transaction_timestamp"),
        "notified": "boolean",
        **_columns_of_type("bigint", "notified_record_id", "held_count"),
    },
)
FIRST_SEEN_DEVICES = LogTable(
    "gold_first_seen_devices",
    "The first transaction of each customer on each device",
    {
        **select_columns(TRANSACTION_SCHEMA, "customer_id", "device_id"),
        "record_id": "bigint",
        "transaction_timestamp": "timestamp",
        "device_number": "int",
        "is_trusted": "boolean",
    },
)
BURSTS = LogTable(
    "gold_transaction_bursts",
    "Runs of rapid transactions by one customer",
    {
        "customer_id": "string",
        **_columns_of_type("timestamp", "burst_start", "burst_end"),
        **_columns_of_type(
            "bigint", "transaction_count", "small_count", "merchant_count"
        ),
        "total_amount": "double",
    },
)
CARD_TESTING_WINDOWS = SinkTable(
    "gold_merchant_card_testing",
    "Time windows in which a merchant saw tiny charges on several cards",
    {
        "merchant_id": "string",
        **_columns_of_type("timestamp", "window_start", "window_end"),
        **_columns_of_type(
            "bigint", "card_count", "transaction_count", "declined_count"
        ),
    },
)

# Notifications.

_EMAIL_COLUMNS = {
    **_columns_of_type(
        "string",
        "message_id",
        "alert_kind",
        "alert_id",
        "transaction_id",
        "customer_id",
    ),
    **_columns_of_type(
        "string", "watchlist_id", "recipient", "greeting_name", "subject", "body"
    ),
    "attempt": "int",
    **_columns_of_type("string", "delivery_status", "error"),
}
OUTBOX = LogTable(
    "notification_outbox",
    "One letter per alert, with the outcome of its first attempt",
    _EMAIL_COLUMNS,
    written_by="alert_kind",
)
RETRIES = LogTable(
    "notification_retries",
    "Every later attempt at a letter, with its outcome",
    _EMAIL_COLUMNS,
)
NOTIFICATION_DEAD_LETTERS = LogTable(
    "notification_dead_letters",
    "Letters that could not be rendered or were refused too often",
    _EMAIL_COLUMNS,
)
DELIVERY_COUNTS = LogTable(
    "notification_tally",
    "Letters per alert kind, micro-batch and outcome",
    {
        **_columns_of_type("string", "alert_kind", "delivery_status"),
        "message_count": "bigint",
    },
    written_by="alert_kind",
)
CHANNEL_OUTBOX = LogTable(
    "notification_channel_outbox",
    "One short notice per alert and channel, with its outcome",
    {
        **_columns_of_type(
            "string",
            "alert_kind",
            "transaction_id",
            "customer_id",
            "channel",
            "recipient",
        ),
        **_columns_of_type("string", "body", "delivery_status", "error"),
    },
    written_by="channel",
)

# Operations.

RULE_OUTCOMES = LogTable(
    "ops_rule_outcomes",
    "Passes and failures of each quality rule in each micro-batch",
    {
        **_columns_of_type("string", "dataset", "rule_name", "rule_action"),
        **_columns_of_type("bigint", "passed_rows", "failed_rows"),
    },
    written_by="dataset",
)
RETENTION_RUNS = LogTable(
    "ops_retention_runs",
    "Each run of retention: its cutoff, and the version and last batch of silver that it covered",
    {"cutoff": "timestamp", "silver_location": "string", "silver_batch": "bigint"},
)
STREAM_STATE = LogTable(
    "ops_stream_state",
    "Rows that a stateful stream held and dropped as late, after each micro-batch",
    {
        **_columns_of_type("string", "stream", "watermark"),
        **_columns_of_type("bigint", "micro_batch", "rows_held", "rows_dropped_late"),
    },
    written_by="stream",
)

# Models.

RULE_WEIGHTS = Table(
    "model_rule_weights",
    "The learned coefficient of each scoring rule, beside its hand-set weight",
    {
        "term": "string",
        "coefficient": "double",
        "rule_weight": "int",
        "hit_count": "bigint",
    },
)
CLASSIFIER_QUALITY = Table(
    "model_classifier_quality",
    "How the classifier and the rule score fare on transactions after the training period",
    {
        "scorer": "string",
        **_columns_of_type("bigint", "rows", "fraud_rows"),
        **_columns_of_type("double", "auc", "brier"),
    },
)
ANOMALY_MODEL = Table(
    "model_anomaly",
    "How surprising each value range of each transaction feature is",
    {"feature": "string", "bin": "int", "surprise": "double"},
)

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
