"""Schemas of the raw inputs, as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for readers and CREATE TABLE."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def select_columns(columns: Columns, *names: str) -> Columns:
    """Return the named columns in the order given."""
    return {name: columns[name] for name in names}


# The fields of a transaction message, in wire order.
TRANSACTION_SCHEMA: Columns = {
    "transaction_id": "string",
    "customer_id": "string",
    "card_number": "string",
    "merchant_id": "string",
    "merchant_name": "string",
    "merchant_category": "string",
    "amount": "double",
    "currency": "string",
    "transaction_type": "string",
    "payment_channel": "string",
    "device_id": "string",
    "city": "string",
    "country": "string",
    "transaction_timestamp": "timestamp",
    "is_international": "boolean",
    "status": "string",
}

# The fields of a watchlist entry, in the column order of the analysts' sheet. All are strings.
WATCHLIST_FIELDS = (
    "watchlist_id",
    "entity_id",
    "watch_type",
    "effective_from",
    "action",
    "status",
    "risk_level",
    "reason_code",
    "reason_description",
    "reported_by",
    "reported_source",
    "city",
    "country",
)

# Customer attributes as replicated from the customer database.
CUSTOMER: Columns = {
    "customer_id": "string",
    "card_number": "string",
    "card_type": "string",
    "first_name": "string",
    "last_name": "string",
    "email": "string",
    "age": "int",
    "gender": "string",
    "city": "string",
    "country": "string",
    "state": "string",
    "account_open_date": "string",
    "annual_income": "double",
    "transaction_limit": "double",
    "risk_score": "double",
    "customer_segment": "string",
    "preferred_spending_min": "double",
    "preferred_spending_max": "double",
    "preferred_city": "string",
    "preferred_country": "string",
    "trusted_device_id": "string",
}

CUSTOMER_CHANGE_SCHEMA: Columns = {
    "change_id": "bigint",
    **CUSTOMER,
    "update_timestamp": "timestamp",
}

LOGGED_TRANSACTION_SCHEMA: Columns = {
    "record_id": "bigint",
    **TRANSACTION_SCHEMA,
    "received_at": "timestamp",
}

MESSAGE_SCHEMA: Columns = {
    "msg_key": "binary",
    "msg_value": "binary",
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_timestamp": "timestamp",
}

MERCHANT_SCHEMA: Columns = {
    "merchant_id": "string",
    "merchant_name": "string",
    "merchant_category": "string",
    "city": "string",
    "country": "string",
    "merchant_risk": "string",
    "is_blacklisted": "boolean",
}

WATCHLIST_FILE_SCHEMA: Columns = {
    "file_path": "string",
    "modified_at": "timestamp",
    "file_text": "string",
}

SHEET_LINE_SCHEMA: Columns = {"line_id": "bigint", "csv_line": "string"}

FRAUD_LABEL_SCHEMA: Columns = {
    "record_id": "bigint",
    "is_fraud": "boolean",
    "labelled_at": "timestamp",
}
