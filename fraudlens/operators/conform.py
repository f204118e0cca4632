"""Conform raw input to lossless bronze rows, and bronze rows to typed, cleaned records.

These are projections, so they work in both streaming and batch queries. They drop no rows:
validation is a separate step, so the data quality rules see every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    current_timestamp,
    lit,
    map_filter,
    map_keys,
    size,
    sort_array,
    struct,
    to_json,
    upper,
    when,
)
from pyspark.sql.types import DataType

from fraudlens.functions.json_text import (
    evaluate_once,
    variant_to_boolean,
    json_members,
    variant_to_double,
    parse_json_object,
    get_member_json,
    parse_json_value,
    with_json_object,
    with_parsed_column,
)
from fraudlens.functions.times import parse_date, parse_instant
from fraudlens.operators.quality import (
    CUSTOMER_RULES,
    TRANSACTION_RULES,
    WATCHLIST_RULES,
    filter_valid,
)
from fraudlens.schemas import (
    CUSTOMER,
    TRANSACTION_SCHEMA,
    WATCHLIST_FIELDS,
    Columns,
    to_ddl,
)

# The expected message schema, and a fallback that tolerates fields of the wrong type.
_STRICT_PARSE_SCHEMA = {**TRANSACTION_SCHEMA, "transaction_timestamp": "string"}
_VARIANT_PARSE_SCHEMA = {
    **_STRICT_PARSE_SCHEMA,
    "amount": "variant",
    "is_international": "variant",
}


def _trim_expr(name: str) -> str:
    return f"trim({name}) AS {name}"


def to_bronze_messages(messages: DataFrame) -> DataFrame:
    """Decode broker messages to strings, keeping partition and offset and adding the ingestion time."""
    return messages.selectExpr(
        "make_valid_utf8(string(msg_key)) AS key",
        "make_valid_utf8(string(msg_value)) AS value",
        "topic",
        "msg_partition AS partition",
        "msg_offset AS offset",
        "msg_timestamp AS timestamp",
        "current_timestamp() AS ingestion_timestamp",
    )


def parse_added_fields(text: Column, added_fields: Columns) -> Column:
    """Parse the message fields added by later schema versions into a struct."""

    def build_struct(members: Column) -> Column:
        dtypes = {name: DataType.fromDDL(ddl) for name, ddl in added_fields.items()}
        return struct(
            *[
                parse_json_value(get_member_json(members, name), dtype).alias(name)
                for name, dtype in dtypes.items()
            ]
        )

    return evaluate_once(json_members(text), build_struct)


def parse_transactions(
    bronze: DataFrame,
    added_fields: Columns | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Parse bronze messages into typed fields, keeping broker metadata, raw text and ``passthrough_cols``.

    A type mismatch nulls only the affected field. If a message is not a single JSON object,
    ``readable`` is false and all parsed fields are null.
    """

    def cast_variants(parsed: Column) -> Column:
        with_amount = parsed.withField("amount", variant_to_double(parsed.amount))
        return with_amount.withField(
            "is_international", variant_to_boolean(parsed.is_international)
        )

    # Variant parsing is several times slower, so use it only when strict parsing fails.
    payload = coalesce(
        parse_json_object(col("value"), f"struct<{to_ddl(_STRICT_PARSE_SCHEMA)}>"),
        parse_json_object(
            col("value"), f"struct<{to_ddl(_VARIANT_PARSE_SCHEMA)}>", cast_variants
        ),
    )
    if added_fields:
        bronze = with_parsed_column(
            bronze, "added", parse_added_fields(col("value"), added_fields)
        )
        passthrough_cols = [*passthrough_cols, "added.*"]
    return (
        with_parsed_column(bronze, "payload", payload)
        .selectExpr(
            "key AS kafka_key",
            "payload.*",
            "ingestion_timestamp",
            "partition AS msg_partition",
            "offset AS msg_offset",
            "timestamp AS msg_timestamp",
            "value AS raw_value",
            "payload IS NOT NULL AS readable",
            *passthrough_cols,
        )
        .withColumn(
            "transaction_timestamp", parse_instant(col("transaction_timestamp"))
        )
    )


def to_bronze_watchlist(
    files: DataFrame, fields: Sequence[str] = WATCHLIST_FIELDS
) -> DataFrame:
    """Extract a fixed set of ``fields`` from each watchlist file as strings, with lineage columns.

    No data is lost: unexpected keys go to ``_rescued_data`` as a JSON object, and a file that is
    not a single JSON object is stored there in full.
    """
    text = col("file_text")
    string_map = col("texts")
    parsed = with_json_object(files, "texts", text, "map<string,string>")
    parsed = parsed.withColumn(
        "rescued_keys",
        coalesce(
            sort_array(array_except(map_keys(string_map), lit(list(fields)))),
            array().cast("array<string>"),
        ),
    )
    # Reparse only the few files with unexpected keys, to preserve the JSON types of those values.
    text_to_reparse = when(size("rescued_keys") > 0, text)
    parsed = with_json_object(parsed, "values", text_to_reparse, "map<string,variant>")
    rescued_json = to_json(map_filter("values", lambda key, _: ~key.isin(*fields)))
    return parsed.select(
        *[f"texts.{name}" for name in fields],
        when(string_map.isNull(), text).otherwise(rescued_json).alias("_rescued_data"),
        "rescued_keys",
        col("file_path").alias("source_file_path"),
        col("modified_at").alias("source_file_modified_time"),
        current_timestamp().alias("ingestion_timestamp"),
    )


def clean_watchlist(bronze: DataFrame) -> DataFrame:
    """Trim watchlist fields, parse ``effective_from``, and uppercase the action and country."""
    trimmed = bronze.selectExpr(
        *map(_trim_expr, WATCHLIST_FIELDS),
        "source_file_path",
        "source_file_modified_time",
        "ingestion_timestamp",
        "current_timestamp() AS processing_timestamp",
    )
    return trimmed.withColumns(
        {
            "effective_from": parse_instant(col("effective_from")),
            "action": upper("action"),
            "country": upper("country"),
        }
    )


def clean_customers(changes: DataFrame) -> DataFrame:
    """Trim customer string columns, parse ``account_open_date``, and uppercase the country."""
    trimmed = changes.selectExpr(
        *[
            _trim_expr(name) if dtype == "string" else name
            for name, dtype in CUSTOMER.items()
        ],
        "update_timestamp AS bronze_update_timestamp",
        "current_timestamp() AS silver_load_timestamp",
        "change_id",
    )
    return trimmed.withColumns(
        {
            "country": upper("country"),
            "account_open_date": parse_date(col("account_open_date")),
        }
    )


def get_valid_transactions(messages: DataFrame) -> DataFrame:
    """Parse raw broker messages and return the valid transactions."""
    return filter_valid(
        parse_transactions(to_bronze_messages(messages)), TRANSACTION_RULES
    )


def get_valid_entries(files: DataFrame) -> DataFrame:
    """Parse raw watchlist files and return the valid entries, including updates and duplicates."""
    return filter_valid(clean_watchlist(to_bronze_watchlist(files)), WATCHLIST_RULES)


def get_valid_customers(changes: DataFrame) -> DataFrame:
    """Clean replicated customer rows and return the valid versions."""
    return filter_valid(clean_customers(changes), CUSTOMER_RULES)


def get_valid_log_records(auth_log: DataFrame) -> DataFrame:
    """Return the authorisation log rows that have a transaction id, customer id and timestamp."""
    return filter_valid(auth_log, TRANSACTION_RULES)
