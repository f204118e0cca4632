"""Repairs for parseable messages that failed validation, so that they can be replayed."""

import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    regexp_replace,
    size,
    transform,
    translate,
    when,
)

from fraudlens.functions.json_text import (
    evaluate_once,
    json_members,
    to_json_string,
    format_json_member,
    format_json_object,
    with_parsed_column,
)
from fraudlens.functions.times import parse_instant
from fraudlens.schemas import TRANSACTION_SCHEMA

# Takes a message's `json_members` and returns them repaired, or unchanged if the repair does not apply.
Repair = Callable[[Column], Column]

_DAY_FIRST_PATTERN = r'^"(\d{2})/(\d{2})/(\d{4}) (\d{2}:\d{2})"\z'


def key_case(members: Column) -> Column:
    """Lowercase keys that match a transaction field ignoring ASCII case, unless that would create duplicates."""

    def ascii_lower(key: Column) -> Column:
        return translate(key, string.ascii_uppercase, string.ascii_lowercase)

    def normalize_key(member: Column) -> Column:
        name = ascii_lower(member["key"])
        is_unique = (
            size(F.filter(members, lambda other: ascii_lower(other["key"]) == name))
            == 1
        )
        return when(
            (name != member["key"]) & name.isin(*TRANSACTION_SCHEMA) & is_unique,
            format_json_member(name, member["json"]),
        ).otherwise(member)

    return transform(members, normalize_key)


def day_first_time(members: Column) -> Column:
    """Convert a valid ``dd/MM/yyyy HH:mm`` transaction timestamp to ISO 8601, assuming UTC."""

    def normalize_timestamp(member: Column) -> Column:
        is_day_first = (member["key"] == "transaction_timestamp") & member[
            "json"
        ].rlike(_DAY_FIRST_PATTERN)
        iso_text = regexp_replace(member["json"], _DAY_FIRST_PATTERN, "$3-$2-$1T$4:00Z")
        validated_json = evaluate_once(
            iso_text,
            lambda text: when(parse_instant(text).isNotNull(), to_json_string(text)),
        )
        return format_json_member(
            member["key"], coalesce(when(is_day_first, validated_json), member["json"])
        )

    return transform(members, normalize_timestamp)


STANDARD_REPAIRS: Mapping[str, Repair] = {
    "key_case": key_case,
    "day_first_time": day_first_time,
}


def repair_messages(rejected: DataFrame, repairs: Mapping[str, Repair]) -> DataFrame:
    """Return quarantined messages in the bronze schema, with the repairs applied in order to ``value``.

    The ``repairs`` column lists those that changed the message, and ``original_value`` holds the raw payload.
    """
    members = col("members")
    repaired_members = col("mended")
    df = with_parsed_column(rejected, "members", json_members(col("raw_value")))
    df = df.withColumn("repairs", array().cast("array<string>"))
    for name, repair in repairs.items():
        applied_repairs = when(
            repaired_members != members, array_append("repairs", name)
        ).otherwise(col("repairs"))
        df = with_parsed_column(df, "mended", repair(members)).withColumns(
            {"repairs": applied_repairs, "members": repaired_members}
        )
    return df.select(
        col("kafka_key").alias("key"),
        when(size("repairs") > 0, format_json_object(members))
        .otherwise(col("raw_value"))
        .alias("value"),
        col("msg_partition").alias("partition"),
        col("msg_offset").alias("offset"),
        col("msg_timestamp").alias("timestamp"),
        "ingestion_timestamp",
        "repairs",
        col("raw_value").alias("original_value"),
    )
