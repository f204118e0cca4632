"""Data quality audits of the feeds: lateness, completeness, schema drift and referential integrity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_keys,
    map_values,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from fraudlens.functions.json_text import json_kind, with_json_object
from fraudlens.functions.text import literal_map, decode_utf8
from fraudlens.functions.times import (
    duration_micros,
    micros_between,
    parse_instant,
    seconds_between,
    utc_day,
)
from fraudlens.operators.alerts import flag_watchlisted_cards
from fraudlens.operators.joins import flag_members, lookup_join
from fraudlens.operators.sequences import Sequences
from fraudlens.schemas import TRANSACTION_SCHEMA, WATCHLIST_FIELDS
from fraudlens.session import materialize

ALLOWED_LATENESS = timedelta(minutes=10)

# Allowed lateness values to compare, in minutes: from one minute to a week.
LATENESS_SCENARIO_MINUTES = (1, 10, 60, 6 * 60, 24 * 60, 7 * 24 * 60)

# Expected JSON type for each declared column type.
_JSON_TYPES = {
    "string": "string",
    "timestamp": "string",
    "double": "number",
    "boolean": "boolean",
}


def _filter_late_rows(
    df: DataFrame, event_time_col: str, allowed_lateness: timedelta
) -> DataFrame:
    is_late = micros_between(event_time_col, "newest_seen") > duration_micros(
        allowed_lateness
    )
    return df.filter(is_late).withColumn(
        "seconds_behind", seconds_between(event_time_col, "newest_seen")
    )


def _with_max_event_time(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return parsed messages with the running maximum event time of their topic partition."""
    df = materialize(
        transactions.select(
            "msg_partition", "msg_offset", *extra_cols, "transaction_timestamp"
        )
    )
    # A late row never holds the maximum event time, so it is safe to include the current row.
    return Sequences.plan(df, ["msg_partition"], ["msg_offset"]).running(
        df, maxima={"newest_seen": col("transaction_timestamp")}
    )


def find_late_messages(
    transactions: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return messages more than ``allowed_lateness`` behind their partition's running maximum event time."""
    with_max_time = _with_max_event_time(transactions, "transaction_id", "customer_id")
    return _filter_late_rows(with_max_time, "transaction_timestamp", allowed_lateness)


def simulate_allowed_lateness(
    transactions: DataFrame,
    entries: DataFrame,
    scenario_minutes: Sequence[int] = LATENESS_SCENARIO_MINUTES,
) -> DataFrame:
    """Count late messages for each allowed lateness value, in total and on watchlisted cards."""
    lag = micros_between("transaction_timestamp", "newest_seen")
    is_watchlisted = col("card_listed")

    def aggregate_scenario(minutes: int) -> Column:
        is_late = lag > duration_micros(timedelta(minutes=minutes))
        return struct(
            lit(minutes).alias("allowance_minutes"),
            count_if(is_late).alias("late_messages"),
            count_if(is_late & is_watchlisted).alias("late_on_listed_cards"),
            zeroifnull(F.sum(when(is_late & is_watchlisted, col("amount")))).alias(
                "amount_at_stake"
            ),
        )

    lagging = _with_max_event_time(transactions, "card_number", "amount").filter(
        lag > 0
    )
    totals = flag_watchlisted_cards(lagging, entries).agg(
        array(*map(aggregate_scenario, scenario_minutes)).alias("scenarios")
    )
    return totals.select(inline("scenarios"))


def find_backdated_entries(
    entries: DataFrame,
    transactions: DataFrame,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return backdated entries that a stream may drop as late, with the count of affected transactions."""
    dated_entries = materialize(
        entries.filter(col("effective_from").isNotNull()).select(
            "source_file_path",
            "watchlist_id",
            "entity_id",
            "effective_from",
            "source_file_modified_time",
        )
    )
    # Break modification time ties by effective date, so tied files cannot make each other look late.
    order_cols = ["source_file_modified_time", "effective_from", "source_file_path"]
    feed = dated_entries.withColumn("feed", lit("watchlist"))
    max_exprs = {"newest_seen": col("effective_from")}
    with_max_time = (
        Sequences.plan(feed, ["feed"], order_cols)
        .running(feed, maxima=max_exprs)
        .drop("feed")
    )
    transaction_counts = transactions.groupBy(
        col("card_number").alias("entity_id")
    ).agg(count("*").alias("transactions_at_stake"))
    late = _filter_late_rows(with_max_time, "effective_from", allowed_lateness).drop(
        "source_file_modified_time"
    )
    return lookup_join(late, transaction_counts, "entity_id", "left").fillna(
        0, "transactions_at_stake"
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Summarise the offset range, offset gaps and arrival times of each topic partition."""
    partition_cols = ["topic", "msg_partition"]
    df = messages.select(*partition_cols, "msg_offset", "msg_timestamp")
    offset, gap = col("msg_offset"), col("gap")
    with_gaps = Sequences.plan(df, partition_cols, ["msg_offset"], reach=1).nearby(
        df,
        lambda window: {
            "gap": greatest(offset - F.lag(offset).over(window) - 1, lit(0))
        },
    )
    return with_gaps.groupBy(partition_cols).agg(
        count("*").alias("message_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        count_if(gap > 0).alias("gap_count"),
        F.sum(gap).alias("missing_offsets"),
        F.max(gap).alias("largest_gap"),
        F.min("msg_timestamp").alias("first_arrival"),
        F.max("msg_timestamp").alias("last_arrival"),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count unknown, missing and mistyped fields per arrival date.

    Messages are first grouped by observed schema (keys and JSON value types). Most share the same
    one, so only a few distinct schemas per day are compared with the declared schema.
    """
    payload, keys = col("payload"), col("keys")
    event_time = transform(
        array(payload.transaction_timestamp.try_cast("string")), parse_instant
    )[0]
    observed_schemas = (
        with_json_object(
            messages, "payload", decode_utf8(col("msg_value")), "map<string,variant>"
        )
        .select(
            utc_day("msg_timestamp").alias("arrival_date"),
            map_keys(payload).alias("keys"),
            transform(map_values(payload), json_kind).alias("kinds"),
            event_time.isNull().alias("timeless"),
        )
        .groupBy("arrival_date", "keys", "kinds", "timeless")
        .count()
    )

    def get_key_if_mistyped(key: Column, json_type: Column) -> Column:
        expected_type = literal_map(
            {name: _JSON_TYPES[dtype] for name, dtype in TRANSACTION_SCHEMA.items()}
        )[key]
        is_invalid_timestamp = (key == "transaction_timestamp") & col("timeless")
        return when(
            (json_type != "null")
            & ((json_type != expected_type) | is_invalid_timestamp),
            key,
        )

    declared_fields = lit(list(TRANSACTION_SCHEMA))
    fields_by_issue = {
        "unreadable": when(keys.isNull(), array(lit(""))),
        "unknown": array_except(keys, declared_fields),
        "missing": array_except(declared_fields, keys),
        "mistyped": array_distinct(zip_with(keys, "kinds", get_key_if_mistyped)),
    }
    issue_structs = [
        struct(lit(issue).alias("issue"), fields.alias("fields"))
        for issue, fields in fields_by_issue.items()
    ]
    issue_counts = (
        observed_schemas.select("arrival_date", "count", inline(array(*issue_structs)))
        .withColumn("field_name", explode("fields"))
        .filter(col("field_name").isNotNull())
        .groupBy("arrival_date", "field_name", "issue")
        .agg(F.sum("count").alias("message_count"))
    )
    daily_totals = observed_schemas.groupBy("arrival_date").agg(
        F.sum("count").alias("arrivals")
    )
    return issue_counts.join(daily_totals, "arrival_date").select(
        *issue_counts.columns,
        (col("message_count") / col("arrivals")).alias("message_share")
    )


def infer_entry_fields(
    files: DataFrame, frozen_fields: Sequence[str] = WATCHLIST_FIELDS
) -> DataFrame:
    """Infer the type of every top-level key in the parseable watchlist files."""
    parsed = with_json_object(files, "values", col("file_text"), "map<string,variant>")
    parsed = with_json_object(parsed, "texts", col("file_text"), "map<string,string>")
    field_name = col("field_name")
    json_type = json_kind(try_element_at("values", field_name))
    is_integer = (json_type == "number") & try_element_at("texts", field_name).rlike(
        r"^-?\d+\z"
    )
    fields = parsed.withColumn(
        "field_name", explode(array_distinct(map_keys("values")))
    )
    observed_types = array_remove(collect_set("kind"), "null")

    def has_only_types(*allowed: str) -> Column:
        return (size(observed_types) > 0) & (
            size(array_except(observed_types, lit(list(allowed)))) == 0
        )

    inferred_type = (
        when(has_only_types("whole"), "long")
        .when(has_only_types("whole", "number"), "double")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("array"), "array")
        .when(has_only_types("object"), "struct")
        .otherwise("string")
    )
    return (
        fields.withColumn("kind", when(is_integer, "whole").otherwise(json_type))
        .groupBy("field_name")
        .agg(
            inferred_type.alias("inferred_type"),
            count("*").alias("file_count"),
            count_if(col("kind") == "null").alias("null_count"),
            F.min("modified_at").alias("first_seen"),
        )
        .withColumn("in_frozen_schema", field_name.isin(*frozen_fields))
    )


def find_id_collisions(transactions: DataFrame) -> DataFrame:
    """Classify duplicate transaction ids as resends, amendments or collisions of unrelated transactions."""
    id_counts = transactions.groupBy("transaction_id").count()
    # Materialize the ids first, so the wide rows avoid a shuffle if the ids are few enough to broadcast.
    duplicate_ids = materialize(
        id_counts.filter(col("count") > 1).select("transaction_id")
    )
    distinct_payloads = (
        lookup_join(transactions, duplicate_ids, "transaction_id", "inner")
        .groupBy(*TRANSACTION_SCHEMA)
        .agg(
            count("*").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    event_count = count_distinct("customer_id", "transaction_timestamp")
    payload_count = count("*")
    return distinct_payloads.groupBy("transaction_id").agg(
        F.sum("copies").alias("row_count"),
        event_count.alias("event_count"),
        payload_count.alias("content_count"),
        when(event_count > 1, "collision")
        .when(payload_count > 1, "amended")
        .otherwise("resent")
        .alias("repeat_kind"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def check_referential_integrity(
    transactions: DataFrame, customers: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Count transactions per day whose customer, limit, card or merchant is missing from the reference data."""
    limits = customers.groupBy("customer_id").agg(
        (count("transaction_limit") > 0).alias("has_limit")
    )
    cards = customers.select(
        "customer_id", "card_number", lit(True).alias("on_file")
    ).distinct()
    joined = lookup_join(transactions, limits, "customer_id", "left")
    joined = lookup_join(joined, cards, ["customer_id", "card_number"], "left")
    joined = flag_members(joined, merchants, "merchant_id", "merchant_known")
    is_known_customer = col("has_limit").isNotNull()
    is_unmatched_card = col("card_number").isNotNull() & col("on_file").isNull()
    return joined.groupBy(
        utc_day("transaction_timestamp").alias("transaction_date")
    ).agg(
        count("*").alias("transaction_count"),
        count_if(~is_known_customer).alias("unknown_customer"),
        count_if(~col("has_limit")).alias("no_limit"),
        count_if(is_known_customer & is_unmatched_card).alias("card_not_on_file"),
        count_if(~col("merchant_known")).alias("unknown_merchant"),
    )
