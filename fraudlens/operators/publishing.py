"""Producer-side transforms: transactions to topic messages, and the analysts' sheet to watchlist entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    from_csv,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from fraudlens.functions.json_text import with_json_object
from fraudlens.functions.text import watchlist_id_sort_key
from fraudlens.functions.times import wire_time
from fraudlens.operators.joins import flag_members
from fraudlens.schemas import TRANSACTION_SCHEMA, WATCHLIST_FIELDS, to_ddl

SHEET_SCHEMA = dict.fromkeys(WATCHLIST_FIELDS, "string")
# Quotes inside a cell are escaped by doubling, as in spreadsheet exports.
SHEET_CSV_OPTIONS = {"escape": '"'}


def encode_transactions(transactions: DataFrame) -> DataFrame:
    """Serialize each logged transaction to a ``key`` and a JSON ``value`` with only its payload fields."""
    payload_cols = {name: col(name) for name in TRANSACTION_SCHEMA}
    payload_cols.update(
        amount=bround("amount", 2),
        transaction_timestamp=wire_time("transaction_timestamp"),
    )
    payload = struct(*[value.alias(name) for name, value in payload_cols.items()])
    return transactions.select(
        "record_id",
        "received_at",
        col("transaction_id").alias("key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("value"),
    )


def drop_header_rows(records: DataFrame) -> DataFrame:
    """Drop header rows, which can appear anywhere in a concatenated sheet."""
    return records.filter(~col("watchlist_id").eqNullSafe("watchlist_id"))


def parse_sheet_lines(lines: DataFrame) -> DataFrame:
    """Parse the sheet's CSV lines into string columns. Empty and missing cells become null."""
    record = from_csv("csv_line", to_ddl(SHEET_SCHEMA), SHEET_CSV_OPTIONS)
    return drop_header_rows(lines.select("line_id", inline(array(record))))


def extract_published_numbers(files: DataFrame) -> DataFrame:
    """Extract the watchlist id ``number`` from every parseable published file that has one."""
    parsed = with_json_object(
        files, "entry", col("file_text"), "struct<watchlist_id string>"
    )
    return parsed.select(
        watchlist_id_sort_key("entry.watchlist_id").alias("number")
    ).dropna()


def get_high_water_mark(published_numbers: DataFrame) -> Column | None:
    """Return the maximum published number as a literal, so that later publishing cannot change it."""
    max_number = published_numbers.agg(F.max("number")).first()[0]
    if max_number is None:
        return None
    return struct(
        lit(max_number.length).alias("length"), lit(max_number.digits).alias("digits")
    )


def filter_above_high_water_mark(
    records: DataFrame, high_water_mark: Column | None
) -> DataFrame:
    """Return the records to publish: those above the high-water mark, or all if it is None."""
    return (
        records
        if high_water_mark is None
        else records.filter(watchlist_id_sort_key("watchlist_id") > high_water_mark)
    )


def find_publish_gaps(records: DataFrame, published_numbers: DataFrame) -> DataFrame:
    """Return records that resuming from the high-water mark will never publish, with the reason."""
    numbered = records.select(
        "line_id",
        "watchlist_id",
        "entity_id",
        watchlist_id_sort_key("watchlist_id").alias("number"),
    )
    high_water_mark = published_numbers.agg(F.max("number")).scalar()
    is_skipped = (col("number") <= high_water_mark) & ~col("published")
    return (
        flag_members(numbered, published_numbers, "number", "published")
        .withColumn(
            "problem",
            when(col("number").isNull(), "no_number").when(is_skipped, "skipped"),
        )
        .dropna(subset="problem")
        .drop("number", "published")
    )
