"""Tests for strict parsing of raw text. The malformed messages and files are synthetic."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from fraudlens import schemas
from fraudlens.functions import text, times
from fraudlens.operators import conform, quality
from fraudlens.operators.quality import DROP, WARN, Rule
from tests.samples import (
    at,
    customer,
    make_watchlist_file,
    make_dataframe,
    make_payload,
    raw_file,
    raw_message,
    make_auth_record,
    values,
)


def evaluate(spark, function, data_type, inputs):
    df = make_dataframe(
        spark,
        {"n": "int", "x": data_type},
        [{"n": n, "x": x} for n, x in enumerate(inputs)],
    )
    return [
        y for _, y in values(df.select("n", function(col("x")).alias("y")), "n", "y")
    ]


def parse_payloads(spark, payloads, *columns):
    messages_df = make_dataframe(
        spark, schemas.MESSAGE_SCHEMA, map(raw_message, payloads)
    )
    parsed_df = conform.parse_transactions(conform.to_bronze_messages(messages_df))
    return [row[1:] for row in values(parsed_df, "msg_offset", *columns)]


def test_parse_instant_defaults_to_utc_and_midnight(spark):
    cases = {
        "2025-01-10": datetime(2025, 1, 10, tzinfo=UTC),
        "2025-01-10 12:00": at(0),
        "2025-01-10T12:00:01.5": at(1.5),
        "2025-01-10T12:00Z": at(0),
        "2025-01-10T17:30:00+05:30": at(0),
        "2025-01-10T07:00:00-0500": at(0),
        **dict.fromkeys(
            [
                "2025",
                "2025-1-10",
                "2025-02-30",
                "14/01/2025",
                "2025-01-10\n",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, times.parse_instant, "string", cases) == list(cases.values())


def test_timestamps_are_formatted_in_utc(spark):
    timestamps = [
        at(0),
        at(0.25),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
    ]
    assert evaluate(spark, times.utc_text, "timestamp", timestamps) == [
        "2025-01-10 12:00:00",
        "2025-01-10 12:00:00.25",
        "1969-12-31 23:59:59.5",
    ]
    assert evaluate(spark, times.wire_time, "timestamp", timestamps[1:]) == [
        "2025-01-10T12:00:00Z",
        "1969-12-31T23:59:59Z",
    ]
    assert evaluate(spark, times.utc_day, "timestamp", timestamps[2:]) == [
        date(1969, 12, 31)
    ]


def test_number_formatting_matches_python(spark):
    amounts = [0.125, 0.375, 0.25, 1234567.891, -1500.0, 2.675]
    assert evaluate(spark, text.money_text, "double", amounts) == [
        f"{x:,.2f}" for x in amounts
    ]
    assert evaluate(spark, text.percent_text, "double", amounts) == [
        f"{x:.1f}%" for x in amounts
    ]


def test_watchlist_ids_sort_numerically_at_any_length(spark):
    ids = ["WL9", " wl0010 ", "WL" + "9" * 50, "WL0", "WL", "WL1x", "X5", "WL-1"]
    df = make_dataframe(spark, {"id": "string"}, [{"id": value} for value in ids])
    keyed_df = df.select(
        text.watchlist_id_sort_key("id").alias("number"), "id"
    ).dropna()
    assert [row.id for row in keyed_df.orderBy("number").collect()] == [
        ids[3],
        ids[0],
        ids[1],
        ids[2],
    ]


def test_payload_must_be_a_single_complete_json_object(spark):
    valid = make_payload()
    malformed = [
        None,
        "",
        "null",
        "[]",
        f"[{valid}]",
        valid[:-1],
        f"{valid} x",
        f"{valid},{valid}",
        "{'a': 1}",
    ]
    assert parse_payloads(spark, malformed, "readable", "customer_id") == [
        (False, None)
    ] * len(malformed)
    assert parse_payloads(spark, [f" {valid}\n", "{}"], "readable", "customer_id") == [
        (True, "C1"),
        (True, None),
    ]


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        make_payload(amount="12.5"),
        make_payload(amount="NaN"),
        make_payload(amount={"value": 1}),
        make_payload(is_international="true", amount=7),
        make_payload(is_international=1, amount=1e21),
        make_payload(card_number=4000123412341234567890),
    ]
    assert parse_payloads(
        spark, payloads, "amount", "is_international", "card_number"
    ) == [
        (None, False, "0001"),
        (None, False, "0001"),
        (None, False, "0001"),
        (7.0, None, "0001"),
        (1e21, None, "0001"),
        (50.0, False, "4000123412341234567890"),
    ]


def test_bronze_watchlist_rescues_unknown_fields_and_malformed_json(spark):
    files = [
        make_watchlist_file(),
        make_watchlist_file(score=7, Status={"old": [True]}),
        raw_file('{"a": '),
        raw_file(""),
    ]
    bronze_df = conform.to_bronze_watchlist(
        make_dataframe(spark, schemas.WATCHLIST_FILE_SCHEMA, files)
    )
    plain, extended, truncated, empty = bronze_df.orderBy("source_file_path").collect()
    assert (plain["_rescued_data"], plain.rescued_keys) == (None, [])
    assert json.loads(extended["_rescued_data"]) == {
        "score": 7,
        "Status": {"old": [True]},
    }
    assert (extended.rescued_keys, extended.status) == (["Status", "score"], "ACTIVE")
    assert (
        truncated["_rescued_data"],
        truncated.rescued_keys,
        truncated.entity_id,
    ) == ('{"a": ', [], None)
    assert empty["_rescued_data"] == ""


def test_customer_cleaning_trims_spaces_but_not_tabs(spark):
    rows = [
        customer(
            " C1 ",
            first_name="\tAda ",
            country="straße",
            account_open_date="2024-02-30",
        )
    ]
    cleaned_df = conform.get_valid_customers(
        make_dataframe(spark, schemas.CUSTOMER_CHANGE_SCHEMA, rows)
    )
    assert values(
        cleaned_df, "customer_id", "first_name", "country", "account_open_date"
    ) == [("C1", "\tAda", "STRASSE", None)]


def test_quality_rule_counts_include_dropped_rows(spark):
    log = [
        make_auth_record(),
        make_auth_record(amount=None),
        make_auth_record(amount=-1.0, currency="XXX"),
        make_auth_record(currency=None),
    ]
    df = make_dataframe(spark, schemas.LOGGED_TRANSACTION_SCHEMA, log)
    rules = [
        Rule("positive", "amount > 0", WARN),
        Rule("known", "currency = 'INR' OR amount > 99", DROP),
    ]
    counts_df = quality.count_rule_results(df, "log", rules)
    assert values(counts_df, *counts_df.columns) == [
        ("log", "known", DROP, 2, 2),
        ("log", "positive", WARN, 2, 2),
    ]
    assert values(quality.filter_valid(df, rules), "amount") == [None, 50.0]


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError, match="action"):
        Rule("positive", "amount > 0", "ignore")
