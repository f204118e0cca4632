"""Compare Spark's JSON parsing with Python's. The injection and malformed payloads are synthetic test data."""

import json
import random

import pytest
from pyspark.sql.functions import col

from fraudlens import schemas
from fraudlens.functions.json_text import (
    json_members,
    parse_json_object,
    format_json_object,
    with_parsed_column,
)
from fraudlens.operators import conform
from tests.samples import make_dataframe, make_payload, raw_file, raw_message, values

INJECTION_PAYLOADS = [
    '{}],"x":[1',
    '{}],"closed":true}} junk',
    '{{}}],"items":[{}',
    '{{}}],"items":[{{"_seal":"1"}},{}',
    '{},{{"_seal":"1"}}]}} junk',
    "{0},{0}",
]
JSON_FRAGMENTS = [
    *"{}[],:\"\\ \n\t\x01-+.0159eE'/x",
    "null",
    "true",
    "NaN",
    '"a":',
    '],"x":[',
    "\\u00e9",
    "/**/",
]


def parse_strict_json_object(text: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


@pytest.fixture(scope="module")
def texts(spark):
    rng = random.Random(0)
    payloads = [template.format('{"a": 1}') for template in INJECTION_PAYLOADS]
    seed_payloads = [
        '{"a": "q\\"\\\\", "b": [1, {"c": null}], "d": -1.50e2}',
        '{"a": 10, "e": "10", "f": " é"}',
        " {} ",
    ]
    for _ in range(6000):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", *JSON_FRAGMENTS])
                + text[position + rng.randrange(2) :]
            )
        payloads.append(text)
    return make_dataframe(
        spark, {"text": "string"}, [{"text": text} for text in set(payloads)]
    ).repartition(4)


@pytest.mark.parametrize(
    "layout", ["struct<a string>", "map<string,string>", "map<string,variant>"]
)
def test_parse_json_object_accepts_same_inputs_as_strict_parser(texts, layout):
    results = values(
        texts.withColumn(
            "readable", parse_json_object(col("text"), layout).isNotNull()
        ),
        "text",
        "readable",
    )
    assert [
        text
        for text, readable in results
        if readable != (parse_strict_json_object(text) is not None)
    ] == []
    assert 200 < sum(readable for _, readable in results) < len(results) - 200


def test_json_members_round_trip(texts):
    round_trip_df = with_parsed_column(
        texts, "members", json_members(col("text"))
    ).withColumn("again", format_json_object(col("members")))
    for text, serialized in values(round_trip_df, "text", "again"):
        assert parse_strict_json_object(serialized or "") == parse_strict_json_object(
            text
        )


def test_injection_payloads_are_rejected_as_messages_and_rescued_intact_as_files(spark):
    payloads = sorted(
        template.format(make_payload()) for template in INJECTION_PAYLOADS
    )
    messages_df = conform.to_bronze_messages(
        make_dataframe(spark, schemas.MESSAGE_SCHEMA, map(raw_message, payloads))
    )
    assert set(
        values(conform.parse_transactions(messages_df), "readable", "transaction_id")
    ) == {(False, None)}
    files_df = conform.to_bronze_watchlist(
        make_dataframe(spark, schemas.WATCHLIST_FILE_SCHEMA, map(raw_file, payloads))
    )
    assert values(files_df, "_rescued_data") == payloads
