"""Round-trip tests for publishing. The broker and its credentials are fake."""

import json

from pyspark.sql.functions import col, lit

from fraudlens import schemas
from fraudlens.jobs import dimensions, ingest, publish
from fraudlens.operators import conform
from fraudlens.sources.broker import Broker, TopicFolder, from_kafka
from fraudlens.sources.landing import LandingFolder, read_sheet
from fraudlens.storage import tables
from fraudlens.streaming.runs import await_queries
from tests.comparing import assert_dataframes_equal
from tests.samples import (
    generate_skewed_log,
    make_dataframe,
    make_message,
    make_auth_record,
    values,
)

BROKER = Broker("broker.example:9092", "cards", "user", 'pass"word')


def test_published_transactions_round_trip(spark, tmp_path):
    special_chars_record = make_auth_record(
        merchant_name='Zoë\'s "Café"\n\\ \U0001f6d2'
    )
    log_df = make_dataframe(
        spark,
        schemas.LOGGED_TRANSACTION_SCHEMA,
        [*generate_skewed_log(200, seed=9), special_chars_record],
    )
    publish.publish_transactions(log_df, topic := TopicFolder(str(tmp_path / "topic")))
    parsed_df = conform.parse_transactions(
        conform.to_bronze_messages(topic.snapshot(spark))
    )
    assert_dataframes_equal(
        parsed_df.select(
            col("msg_offset").alias("record_id"), *schemas.TRANSACTION_SCHEMA
        ),
        log_df,
    )


def test_message_contains_exactly_the_payload_fields(spark, tmp_path):
    log_df = make_dataframe(
        spark,
        schemas.LOGGED_TRANSACTION_SCHEMA,
        [make_auth_record(0.9, amount=0.125, city=None, transaction_id="T")],
    )
    publish.publish_transactions(log_df, topic := TopicFolder(str(tmp_path / "topic")))
    (message,) = topic.snapshot(spark).collect()
    payload = json.loads(message.msg_value)
    assert (message.msg_key, list(payload)) == (b"T", list(schemas.TRANSACTION_SCHEMA))
    assert (payload["amount"], payload["city"], payload["card_number"]) == (
        0.12,
        None,
        "0001",
    )
    assert payload["transaction_timestamp"] == "2025-01-10T12:00:00Z"


def test_sheet_entries_are_published_and_ingested_exactly_once(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    sheet_path = tmp_path / "sheet.csv"
    landing_dir.mkdir()
    (landing_dir / "old.json").write_text(
        '{"watchlist_id": "wl009", "entity_id": "9"}\n'
    )
    (landing_dir / "cut-off.json").write_text('{"watchlist_id": "WL999"')
    sheet_path.write_text(
        "\n".join(
            [",".join(schemas.WATCHLIST_FIELDS), "WL8,8", "WL10,0010", 'WL11,"a,""b"""']
        )
    )
    landing = LandingFolder(str(landing_dir))
    published_counts = []
    for _ in range(2):
        published_counts.append(
            publish.publish_new_entries(
                read_sheet(spark, str(sheet_path)), landing
            ).count()
        )
        await_queries(ingest.ingest_watchlist(warehouse, landing.read(spark)))
    assert published_counts == [2, 0]
    assert values(warehouse.read(tables.BRONZE_WATCHLIST), "entity_id") == [
        None,
        "0010",
        "9",
        'a,"b"',
    ]


def test_upsert_keeps_last_sheet_row_per_entry(spark, warehouse, tmp_path):
    (sheets_dir := tmp_path / "sheets").mkdir()
    for name, statuses in (
        ("a.csv", ["ACTIVE"]),
        ("b.csv", ["PENDING", "ACTIVE", "INACTIVE"]),
    ):
        (sheets_dir / name).write_text(
            "".join(
                f"WL{n},{n},,,,{status}\n" for n in range(20) for status in statuses
            )
        )
    publish.publish_new_entries(
        read_sheet(spark, str(sheets_dir)),
        landing := LandingFolder(str(tmp_path / "landing")),
    )
    await_queries(ingest.ingest_watchlist(warehouse, landing.read(spark)))
    await_queries(ingest.load_silver_watchlist(warehouse))
    await_queries(dimensions.upsert_entries(warehouse))
    assert (
        values(warehouse.read(tables.CURRENT_WATCHLIST), "status") == ["INACTIVE"] * 20
    )
    paths = values(warehouse.read(tables.BRONZE_WATCHLIST), "source_file_path")
    assert len(paths) == len(set(paths)) == 80


def test_published_entries_are_batched_into_files_in_order(spark, tmp_path):
    num_updates = 10_050
    (sheet_path := tmp_path / "sheet.csv").write_text(
        "".join(f"WL1,{n}\n" for n in range(num_updates))
    )
    (landing := LandingFolder(str(tmp_path / "landing"))).write(
        read_sheet(spark, str(sheet_path))
    )
    assert (
        len(
            [
                file
                for file in (tmp_path / "landing").rglob("*.json")
                if file.stat().st_size
            ]
        )
        == 2
    )
    entries = landing.snapshot(spark).orderBy("modified_at", "file_path").collect()
    assert [json.loads(entry.file_text)["entity_id"] for entry in entries] == [
        str(n) for n in range(num_updates)
    ]
    assert len({entry.file_path for entry in entries}) == num_updates


def test_multiline_file_is_ingested_as_one_row(spark, warehouse, tmp_path):
    two_objects = '{"watchlist_id": "WL2"}\n{"watchlist_id": "WL3"}\n'
    (tmp_path / "indented.json").write_text(
        json.dumps({"watchlist_id": "WL1", "entity_id": "1"}, indent=2)
    )
    (tmp_path / "two.json").write_text(two_objects)
    await_queries(
        ingest.ingest_watchlist(warehouse, LandingFolder(str(tmp_path)).read(spark))
    )
    bronze_rows = values(
        warehouse.read(tables.BRONZE_WATCHLIST), "watchlist_id", "_rescued_data"
    )
    assert bronze_rows == [(None, two_objects), ("WL1", None)]


def test_reader_options_use_latest_offsets_rate_limit_and_tls():
    options = BROKER.reader_options()
    assert (options["subscribe"], options["kafka.security.protocol"]) == (
        "cards",
        "SASL_SSL",
    )
    assert (options["startingOffsets"], options["maxOffsetsPerTrigger"]) == (
        "latest",
        "100",
    )
    assert options["kafka.sasl.jaas.config"].endswith(
        r'username="user" password="pass\"word";'
    )
    assert BROKER.reader_options(5000)["maxOffsetsPerTrigger"] == "5000"
    assert "word" not in repr(BROKER)


def test_writer_options_enable_acks_idempotence_and_retries():
    options = BROKER.writer_options()
    expected = {
        "topic": "cards",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.retries": "5",
    }
    assert options.items() >= expected.items()


def test_from_kafka_maps_records_to_message_schema(spark):
    messages_df = make_dataframe(spark, schemas.MESSAGE_SCHEMA, [make_message()])
    kafka_df = messages_df.toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    assert_dataframes_equal(
        from_kafka(kafka_df.withColumn("timestampType", lit(0))), messages_df
    )
