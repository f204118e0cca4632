"""End-to-end tests that run CLI commands in the order an operator would."""

import shlex

import pyarrow.parquet as pq
import pytest

from fraudlens import schemas
from fraudlens.cli import main
from fraudlens.jobs import training
from fraudlens.models.classifier import with_features
from fraudlens.models.peer_groups import compute_payment_features
from fraudlens.plans.inputs import Inputs
from fraudlens.storage.warehouse import Warehouse
from tests.samples import make_arrow_table, customer, make_auth_record, values


@pytest.fixture
def run(spark, capsys):
    def run_command(command_line: str) -> str:
        main(shlex.split(command_line), spark)
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_from_raw_files_to_reports(spark, run, log, changes, tmp_path):
    log.add(make_auth_record(0, amount=500.0), make_auth_record(60, card_number="0002"))
    changes.add(customer())
    (tmp_path / "sheet.csv").write_text("WL1,0002,CARD,2025-01-01\n")
    topic_args = f"--topic-folder {tmp_path}/topic"
    landing_args = f"--landing {tmp_path}/landing"
    warehouse_args = f"--warehouse {tmp_path}/warehouse --database commanded"

    run(f"publish-transactions --log {log.folder} {topic_args}")
    assert (
        run(f"publish-watchlist --sheet {tmp_path}/sheet.csv {landing_args}")
        == "1 entries published\n"
    )
    run(f"customers {warehouse_args} --changes {changes.folder}")
    run(
        f"monitor {warehouse_args} {topic_args} {landing_args} --no-delivery --as-of 2024-01-31"
    )
    run(f"watchlist-versions {warehouse_args}")
    run(f"retry {warehouse_args} --sender builtins:len")
    profile_df = spark.table("commanded.gold_customer_risk_profile")
    assert values(
        profile_df, "account_age_days", "total_transactions", "risk_tier"
    ) == [(30, 2, "HIGH")]
    assert values(spark.table("commanded.notification_outbox"), "alert_kind") == [
        "fraud_card",
        "high_value",
    ]
    assert "WL1" in run(f"show silver_watchlist_current {warehouse_args}")
    assert run(f"backfill {warehouse_args} --no-delivery") == "0 alerts added\n"
    assert (
        run(f"replay {warehouse_args} --no-delivery --repairs key_case")
        == "0 of 0 messages replayed\n"
    )
    assert (
        run(f"upgrade-schema {warehouse_args} --no-delivery --add app_build=bigint")
        == "schema version 2\n"
    )
    assert "app_build" in run(f"show silver_transactions {warehouse_args}")
    run(f"ingest-inferred {warehouse_args} {landing_args}")
    assert values(spark.table("commanded.bronze_inferred_watchlist"), "entity_id") == [
        "0002"
    ]

    run(f"retention {warehouse_args} --no-delivery --days 1")
    assert spark.table("commanded.silver_transactions").isEmpty()
    assert "silver_transactions/v00000000\n" in run(f"retired {warehouse_args}")


def test_detect_loads_rules_from_file(spark, run, log, changes, tmp_path):
    log.add(make_auth_record(amount=500.0))
    changes.add(customer())
    pq.write_table(
        make_arrow_table(schemas.MERCHANT_SCHEMA, [{"merchant_id": "M1"}]),
        tmp_path / "merchants.parquet",
    )
    (tmp_path / "rules.json").write_text('{"high_value_above": 499}')
    warehouse_args = f"--warehouse {tmp_path}/warehouse --database detected"
    detect_command = f"detect {warehouse_args} --log {log.folder} --merchants {tmp_path}/merchants.parquet"
    with pytest.raises(SystemExit, match="customers command first"):
        run(detect_command)
    run(f"customers {warehouse_args} --changes {changes.folder}")
    run(f"{detect_command} --rules {tmp_path}/rules.json")
    assert values(spark.table("detected.gold_fraud_scores"), "fraud_reason") == [
        "HIGH_VALUE_TRANSACTION"
    ]
    assert values(spark.table("detected.gold_first_seen_devices"), "is_trusted") == [
        True
    ]


def test_trained_models_can_be_loaded_in_later_run(spark, run, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.001"
    output = run(
        f"train --warehouse {tmp_path} --database trained --data {data_dir} --until 2025-02-15"
    )
    assert "classifier" in output and "rule_score" in output
    warehouse = Warehouse(spark, str(tmp_path), "trained_later")
    scored_df = Inputs(spark, data_dir).scored()
    predictions_df = training.load_classifier(warehouse).predict(
        with_features(scored_df)
    )
    assert all(
        0 <= probability <= 1
        for probability in values(predictions_df, "fraud_probability")
    )
    clustered_df = training.load_peer_groups(warehouse).assign(
        compute_payment_features(scored_df)
    )
    assert set(values(clustered_df, "cluster_id")) == set(range(6))


@pytest.mark.parametrize("command", ["ingest", "live-alerts --no-delivery"])
def test_long_running_streams_stop_after_duration(
    spark, run, messages, tmp_path, command
):
    warehouse_args = f"--warehouse {tmp_path}/warehouse --database {command[:4]}"
    run(f"{command} {warehouse_args} --topic-folder {messages.folder} --duration 1.5")
    assert list((tmp_path / "warehouse" / "checkpoints").iterdir())
    assert not spark.streams.active


def test_plans_are_listed_and_run(run, data_root, tmp_path):
    assert "topic_offset_audit: Whether the captured topic is complete" in run("plans")
    run(f"run layer_row_counts --data {data_root}/sf0.001 --output {tmp_path}/counts")
    assert pq.read_table(tmp_path / "counts").num_rows == 3


def test_kafka_requires_credentials_from_environment(run, log, monkeypatch):
    monkeypatch.delenv("FRAUDLENS_KAFKA_PASSWORD", raising=False)
    with pytest.raises(SystemExit, match="FRAUDLENS_KAFKA_PASSWORD"):
        run(
            f"publish-transactions --log {log.folder} --kafka-servers broker.example:9092"
        )
