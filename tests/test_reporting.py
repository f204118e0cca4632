"""Tests for report refreshes: incremental reads and writes, sort order and processing timestamps."""

import re
from dataclasses import replace
from datetime import UTC, date, datetime

from fraudlens.jobs import ingest, reporting
from fraudlens.operators import reports
from fraudlens.plans import reports as report_plans
from fraudlens.storage import tables
from fraudlens.streaming.runs import await_queries
from tests.samples import (
    customer,
    make_watchlist_file,
    list_files,
    make_dataframe,
    make_message,
    get_executed_plan,
    capture_write_plans,
    values,
)

SECONDS_PER_DAY = 86_400


def test_incremental_run_processes_only_new_data(job, warehouse, messages, files):
    job = replace(job, as_of=date(2024, 1, 2))
    job.run(
        messages.add(make_message(0), make_message(0, customer_id="C2")),
        files.add(make_watchlist_file()),
    )
    written_files = list_files(warehouse, "**/*")
    job.run(messages.stream, files.stream)
    assert list_files(warehouse, "**/*") == written_files

    # Deliberately corrupt the existing silver files so the run fails if it reads any of them.
    for file in list_files(warehouse, "tables/silver_transactions/**/*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))
    first_day_files = set(warehouse.read(tables.CATEGORY_TRENDS).inputFiles())
    job.run(
        messages.add(make_message(SECONDS_PER_DAY, merchant_name="Other")), files.stream
    )
    assert first_day_files < set(warehouse.read(tables.CATEGORY_TRENDS).inputFiles())
    assert values(
        warehouse.scan(tables.RISK_PROFILE).filter("batch_id > 0"), "customer_id"
    ) == ["C1"]

    reporting.update_risk_profile(warehouse, date(2024, 1, 3))
    profile = values(
        warehouse.read(tables.RISK_PROFILE),
        "account_age_days",
        "unique_merchants",
        "fraud_alert_count",
    )
    assert profile == [(2, 1, 1), (2, 2, 2)]


def test_risk_profile_uses_left_joins_not_full_outer_joins(warehouse):
    sources = map(
        warehouse.read,
        (tables.SILVER_TRANSACTIONS, tables.HIGH_VALUE_ALERTS, tables.CARD_ALERTS),
    )
    plan = get_executed_plan(
        reports.build_risk_profile(
            warehouse.read(tables.SILVER_CUSTOMERS),
            reports.to_customer_totals(*sources),
        )
    )
    assert "LeftOuter" in plan and "FullOuter" not in plan


def test_risk_profile_scans_each_source_once_per_write(
    job, warehouse, messages, files, monkeypatch
):
    write_plans = capture_write_plans(monkeypatch)
    job.run(messages.add(make_message()), files.stream)
    job.run(messages.add(make_message(amount=100)), files.add(make_watchlist_file()))
    scans = [
        re.findall(r"Scan ([\w .]+)\[", plan)
        for name, plan in write_plans
        if name == tables.RISK_PROFILE.name
    ]
    # Besides customers, the first write scans the micro-batch and the non-streamed rows of three tables;
    # the second scans the stored totals.
    assert (
        [len(sources) for sources in scans]
        == [len(set(sources)) for sources in scans]
        == [5, 2]
    )
    assert values(
        warehouse.read(tables.TIER_CHANGES), *tables.TIER_CHANGES.columns
    ) == [("C1", "LOW", "HIGH", 2, 1)]


def test_risk_profile_aggregates_sources_separately_with_nulls_and_duplicates(spark):
    def df_factory(table, *columns):
        return lambda *rows: make_dataframe(
            spark, table.columns, [dict(zip(columns, row, strict=True)) for row in rows]
        )

    customers_df = df_factory(tables.SILVER_CUSTOMERS, "customer_id")(
        [None], ["C1"], ["C1"], ["C2"], ["C3"], ["idle"]
    )
    make_transactions = df_factory(
        tables.SILVER_TRANSACTIONS,
        "customer_id",
        "amount",
        "merchant_name",
        "country",
        "is_international",
    )
    make_high_value_alerts = df_factory(
        tables.HIGH_VALUE_ALERTS, "customer_id", "amount"
    )
    make_card_alerts = df_factory(
        tables.CARD_ALERTS, "customer_id", "amount", "watchlist_id"
    )
    unmatched_rows = [
        (customer_id, 9.0, "Shop", "UK", True) for customer_id in (None, "unknown")
    ]
    totals_df = reports.to_customer_totals(
        make_transactions(
            *[("C1", 4.0, "WL1", "UK", True)] * 2,
            ("C1", None, "", None, None),
            ("C2", *[None] * 4),
            *unmatched_rows,
        ),
        make_high_value_alerts(("C1", 4.0), ("C1", 4.0), (None, 9.0)),
        make_card_alerts(
            ("C1", 4.0, "WL1"),
            ("C1", 1.0, "WL1"),
            ("C3", None, None),
            (None, 9.0, "WL2"),
        ),
    )
    for input_df in (totals_df, reports.compact_customer_totals(totals_df)):
        assert values(
            reports.build_risk_profile(customers_df, input_df),
            "customer_id",
            *reports.CUSTOMER_METRICS,
        ) == [
            (None, *[None] * 13),
            *[("C1", 3, 8, 4, 4, 2, 1, 2, 2, 8, 4, 2, 5, 1)] * 2,
            ("C2", 1, None, None, None, 0, 0, 0, *[None] * 6),
            ("C3", *[None] * 10, 1, None, 0),
            ("idle", *[None] * 13),
        ]
    empty_totals_df = reports.to_customer_totals(
        make_transactions(), make_high_value_alerts(), make_card_alerts()
    )
    assert (
        values(
            reports.build_risk_profile(customers_df, empty_totals_df),
            "total_transactions",
            "risk_tier",
        )
        == [(None, "LOW")] * 6
    )


def test_daily_summary_and_category_trends_are_sorted(spark, data_root):
    days = [
        row[0]
        for row in report_plans.daily_transaction_summary(
            spark, f"{data_root}/sf0.001"
        ).collect()
    ]
    assert len(days) > 10 and days == sorted(days)
    trends = report_plans.fraud_trends_by_category(
        spark, f"{data_root}/sf0.01"
    ).collect()
    keys = [(row.alert_date, row.merchant_category or "") for row in trends]
    assert len(keys) > len(dict(keys)) > 10 and keys == sorted(keys)


def test_processing_timestamps_reflect_when_each_stage_ran(
    job, warehouse, messages, files, changes
):
    def read_timestamps(table, column: str) -> list[datetime]:
        return values(warehouse.read(table), column)

    started_at = datetime.now(UTC).replace(microsecond=0)
    await_queries(ingest.publish_customers(warehouse, changes.add(customer("C3"))))
    job.run(messages.add(make_message(amount=100)), files.add(make_watchlist_file()))
    published_at = max(
        read_timestamps(tables.SILVER_CUSTOMERS, "silver_load_timestamp")
    )
    (txn_ingested_at,) = read_timestamps(
        tables.BRONZE_TRANSACTIONS, "ingestion_timestamp"
    )
    (watchlist_ingested_at,) = read_timestamps(
        tables.BRONZE_WATCHLIST, "ingestion_timestamp"
    )
    assert read_timestamps(tables.SILVER_TRANSACTIONS, "ingestion_timestamp") == [
        txn_ingested_at
    ]
    assert read_timestamps(tables.SILVER_WATCHLIST, "ingestion_timestamp") == [
        watchlist_ingested_at
    ]
    (processed_at,) = read_timestamps(tables.SILVER_WATCHLIST, "processing_timestamp")
    for table in (tables.HIGH_VALUE_ALERTS, tables.CARD_ALERTS):
        (alerted_at,) = read_timestamps(table, "alert_timestamp")
        assert (
            started_at
            <= published_at
            < watchlist_ingested_at
            < processed_at
            < alerted_at
            < datetime.now(UTC)
            and published_at < txn_ingested_at < alerted_at
        )
