"""Tests that tables stay consistent across retries, failures and new sessions without deleting files."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from fraudlens import session
from fraudlens.operators.joins import Keys
from fraudlens.storage.kinds import KeyedTable, LogTable, StateTable, Table
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import start_append_stream, await_queries
from fraudlens.streaming.state import CustomerState
from tests.samples import at, list_files, make_dataframe, reopen_warehouse, values

SECONDS_PER_DAY = 86_400
EVENTS = LogTable(
    "events", "It's a log", {"n": "int", "time": "timestamp"}, dated_by="time"
)
EVENTS_COPY = LogTable("copy", "What a stream read", EVENTS.columns)
REPORT = Table("report", "A report", {"day": "date", "n": "int"}, partition_by="day")


def make_events_df(spark, *seconds):
    return make_dataframe(
        spark, EVENTS.columns, [{"n": second, "time": at(second)} for second in seconds]
    )


def make_report_df(spark, counts):
    return make_dataframe(
        spark,
        REPORT.columns,
        [{"day": date(2025, 1, day), "n": n} for day, n in counts.items()],
    )


def test_append_is_idempotent_and_registers_table_with_comment(spark, warehouse):
    for batch_id, batch_df in [
        (0, make_events_df(spark, 1, SECONDS_PER_DAY)),
        (0, make_events_df(spark, 1, SECONDS_PER_DAY)),
        (1, make_events_df(spark, 1)),
    ]:
        warehouse.append(EVENTS, batch_df, batch_id)
    table_name = f"{warehouse.database}.events"
    assert values(spark.table(table_name), "n") == [1, 1, SECONDS_PER_DAY]
    assert spark.catalog.getTable(table_name).description == "It's a log"


def test_expiry_keeps_rows_with_null_date(spark, warehouse):
    warehouse.append(EVENTS, make_dataframe(spark, EVENTS.columns, [{"n": 1}]), 0)
    warehouse.expire(EVENTS, at(0))
    assert values(warehouse.read(EVENTS), "n") == [1]
    warehouse.replace(EVENTS, make_events_df(spark, 2))
    assert values(warehouse.read(EVENTS), "n") == [2]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(REPORT, make_report_df(spark, {1: 10}))
    with pytest.raises(PySparkException):
        warehouse.replace(
            REPORT,
            make_report_df(spark, {1: 0, 2: 5}).withColumn("n", expr("10 DIV n")),
        )
    assert values(reopen_warehouse(warehouse).read(REPORT), "n") == [10]


def test_uncommitted_version_is_ignored(spark, warehouse):
    warehouse.replace(REPORT, make_report_df(spark, {1: 10, 2: 5}))
    warehouse.replace(REPORT, make_report_df(spark, {1: 11}))
    max(list_files(warehouse, "tables/report/*/_SUCCESS")).unlink()
    assert values(reopen_warehouse(warehouse).read(REPORT), "n") == [5, 10]
    warehouse.replace_partitions(REPORT, make_report_df(spark, {2: 20, 3: 30}))
    assert values(spark.table(f"{warehouse.database}.report"), "n") == [10, 20, 30]
    assert values(reopen_warehouse(warehouse).read(REPORT), "n") == [10, 20, 30]


def test_replace_retires_folders_without_deleting_them(spark, warehouse):
    warehouse.replace(REPORT, make_report_df(spark, {1: 10, 2: 20}))
    files_before = list_files(warehouse)
    warehouse.replace(REPORT, warehouse.read(REPORT).filter("n > 10"))
    assert values(warehouse.read(REPORT), "n") == [20]
    assert files_before < list_files(warehouse)
    assert {f"file:{file.parents[1]}" for file in files_before} == set(
        warehouse.retired_folders()
    )


def test_writes_are_visible_to_other_instances_without_shared_catalog(spark, warehouse):
    other = reopen_warehouse(warehouse)
    warehouse.append(EVENTS, make_events_df(spark, 1), 0)
    assert values(other.read(EVENTS), "n") == [1]
    warehouse.replace(EVENTS, make_events_df(spark, 2))
    assert values(
        Warehouse(spark, other.root.path, other.database).read(EVENTS), "n"
    ) == [2]


def test_expiry_keeps_rows_at_cutoff_and_can_advance_within_a_day(spark, warehouse):
    warehouse.append(
        EVENTS,
        make_events_df(spark, -2 * SECONDS_PER_DAY, -1, 0, 5, SECONDS_PER_DAY),
        0,
    )
    warehouse.append(EVENTS, make_events_df(spark, 7), 1)
    warehouse.expire(EVENTS, at(0))
    assert values(warehouse.read(EVENTS), "n") == [0, 5, 7, SECONDS_PER_DAY]
    files_before = list_files(warehouse)
    warehouse.expire(EVENTS, at(0))
    assert list_files(warehouse) == files_before
    warehouse.expire(EVENTS, at(6))
    assert values(reopen_warehouse(warehouse).read(EVENTS), "n") == [7, SECONDS_PER_DAY]


def test_batch_and_streaming_reads_match_after_expiry(spark, warehouse):
    warehouse.append(EVENTS, make_events_df(spark, -2 * SECONDS_PER_DAY, -2, -1, 1), 0)
    warehouse.expire(EVENTS, at(0))
    warehouse.append(EVENTS, make_events_df(spark, -2 * SECONDS_PER_DAY, -2, -1, 1), 0)
    table_name = f"{warehouse.database}.events"
    await_queries(
        start_append_stream(warehouse, EVENTS_COPY, spark.readStream.table(table_name))
    )
    assert (
        values(spark.table(table_name), "n")
        == values(warehouse.read(EVENTS_COPY), "n")
        == [1]
    )


def test_expiry_preserves_concurrently_appended_batch(spark, warehouse, monkeypatch):
    def replace_after_concurrent_append(table, *args):
        reopen_warehouse(warehouse).append(EVENTS, make_events_df(spark, 2), 1)
        Warehouse.replace(warehouse, table, *args)

    warehouse.append(EVENTS, make_events_df(spark, -1, 1), 0)
    monkeypatch.setattr(warehouse, "replace", replace_after_concurrent_append)
    warehouse.expire(EVENTS, at(0))
    assert values(warehouse.scan(EVENTS), "n", "batch_id") == [(1, -1), (2, 1)]


def test_expiry_preserves_unread_batches_on_crash_after_version_switch(
    spark, warehouse, monkeypatch
):
    def replace_then_fail(table, *args):
        Warehouse.replace(warehouse, table, *args)
        raise OSError("lost the connection")

    warehouse.append(EVENTS, make_events_df(spark, -1, 1), 0)
    warehouse.append(EVENTS, make_events_df(spark, -2 * SECONDS_PER_DAY, 2), 1)
    monkeypatch.setattr(warehouse, "replace", replace_then_fail)
    with pytest.raises(OSError):
        warehouse.expire(EVENTS, at(0), followed_to=0)
    reopened = reopen_warehouse(warehouse)
    await_queries(start_append_stream(reopened, EVENTS_COPY, reopened.read_new(EVENTS)))
    assert values(reopened.read(EVENTS_COPY), "n") == [-2 * SECONDS_PER_DAY, 2]
    assert values(reopened.read(EVENTS), "n") == [-2 * SECONDS_PER_DAY, 1, 2]


def test_streams_skip_maintenance_and_expired_rows(spark, warehouse):
    warehouse.append(EVENTS, make_events_df(spark, -2 * SECONDS_PER_DAY), 0)
    warehouse.append(EVENTS, make_events_df(spark, 1), 1)
    warehouse.insert(EVENTS, make_events_df(spark, 2))
    warehouse.expire(EVENTS, at(-SECONDS_PER_DAY), followed_to=0)
    await_queries(
        start_append_stream(warehouse, EVENTS_COPY, warehouse.read_new(EVENTS))
    )
    assert values(warehouse.read(EVENTS_COPY), "n") == [1]


def test_tables_and_streams_work_after_retired_folders_are_deleted(spark, warehouse):
    warehouse.append(EVENTS, make_events_df(spark, -2 * SECONDS_PER_DAY, -1, 1), 0)
    await_queries(
        start_append_stream(warehouse, EVENTS_COPY, warehouse.read_new(EVENTS))
    )
    warehouse.expire(EVENTS, at(0))
    for folder in warehouse.retired_folders():
        shutil.rmtree(folder.removeprefix("file:"))

    reopened = reopen_warehouse(warehouse)
    assert reopened.retired_folders() == []
    reopened.append(EVENTS, make_events_df(spark, 2), 1)
    reopened.insert(EVENTS, make_events_df(spark, 3))
    await_queries(start_append_stream(reopened, EVENTS_COPY, reopened.read_new(EVENTS)))
    assert values(reopened.read(EVENTS), "n") == [1, 2, 3]
    assert values(reopened.read(EVENTS_COPY), "n") == [-2 * SECONDS_PER_DAY, -1, 1, 2]


def test_keyed_table_returns_all_rows_from_latest_batch_per_key(spark, warehouse):
    table = KeyedTable("keyed", "By name", {"name": "string", "n": "int"}, key="name")
    for batch_id, rows in enumerate(
        [[("a", 1), ("a", 2), ("b", 3)], [("a", 4), ("c", 5), ("c", 5)]]
    ):
        warehouse.append(table, warehouse.rows_for(table, rows), batch_id)
    assert (
        values(warehouse.read(table), "n")
        == values(spark.table(f"{warehouse.database}.keyed"), "n")
        == [3, 4, 5, 5]
    )
    keys = Keys.of(warehouse.rows_for(table, [("a", 0)]), "name")
    assert [
        values(warehouse.read_keys(table, keys, before_batch_id), "n")
        for before_batch_id in (1, 2)
    ] == [[1, 2], [4]]


def test_old_state_is_listed_as_retired(warehouse):
    state = StateTable("counter", "A state", {"n": "int"})
    for batch_id in range(StateTable.KEPT + 2):
        warehouse.root.create(f"{warehouse.location(state)}/batch_id={batch_id}")
    assert [Path(folder).name for folder in warehouse.retired_folders()] == [
        "batch_id=0",
        "batch_id=1",
    ]


def test_customer_state_is_preserved_across_snapshots(spark, warehouse):
    state = CustomerState(warehouse, "counter", {"n": "int"}, snapshot_every=2)
    for batch_id, customer_id in enumerate("ABBBC"):
        state.save(
            batch_id,
            make_dataframe(
                spark,
                state.table.columns,
                [{"customer_id": customer_id, "n": batch_id}],
            ),
        )
    assert values(state.before(5), "customer_id", "n") == [("A", 0), ("B", 3), ("C", 4)]
    assert values(state.before(4), "customer_id", "n") == [("A", 0), ("B", 3)]
    assert {Path(file).parent.name for file in state.before(5).inputFiles()} == {
        "batch_id=4"
    }


def test_root_path_can_contain_spaces_and_commas(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "fraud team, 2025"), "spaced")
    warehouse.append(EVENTS, make_events_df(spark, 1), 0)
    await_queries(
        start_append_stream(warehouse, EVENTS_COPY, warehouse.read_new(EVENTS))
    )
    assert values(warehouse.read(EVENTS_COPY), "n") == [1]


def test_rejects_database_not_owned_by_warehouse(spark, tmp_path):
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path), "default")


def test_only_intermediate_results_created_in_scope_are_cleaned_up(spark):
    outer_df = session.materialize(make_events_df(spark, 1))
    with session.intermediate_results():
        (inner_df,) = session.run_concurrently(
            spark, lambda: session.materialize(make_events_df(spark, 2))
        )
        written_files = [
            Path(file.removeprefix("file:")) for file in inner_df.inputFiles()
        ]
    assert written_files and not any(file.exists() for file in written_files)
    assert all(
        file.is_relative_to(spark.conf.get(session.CHECKPOINT_DIR_KEY))
        for file in written_files
    )
    assert values(outer_df, "n") == [1]
