"""Tests for the streaming join of transactions and the watchlist: late data, state and backfill."""

from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from fraudlens.jobs import alerting, maintenance
from fraudlens.operators.alerts import find_missing_alerts
from fraudlens.operators.sequences import SPLIT_THRESHOLD_KEY
from fraudlens.plans import expected
from fraudlens.plans.inputs import Inputs, stream_to_silver
from fraudlens.plans.monitoring import (
    card_alerts_under_late_data,
    card_match_state_report,
)
from fraudlens.session import session_settings
from fraudlens.sources.files import stream_parquet
from fraudlens.storage import tables
from fraudlens.streaming.matching import Matching
from fraudlens.streaming.runs import (
    await_queries,
    start_foreach_batch,
    run_with_state_metrics,
)
from tests.comparing import as_tuples, connect
from tests.odd_tables import write_edge_case_tables
from tests.samples import make_watchlist_file, drop_last_commit, make_message, values

SECONDS_PER_DAY = 86_400


def test_late_row_is_reported_kept_in_silver_and_backfilled_once(
    warehouse, messages, files
):
    def run():
        stream_to_silver(warehouse, messages.stream, files.stream)
        run_with_state_metrics(warehouse, lambda: alerting.raise_card_alerts(warehouse))
        return values(warehouse.read(tables.CARD_ALERTS), "amount")

    on_time_message = make_message(0, amount=1)
    messages.add(on_time_message, make_message(SECONDS_PER_DAY, card_number="other"))
    files.add(make_watchlist_file(SECONDS_PER_DAY, entity_id="unused"))
    assert run() == []
    files.add(make_watchlist_file(2 * SECONDS_PER_DAY))
    assert run() == [1]
    messages.add(on_time_message | {"msg_offset": -1})
    assert run() == [1]
    drop_last_commit(warehouse, tables.CARD_ALERTS.name)
    assert run() == [1]

    assert sum(values(warehouse.read(tables.STREAM_STATE), "rows_dropped_late")) == 1
    # Two transactions, plus two watchlist entries replicated across the session's eight salts.
    assert max(values(warehouse.read(tables.STREAM_STATE), "rows_held")) == 2 + 2 * 8
    assert [maintenance.backfill_card_alerts(warehouse).count() for _ in range(2)] == [
        1,
        0,
    ]
    assert values(warehouse.read(tables.CARD_ALERTS), "amount") == [1, 1]
    with pytest.raises(ValueError, match="the other way"):
        alerting.stream_stateless_card_alerts(warehouse)


def test_stateless_join_detects_new_data_without_reading_stream_rows(
    warehouse, messages, files
):
    def run(new_messages, new_files):
        stream_to_silver(warehouse, messages.add(*new_messages), files.add(*new_files))
        await_queries(query := alerting.stream_stateless_card_alerts(warehouse))
        assert sum(progress.numInputRows for progress in query.recentProgress) == 0
        return values(warehouse.read(tables.CARD_ALERTS), "amount", "watchlist_id")

    assert (
        run(
            [*[make_message(amount=1)] * 2, make_message(card_number=None)],
            [make_watchlist_file(entity_id=None)],
        )
        == []
    )
    assert (
        run([make_message(customer_id=None)], [make_watchlist_file()])
        == [(1, "WL1")] * 2
    )


@pytest.mark.parametrize("alerts_stored", [False, True])
def test_stateless_join_replayed_after_silver_append_alerts_once(
    warehouse, messages, files, monkeypatch, alerts_stored
):
    stream_to_silver(
        warehouse,
        messages.add(make_message(amount=1)),
        files.add(make_watchlist_file()),
    )
    if alerts_stored:
        await_queries(alerting.stream_stateless_card_alerts(warehouse))
        drop_last_commit(warehouse, "matched_batches")
    else:
        with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
            patched.delattr(alerting.alerts, "describe_card_matches")
            await_queries(alerting.stream_stateless_card_alerts(warehouse))
    stream_to_silver(
        warehouse,
        messages.add(make_message(amount=2)),
        files.add(make_watchlist_file(watchlist_id="WL2")),
    )
    await_queries(alerting.stream_stateless_card_alerts(warehouse))
    actual = values(warehouse.read(tables.CARD_ALERTS), "amount", "watchlist_id")
    assert actual == [(1, "WL1"), (1, "WL2"), (2, "WL1"), (2, "WL2")]


def test_state_metrics_cover_every_batch_in_long_and_failed_runs(
    spark, warehouse, messages
):
    def run(failing_batch: int | None):
        def process_batch(batch_df, batch_id: int) -> None:
            batch_df.count()
            assert batch_id != failing_batch

        deduplicated_df = stream_parquet(
            spark, str(messages.folder), messages.layout, batch_limit=1
        ).dropDuplicates()
        settings = {
            "spark.sql.streaming.numRecentProgressUpdates": "3",
            "spark.sql.shuffle.partitions": "1",
        }
        with session_settings(spark, settings):
            run_with_state_metrics(
                warehouse,
                lambda: start_foreach_batch(
                    warehouse, "distinct", deduplicated_df, process_batch
                ),
            )

    for second in range(7):
        messages.add(make_message(second))
    with pytest.raises(StreamingQueryException):
        run(failing_batch=2)
    assert values(warehouse.read(tables.STREAM_STATE), "micro_batch") == [0, 1]
    run(failing_batch=None)
    assert values(warehouse.read(tables.STREAM_STATE), "micro_batch", "rows_held") == [
        (n, n + 1) for n in range(7)
    ]


def test_salt_count_defaults_to_initial_shuffle_partitions_and_cannot_change(
    spark, warehouse
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert Matching().for_stream(warehouse, "match").salts == 300
    assert Matching().for_stream(warehouse, "match").salts == 300
    assert Matching(salts=5).for_stream(warehouse, "other").salts == 5
    with pytest.raises(ValueError, match="began with 300 salts"):
        Matching(salts=5).for_stream(warehouse, "match")


def test_only_hot_key_entries_are_replicated_to_every_partition(
    spark, warehouse, messages, files
):
    def run():
        run_with_state_metrics(
            warehouse,
            partial(
                alerting.raise_alerts_in_validity,
                warehouse,
                messages.stream,
                files.stream,
            ),
        )

    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "12", SPLIT_THRESHOLD_KEY: "40"}
    ):
        messages.add(
            *[make_message(1, amount=n) for n in range(60)],
            make_message(1, amount=60, card_number="calm"),
        )
        run()
    # The skew now shifts to the other card, but both must keep their original salt counts.
    messages.add(
        *[make_message(2, amount=n, card_number="calm") for n in range(61, 400)]
    )
    files.add(
        make_watchlist_file(0),
        make_watchlist_file(0, entity_id="calm"),
        make_watchlist_file(0, entity_id="unused"),
    )
    run()
    assert values(warehouse.read(tables.ALERTS_IN_VALIDITY), "amount") == list(
        range(400)
    )
    assert (
        max(values(warehouse.read(tables.STREAM_STATE), "rows_held"))
        == 400 + 12 + 2 * 8
    )


def test_checkpoint_without_hot_keys_applies_its_salt_count_to_all_cards(
    warehouse, messages, files
):
    warehouse.root.write_text(
        f"checkpoints/{tables.ALERTS_IN_VALIDITY.name}/salts", "20"
    )
    streams = messages.add(*[make_message(1, amount=n) for n in range(60)]), files.add(
        make_watchlist_file(0)
    )
    run_with_state_metrics(
        warehouse, partial(alerting.raise_alerts_in_validity, warehouse, *streams)
    )
    assert values(warehouse.read(tables.ALERTS_IN_VALIDITY), "amount") == list(
        range(60)
    )
    assert max(values(warehouse.read(tables.STREAM_STATE), "rows_held")) == 60 + 20


def test_find_missing_alerts_accounts_for_duplicates(spark):
    def make_alerts(count: int, id_expr: str):
        return spark.range(count).selectExpr(
            f"{id_expr} AS transaction_id", "now() AS alert_timestamp"
        )

    expected_df = make_alerts(25_004, "if(id < 3, null, 'busy')")
    stored_df = make_alerts(4, "array('busy', null, 'withdrawn', 'withdrawn')[id]")
    assert Counter(
        values(find_missing_alerts(expected_df, stored_df), "transaction_id")
    ) == {"busy": 25_000, None: 2}


def test_validity_window_join_includes_bounds_and_evicts_state(
    warehouse, messages, files
):
    boundary_messages = [
        make_message(second, amount=n)
        for n, second in enumerate(
            [-1, 0, 7 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY + 1]
        )
    ]
    later_batch = (
        [make_message(99 * SECONDS_PER_DAY, card_number="other")],
        make_watchlist_file(99 * SECONDS_PER_DAY, effective_from=None),
    )
    final_batch = (
        [make_message(100 * SECONDS_PER_DAY, card_number="other")],
        make_watchlist_file(100 * SECONDS_PER_DAY, entity_id="unused"),
    )
    for new_messages, new_file in [
        (boundary_messages, make_watchlist_file(0)),
        later_batch,
        final_batch,
    ]:
        streams = messages.add(*new_messages), files.add(new_file)
        run_with_state_metrics(
            warehouse, partial(alerting.raise_alerts_in_validity, warehouse, *streams)
        )
    assert values(warehouse.read(tables.ALERTS_IN_VALIDITY), "amount") == [1, 2]
    state_sizes = [
        size
        for _, size in values(
            warehouse.read(tables.STREAM_STATE), "micro_batch", "rows_held"
        )
    ]
    assert state_sizes[-1] < state_sizes[0]


def test_join_in_arrival_order_misses_alerts_only_for_late_rows(spark, data_root):
    folder = data_root / "sf0.01"
    result = card_alerts_under_late_data(spark, str(folder)).toArrow()

    def run_reference_query(name: str) -> Counter:
        with connect(folder) as connection:
            rows = connection.sql(
                expected.SqlStatements(expected.SQL_DIR).query(name)
            ).to_arrow_table()
        return Counter(as_tuples(rows.select(result.column_names)))

    assert (
        run_reference_query("punctual_card_alerts")
        <= Counter(as_tuples(result))
        <= run_reference_query("fraud_card_alerts")
    )


def test_every_join_input_row_is_reported_as_in_state_or_late(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.001"))
    report_df = card_match_state_report(spark, inputs.folder)
    batch_ids, state_sizes, late_counts = zip(
        *values(report_df, "micro_batch", "rows_held", "rows_dropped_late")
    )
    input_count = (
        inputs.streamed.dropna(subset="card_number").count()
        + 8 * inputs.entries.count()
    )
    assert batch_ids == tuple(range(len(batch_ids))) and list(state_sizes) == sorted(
        state_sizes
    )
    assert state_sizes[-1] + sum(late_counts) == input_count


def test_state_size_does_not_grow_with_partition_count(spark, tmp_path):
    write_edge_case_tables(tmp_path)

    def collect_state_metrics(num_partitions: str) -> list:
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            report_df = card_match_state_report(spark, str(tmp_path))
        return values(report_df, "micro_batch", "rows_held", "rows_dropped_late")

    baseline = collect_state_metrics("8")
    assert baseline[-1][1] > 0 and collect_state_metrics("16") == baseline


def test_join_handles_late_data_and_recovery_with_fewer_salts_than_partitions(
    spark, warehouse, messages, files
):
    def run():
        stream_to_silver(warehouse, messages.stream, files.stream)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "12"}):
            run_with_state_metrics(
                warehouse, partial(alerting.raise_card_alerts, warehouse)
            )

    messages.add(make_message(0, amount=1), make_message(SECONDS_PER_DAY, amount=2))
    files.add(make_watchlist_file(SECONDS_PER_DAY, entity_id="unused"))
    run()
    files.add(make_watchlist_file(2 * SECONDS_PER_DAY))
    run()
    messages.add(make_message(1, amount=3), make_message(2 * SECONDS_PER_DAY, amount=4))
    run()
    drop_last_commit(warehouse, tables.CARD_ALERTS.name)
    run()
    assert values(warehouse.read(tables.CARD_ALERTS), "amount") == [1, 2, 4]
    assert sum(values(warehouse.read(tables.STREAM_STATE), "rows_dropped_late")) == 1
    assert max(values(warehouse.read(tables.STREAM_STATE), "rows_held")) == 3 + 2 * 8


def test_new_entries_match_all_earlier_transactions_for_hot_and_cold_keys(
    spark, warehouse, messages, files
):
    def run():
        stream_to_silver(warehouse, messages.stream, files.stream)
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "12", SPLIT_THRESHOLD_KEY: "40"}
        ):
            run_with_state_metrics(
                warehouse, partial(alerting.raise_card_alerts, warehouse)
            )

    messages.add(
        *[
            make_message(n, amount=n, card_number="busy" if n < 80 else "calm")
            for n in range(100)
        ]
    )
    run()
    files.add(
        make_watchlist_file(SECONDS_PER_DAY, entity_id="busy"),
        make_watchlist_file(SECONDS_PER_DAY, entity_id="calm"),
    )
    run()
    assert values(warehouse.read(tables.CARD_ALERTS), "amount") == list(range(100))
    assert max(values(warehouse.read(tables.STREAM_STATE), "rows_held")) == 100 + 12 + 8


def test_state_stores_do_not_preallocate_disk_space(warehouse, messages):
    fallocate_settings = []

    def record_setting(batch_df, batch_id: int) -> None:
        fallocate_settings.append(
            batch_df.sparkSession.conf.get(
                "spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "true"
            )
        )

    await_queries(
        start_foreach_batch(
            warehouse, "settings", messages.add(make_message()), record_setting
        )
    )
    assert fallocate_settings == ["false"]


@pytest.fixture(params=["at any time", "within a validity"])
def start_join(request, warehouse, messages, files):
    """Seed both sources and return a function that runs the selected join on the available data."""

    def start():
        if request.param == "within a validity":
            return alerting.raise_alerts_in_validity(
                warehouse, messages.stream, files.stream
            )
        stream_to_silver(warehouse, messages.stream, files.stream)
        return alerting.raise_card_alerts(warehouse)

    messages.add(make_message(1, amount=1))
    files.add(make_watchlist_file(0))
    return start


def test_resumed_join_does_not_replay_state_changelogs(start_join, warehouse, messages):
    await_queries(start_join())
    messages.add(make_message(2, amount=2))
    await_queries(resumed_query := start_join())
    (state,) = resumed_query.recentProgress[0].stateOperators
    assert state.customMetrics["rocksdbNumReplayChangelogFiles"] == 0
    table = (
        tables.CARD_ALERTS
        if warehouse.has_stream(tables.CARD_ALERTS.name)
        else tables.ALERTS_IN_VALIDITY
    )
    assert values(warehouse.read(table), "amount") == [1, 2]


def test_join_has_one_state_store_per_partition(start_join):
    await_queries(query := start_join())
    (state,) = query.recentProgress[0].stateOperators
    assert state.numStateStoreInstances == state.numShufflePartitions == 8


def test_join_resumes_from_state_format_v2_changelogs(
    spark, warehouse, messages, files
):
    def run():
        stream_to_silver(warehouse, messages.stream, files.stream)
        run_with_state_metrics(
            warehouse, partial(alerting.raise_card_alerts, warehouse)
        )

    v2_settings = {
        "spark.sql.streaming.join.stateFormatVersion": "2",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.unloadOnCommit": "false",
    }
    messages.add(
        make_message(1, amount=1), make_message(1, amount=2, card_number="other")
    )
    files.add(make_watchlist_file(0))
    with session_settings(spark, v2_settings):
        run()
    messages.add(make_message(2, amount=3))
    files.add(make_watchlist_file(2, entity_id="other"))
    run()
    assert values(warehouse.read(tables.CARD_ALERTS), "amount") == [1, 2, 3]
    assert values(warehouse.read(tables.STREAM_STATE), "rows_held") == [
        2 + 8,
        3 + 2 * 8,
    ]


def test_join_runs_with_session_state_store_provider(spark, warehouse, messages, files):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    streams = messages.add(make_message(1, amount=1)), files.add(make_watchlist_file(0))
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        await_queries(alerting.raise_alerts_in_validity(warehouse, *streams))
    assert values(warehouse.read(tables.ALERTS_IN_VALIDITY), "amount") == [1]


def test_state_row_count_is_tracked_only_with_metrics_and_includes_earlier_rows(
    start_join, warehouse, messages
):
    await_queries(untracked_query := start_join())
    (state,) = untracked_query.recentProgress[0].stateOperators
    assert (state.numRowsUpdated, state.numRowsTotal) == (1 + 8, 0)
    messages.add(make_message(2))
    run_with_state_metrics(warehouse, start_join)
    assert set(values(warehouse.read(tables.STREAM_STATE), "rows_held")) == {2 + 8}
