"""Streaming alert jobs. Each micro-batch looks up the latest published customer data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, reflect, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import seconds_between, utc_day
from fraudlens.operators import alerts, conform
from fraudlens.operators.joins import Keys
from fraudlens.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA, select_columns
from fraudlens.session import cached, materialize
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, DATA_DATE, LogTable, StateTable
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming import history
from fraudlens.streaming.matching import TRANSACTION_REFERENCE_COLUMNS, Matching
from fraudlens.streaming.runs import (
    PROCESSING_TIME_TRIGGER,
    AVAILABLE_NOW_JOIN_SETTINGS,
    Trigger,
    start_append_stream,
    start_foreach_batch,
    start_file_sink,
)

_SEEN_TRANSACTIONS = LogTable(
    "state_seen_transactions",
    "The first copy of every transaction that has been judged",
    {
        **select_columns(
            TRANSACTION_SCHEMA,
            "transaction_id",
            "transaction_timestamp",
            "customer_id",
            "amount",
        ),
        **select_columns(MESSAGE_SCHEMA, "msg_partition", "msg_offset"),
    },
    dated_by="transaction_timestamp",
)
_MATCHED_BATCHES = StateTable(
    "matched_batches",
    "The last batch of each silver table that the match without state has taken",
    {"source": "string", "source_batch": "bigint"},
)


def _check_no_conflicting_match_stream(warehouse: Warehouse, other_stream: str) -> None:
    """Reject a change of matching strategy, which would duplicate every past card alert and notification."""
    if warehouse.has_stream(other_stream):
        raise ValueError("this warehouse has been matching cards in the other way")


def stream_high_value_alerts(warehouse: Warehouse) -> StreamingQuery:
    """Check each new silver transaction once against its customer's limit."""
    return start_append_stream(
        warehouse,
        tables.HIGH_VALUE_ALERTS,
        warehouse.read_new(tables.SILVER_TRANSACTIONS),
        lambda batch_df: alerts.high_value_alerts(
            batch_df, warehouse.read(tables.SILVER_CUSTOMERS)
        ),
    )


def raise_card_alerts(
    warehouse: Warehouse, matching: Matching = Matching()
) -> StreamingQuery:
    """Raise card alerts from a stream-stream join of all silver transactions and watchlist entries.

    The join state stores only a reference to each transaction. The few that match are read back from
    their silver date partitions, so transactions removed by retention raise no further alerts.
    """
    _check_no_conflicting_match_stream(warehouse, _MATCHED_BATCHES.name)
    table = tables.CARD_ALERTS
    join_keys = list(TRANSACTION_REFERENCE_COLUMNS)

    def enrich_matches(batch_df: DataFrame) -> DataFrame:
        matches = materialize(batch_df)
        event_dates = [
            day
            for (day,) in matches.select(utc_day("transaction_timestamp"))
            .distinct()
            .collect()
        ]
        candidates = warehouse.read(
            tables.SILVER_TRANSACTIONS, col(DATA_DATE).isin(event_dates)
        )
        # Deduplicate to avoid join fan-out: a message ingested twice has already matched twice.
        matched_transactions = candidates.join(
            matches, join_keys, "left_semi"
        ).dropDuplicates(join_keys)
        joined = alerts.prepare_transactions_for_join(
            matched_transactions, "msg_partition", "msg_offset"
        ).join(matches, join_keys)
        return alerts.describe_card_matches(
            joined, warehouse.read(tables.SILVER_CUSTOMERS)
        )

    transactions, entries = map(
        warehouse.read_new, (tables.SILVER_TRANSACTIONS, tables.SILVER_WATCHLIST)
    )
    matched = matching.for_stream(warehouse, table.name, transactions).match_any_time(
        transactions, entries
    )
    return start_append_stream(
        warehouse, table, matched, enrich_matches, settings=AVAILABLE_NOW_JOIN_SETTINGS
    )


def stream_stateless_card_alerts(warehouse: Warehouse) -> StreamingQuery:
    """Raise the same alerts as ``raise_card_alerts``, using the silver tables instead of join state.

    New transactions are joined to all entries, and new entries to previously processed transactions.
    No join state is kept and no rows are dropped as late, at the cost of scanning silver in every run
    with new entries. A warehouse must use only one of the two strategies.
    """
    _check_no_conflicting_match_stream(warehouse, tables.CARD_ALERTS.name)
    transactions = tables.SILVER_TRANSACTIONS
    entries = tables.SILVER_WATCHLIST

    def read_offsets(batch_id: int) -> dict[str, int]:
        return dict(
            warehouse.read_batches(_MATCHED_BATCHES, [batch_id])
            .select(*_MATCHED_BATCHES.columns)
            .collect()
        )

    def process_batch(_: DataFrame, batch_id: int) -> None:
        # The stream only signals that new data exists. The offsets to read are the silver batch ids.
        start_offsets = read_offsets(batch_id - 1)
        latest_offsets = {
            table.name: max(warehouse.batch_ids(table), default=-1)
            for table in (transactions, entries)
        }
        next_offsets = start_offsets | {
            name: n
            for name, n in latest_offsets.items()
            if n > start_offsets.get(name, -1)
        }
        # Write the offsets before the alerts, so a retry reads the same batches even if silver has grown since.
        warehouse.append(
            _MATCHED_BATCHES,
            warehouse.rows_for(_MATCHED_BATCHES, list(next_offsets.items())),
            batch_id,
        )
        end_offsets = read_offsets(batch_id)

        def up_to_offset(table: LogTable, offsets: dict[str, int]) -> Column:
            return col(BATCH_ID) <= offsets.get(table.name, -1)

        def read_incremental(table: LogTable) -> DataFrame:
            return warehouse.read(
                table,
                up_to_offset(table, end_offsets) & ~up_to_offset(table, start_offsets),
            )

        matches = alerts.match_cards(
            read_incremental(transactions),
            warehouse.read(entries, up_to_offset(entries, end_offsets)),
        )
        if end_offsets.get(entries.name) != start_offsets.get(entries.name):
            prior_transactions = warehouse.read(
                transactions, up_to_offset(transactions, start_offsets)
            )
            prior_transactions = Keys.of(
                alerts.prepare_entries_for_join(read_incremental(entries)),
                "card_number",
            ).narrow(prior_transactions)
            matches = matches.union(
                alerts.match_cards(prior_transactions, read_incremental(entries))
            )
        alerts_df = alerts.describe_card_matches(
            matches, warehouse.read(tables.SILVER_CUSTOMERS)
        )
        warehouse.append(tables.CARD_ALERTS, alerts_df, batch_id)

    batch_id_streams = [
        warehouse.read_new(table, BATCH_ID).select(BATCH_ID)
        for table in (transactions, entries)
    ]
    return start_foreach_batch(
        warehouse,
        _MATCHED_BATCHES.name,
        batch_id_streams[0].union(batch_id_streams[1]),
        process_batch,
    )


def raise_alerts_in_validity(
    warehouse: Warehouse,
    messages: DataFrame,
    files: DataFrame,
    validity: timedelta = timedelta(days=7),
    matching: Matching = Matching(),
) -> StreamingQuery:
    """Join the raw streams only within each entry's ``validity`` window to keep state bounded."""
    table = tables.ALERTS_IN_VALIDITY
    transactions = conform.get_valid_transactions(messages)
    entries = conform.get_valid_entries(files)
    matched = matching.for_stream(warehouse, table.name, transactions).match_within(
        transactions, entries, validity
    )
    return start_file_sink(
        warehouse, table, matched, settings=AVAILABLE_NOW_JOIN_SETTINGS
    )


def raise_deduplicated_alerts(
    warehouse: Warehouse, messages: DataFrame, customers: DataFrame
) -> StreamingQuery:
    """Raise limit alerts for only the first occurrence of each transaction, however late duplicates arrive.

    Deduplication state is partitioned by event date, so a micro-batch reads only the dates it contains.
    ``customers`` must have one row per customer.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            event_dates = (
                batch_df.select(utc_day("transaction_timestamp")).distinct().collect()
            )
            history_filter = (col(BATCH_ID) < batch_id) & col(DATA_DATE).isin(
                [day for (day,) in event_dates]
            )
            deduplicated = history.deduplicate_transactions(
                batch_df, warehouse.read(_SEEN_TRANSACTIONS, history_filter)
            )
            warehouse.append(_SEEN_TRANSACTIONS, deduplicated, batch_id)
        new_transactions = warehouse.read(_SEEN_TRANSACTIONS, col(BATCH_ID) == batch_id)
        warehouse.append(
            tables.DEDUPLICATED_ALERTS,
            history.detect_limit_alerts(new_transactions, customers),
            batch_id,
        )

    transactions = conform.get_valid_transactions(messages).select(
        *_SEEN_TRANSACTIONS.columns, "msg_timestamp"
    )
    return start_foreach_batch(
        warehouse, tables.DEDUPLICATED_ALERTS.name, transactions, process_batch
    )


class _CustomerCache:
    """Caches the published customers in executor memory and reloads them when the table changes."""

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._published = None
        self._rows = None

    def current(self) -> DataFrame:
        warehouse = self._warehouse
        table = tables.SILVER_CUSTOMERS
        published_version = warehouse.location(table), warehouse.batch_ids(table)
        if published_version != self._published:
            if self._rows is not None:
                self._rows.unpersist()
            self._published, self._rows = (
                published_version,
                warehouse.read(table).persist(),
            )
        return self._rows


def stream_live_alerts(
    warehouse: Warehouse,
    messages: DataFrame,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
) -> StreamingQuery:
    """Stream high-value alerts directly from the topic until the query is stopped.

    Parsing, validation and the limit check run in one micro-batch with a single write, bypassing
    bronze and silver. Each alert records its latency from the message's arrival at the broker and
    from the start of its micro-batch.
    """
    customer_cache = _CustomerCache(warehouse)
    # current_timestamp() is fixed at query start, so read the system clock for each row instead.
    raised_at = timestamp_millis(
        reflect(lit("java.lang.System"), lit("currentTimeMillis")).cast("bigint")
    )
    latencies = {
        "seconds_since_arrival": seconds_between("msg_timestamp", "alert_timestamp"),
        "seconds_in_stream": seconds_between("ingestion_timestamp", "alert_timestamp"),
    }
    timestamp_columns = ("msg_timestamp", "ingestion_timestamp")

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        alerts_df = alerts.high_value_alerts_single_join(
            batch_df, customer_cache.current(), *timestamp_columns
        )
        return alerts_df.withColumn("alert_timestamp", raised_at).withColumns(latencies)

    transactions = conform.get_valid_transactions(messages).select(
        *TRANSACTION_SCHEMA, *timestamp_columns
    )
    return start_append_stream(
        warehouse, tables.LIVE_HIGH_VALUE_ALERTS, transactions, build_alerts, trigger
    )
