"""Stateful streams over the authorisation log that track each customer across micro-batches.

``log`` is always a stream of logged transactions, and ``customers`` has one row per customer.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, timestamp_micros, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import epoch_micros, duration_micros, wire_time
from fraudlens.models.rule_weights import RuleWeights
from fraudlens.operators import scoring
from fraudlens.operators.alerts import flag_watchlisted_cards
from fraudlens.operators.conform import get_valid_log_records
from fraudlens.operators.feed_audits import ALLOWED_LATENESS
from fraudlens.operators.scoring import EVENT_ORDER, STANDARD_RULES, ScoringRules
from fraudlens.session import cached, materialize, run_concurrently
from fraudlens.storage import tables
from fraudlens.storage.kinds import BATCH_ID, LogTable, StateTable
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming import bursts, history, windows
from fraudlens.streaming.runs import start_foreach_batch, start_file_sink
from fraudlens.streaming.state import CustomerState

# The columns of the log that each stream reads.
_KEY_COLUMNS = ("customer_id", *EVENT_ORDER)
SCORING_INPUT_COLUMNS = (
    *_KEY_COLUMNS,
    "merchant_id",
    "device_id",
    "amount",
    "city",
    "is_international",
)
ARRIVAL_INPUT_COLUMNS = (*_KEY_COLUMNS, "received_at", "amount", "city")
COOLDOWN_INPUT_COLUMNS = (*_KEY_COLUMNS, "card_number")
DEVICE_INPUT_COLUMNS = (*_KEY_COLUMNS, "received_at", "device_id")
BURST_INPUT_COLUMNS = (*_KEY_COLUMNS, "merchant_id", "amount")
CARD_TESTING_INPUT_COLUMNS = (
    *_KEY_COLUMNS,
    "card_number",
    "merchant_id",
    "amount",
    "status",
)

_OPEN_BURSTS = StateTable(
    "open_bursts",
    "The runs of transactions that may still grow",
    bursts.PARTIAL_BURST_SCHEMA,
)


def _start_stream_with_history(
    warehouse: Warehouse,
    table: LogTable,
    transactions: DataFrame,
    recent_history: history.RecentHistory,
    context: DataFrame | None = None,
    postprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    state = CustomerState(warehouse, table.name, recent_history.state_columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            flagged_df = materialize(
                recent_history.judge(
                    batch_df, state.before(batch_id, batch_df), context
                )
            )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(
                table, postprocess(flagged_df.filter("is_new")), batch_id
            ),
            lambda: state.save(batch_id, recent_history.next_state(flagged_df)),
        )

    return start_foreach_batch(warehouse, table.name, transactions, process_batch)


def score_stream(
    warehouse: Warehouse,
    log: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
) -> StreamingQuery:
    """Score each transaction against its customer's earlier ones, then add it to their history."""
    return _start_stream_with_history(
        warehouse,
        tables.STREAM_SCORES,
        get_valid_log_records(log).select(*SCORING_INPUT_COLUMNS),
        history.build_event_time_history(rules),
        scoring.select_customer_context(customers),
        lambda flagged_df: scoring.apply_rules(flagged_df, merchants, rules),
    )


def score_stream_with_model(
    warehouse: Warehouse,
    log: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    since: datetime | None = None,
    rules: ScoringRules = STANDARD_RULES,
) -> StreamingQuery:
    """Score transactions with the stored rule weights. Those before ``since`` are used only as history."""
    model = RuleWeights.load(warehouse)

    def apply_model(flagged_df: DataFrame) -> DataFrame:
        eligible_df = (
            flagged_df
            if since is None
            else flagged_df.filter(col("transaction_timestamp") >= since)
        )
        scored_df = scoring.apply_rules(eligible_df, merchants, rules)
        return scored_df.withColumn("fraud_probability", model.probability())

    transactions = get_valid_log_records(log).select(*SCORING_INPUT_COLUMNS)
    recent_history = history.build_event_time_history(rules)
    context = scoring.select_customer_context(customers)
    return _start_stream_with_history(
        warehouse,
        tables.MODEL_SCORES,
        transactions,
        recent_history,
        context,
        apply_model,
    )


def flag_in_arrival_order(
    warehouse: Warehouse, log: DataFrame, rules: ScoringRules = STANDARD_RULES
) -> StreamingQuery:
    """Apply the three history rules to transactions in arrival order."""
    transactions = get_valid_log_records(log).select(*ARRIVAL_INPUT_COLUMNS)
    recent_history = history.build_arrival_time_history(rules)
    return _start_stream_with_history(
        warehouse, tables.ARRIVAL_FLAGS, transactions, recent_history
    )


def throttle_alerts(
    warehouse: Warehouse,
    log: DataFrame,
    watchlist: DataFrame,
    cooldown: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Decide whether each watchlisted-card alert is sent or suppressed by the customer's cooldown."""
    table = tables.COOLDOWN_DECISIONS
    state = CustomerState(warehouse, table.name, history.COOLDOWN_STATE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        alerts = materialize(
            flag_watchlisted_cards(batch_df, watchlist).filter("card_listed")
        )
        decisions = history.cooldown_decisions(
            alerts, state.before(batch_id, alerts), cooldown
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append(table, decisions, batch_id),
            lambda: state.save(
                batch_id, history.compute_next_cooldown_state(decisions)
            ),
        )

    return start_foreach_batch(
        warehouse,
        table.name,
        get_valid_log_records(log).select(*COOLDOWN_INPUT_COLUMNS),
        process_batch,
    )


def report_new_devices(
    warehouse: Warehouse, log: DataFrame, customers: DataFrame
) -> StreamingQuery:
    """Append each customer's first use of each device. The output table also serves as the stream's state."""
    table = tables.FIRST_SEEN_DEVICES

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            known_devices = warehouse.read(table, col(BATCH_ID) < batch_id)
            warehouse.append(
                table, history.new_devices(batch_df, known_devices, customers), batch_id
            )

    return start_foreach_batch(
        warehouse,
        table.name,
        get_valid_log_records(log).select(*DEVICE_INPUT_COLUMNS),
        process_batch,
    )


def report_bursts(
    warehouse: Warehouse,
    log: DataFrame,
    detector: bursts.BurstDetector = bursts.BurstDetector(),
    allowed_lateness: timedelta = ALLOWED_LATENESS,
    end_of_log: datetime | None = None,
) -> StreamingQuery:
    """Append each burst of rapid transactions once it has closed.

    A transaction more than ``allowed_lateness`` behind those of earlier micro-batches may belong to
    a burst that was already emitted, so it is dropped and counted in ``ops_stream_state``. For a
    bounded log, ``end_of_log`` is the time of its last transaction; reaching it closes all bursts.
    """
    table = tables.BURSTS

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_bursts = warehouse.read_batches(_OPEN_BURSTS, [batch_id - 1]).drop(
            BATCH_ID
        )
        # The latest transaction's burst is always open, so the previous watermark can be derived from state.
        previous_watermark = open_bursts.agg(
            F.max("last_at") - duration_micros(allowed_lateness)
        ).first()[0]
        is_late = (
            lit(False)
            if previous_watermark is None
            else col("first_at") < previous_watermark
        )
        partial_bursts = batch_df.withColumn("late", is_late).unionByName(
            open_bursts.withColumn("late", lit(False))
        )
        max_event_time, late_count = partial_bursts.agg(
            zeroifnull(F.max("last_at")), count_if("late")
        ).first()
        reached_end = end_of_log is not None and max_event_time >= epoch_micros(
            end_of_log
        )
        watermark = (
            None if reached_end else max_event_time - duration_micros(allowed_lateness)
        )

        merged_bursts = materialize(
            detector.merge(partial_bursts.filter(~col("late")), watermark)
        )
        state_metrics = merged_bursts.agg(
            wire_time(timestamp_micros(lit(watermark).cast("bigint"))).alias(
                "watermark"
            ),
            lit(batch_id).alias("micro_batch"),
            count_if("is_open").alias("rows_held"),
            lit(late_count).alias("rows_dropped_late"),
        )
        outputs = {
            table: bursts.get_closed_bursts(merged_bursts),
            _OPEN_BURSTS: merged_bursts.filter("is_open"),
            tables.STREAM_STATE: state_metrics,
        }
        warehouse.append_all(outputs, batch_id, table.name)

    return start_foreach_batch(
        warehouse,
        table.name,
        bursts.to_partial_bursts(get_valid_log_records(log)),
        process_batch,
    )


def report_card_testing(warehouse: Warehouse, log: DataFrame) -> StreamingQuery:
    """Append each closed window in which a merchant had very small charges on several cards."""
    suspicious_windows = windows.detect_card_testing_windows(get_valid_log_records(log))
    return start_file_sink(warehouse, tables.CARD_TESTING_WINDOWS, suspicious_windows)
