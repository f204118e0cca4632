"""Plans that replay historical data through stateful streaming queries, stopping after each micro-batch."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import EPOCH
from fraudlens.jobs import alerting, detection
from fraudlens.models.rule_weights import RuleWeights
from fraudlens.plans.inputs import MID_PERIOD, REPLAY_RUNS, Inputs
from fraudlens.session import materialize
from fraudlens.sources.replay import Replay
from fraudlens.storage import tables
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import await_queries, run_with_state_metrics


def _replay(
    rows: DataFrame, timestamp_column: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    for stream in Replay.evenly(rows, timestamp_column, REPLAY_RUNS):
        await_queries(start(stream))


def stream_fraud_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule scores with the streaming scorer. The results match the batch scores."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers = materialize(inputs.current_customers)
    _replay(
        inputs.log.select(*detection.SCORING_INPUT_COLUMNS),
        "transaction_timestamp",
        lambda log: detection.score_stream(warehouse, log, customers, inputs.merchants),
    )
    return warehouse.read(tables.STREAM_SCORES)


def stream_model_scores(
    spark: SparkSession, data_dir: str, cut: datetime = MID_PERIOD
) -> DataFrame:
    """Fit rule weights on transactions before ``cut`` and stream fraud probabilities for the rest."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    RuleWeights.fit(inputs.labelled().filter(col("transaction_timestamp") < cut)).save(
        warehouse
    )
    customers = materialize(inputs.current_customers)
    _replay(
        inputs.log.select(*detection.SCORING_INPUT_COLUMNS),
        "transaction_timestamp",
        lambda log: detection.score_stream_with_model(
            warehouse, log, customers, inputs.merchants, cut
        ),
    )
    return warehouse.read(tables.MODEL_SCORES)


def stream_arrival_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three history rules in arrival order, including late and out-of-order transactions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    _replay(
        inputs.log.select(*detection.ARRIVAL_INPUT_COLUMNS),
        "received_at",
        lambda log: detection.flag_in_arrival_order(warehouse, log),
    )
    return warehouse.read(tables.ARRIVAL_FLAGS)


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle watchlisted card notifications to one per customer per hour and return the decisions."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    entries = materialize(inputs.entries.select("entity_id"))
    _replay(
        inputs.log.select(*detection.COOLDOWN_INPUT_COLUMNS),
        "transaction_timestamp",
        lambda log: detection.throttle_alerts(warehouse, log, entries),
    )
    return warehouse.read(tables.COOLDOWN_DECISIONS)


def stream_transaction_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one case for each burst of four or more rapid transactions by the same customer."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    max_event_time_micros = inputs.logged.agg(
        F.max(unix_micros("transaction_timestamp"))
    ).first()[0]
    end_of_log = EPOCH + timedelta(microseconds=max_event_time_micros or 0)
    _replay(
        inputs.log.select(*detection.BURST_INPUT_COLUMNS),
        "transaction_timestamp",
        lambda log: detection.report_bursts(warehouse, log, end_of_log=end_of_log),
    )
    return warehouse.read(tables.BURSTS)


def stream_first_seen_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each customer and device pair."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers = materialize(inputs.current_customers)
    _replay(
        inputs.log.select(*detection.DEVICE_INPUT_COLUMNS),
        "received_at",
        lambda log: detection.report_new_devices(warehouse, log, customers),
    )
    return warehouse.read(tables.FIRST_SEEN_DEVICES)


def stream_deduplicated_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise each high-value alert once, deduplicating transactions redelivered by the broker."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    customers = materialize(inputs.current_customers)
    _replay(
        inputs.messages,
        "msg_timestamp",
        lambda messages: alerting.raise_deduplicated_alerts(
            warehouse, messages, customers
        ),
    )
    return warehouse.read(tables.DEDUPLICATED_ALERTS)


def stream_card_alerts_in_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions within seven days of a card being watchlisted, using bounded state."""
    warehouse = Warehouse.scratch(spark)
    for messages, files in Inputs(spark, data_dir).replay_by_event_time(REPLAY_RUNS):
        run_with_state_metrics(
            warehouse,
            partial(alerting.raise_alerts_in_validity, warehouse, messages, files),
        )
    return warehouse.read(tables.ALERTS_IN_VALIDITY)
