"""Stream-stream joins between transactions and watchlist entries."""

import json
from dataclasses import dataclass, replace
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    lit,
    make_interval,
    pmod,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
)

from fraudlens.functions.times import format_interval, duration_micros
from fraudlens.operators.alerts import prepare_entries_for_join
from fraudlens.operators.feed_audits import ALLOWED_LATENESS
from fraudlens.operators.sequences import get_split_threshold
from fraudlens.session import materialize, get_shuffle_partitions
from fraudlens.storage.folders import Folder, generate_hidden_name
from fraudlens.storage.warehouse import Warehouse
from fraudlens.streaming.runs import (
    await_queries,
    start_foreach_batch,
    get_state_partition_count,
)

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")
# The only transaction columns the unbounded join keeps in state: enough to look the row up in silver.
TRANSACTION_REFERENCE_COLUMNS = (
    "card_number",
    "transaction_timestamp",
    *_MESSAGE_POSITION_COLUMNS,
)

_SALTS_FILE = "salts"
# Each entry is replicated once per salt, so unlike the partition count this must not scale with the data.
_DEFAULT_SALT_COUNT = 8


def _find_hot_card_hashes(
    warehouse: Warehouse, stream_name: str, transactions: DataFrame, num_partitions: int
) -> list[int]:
    """Return the hashes of cards whose pending transactions would skew partitions at the default salt count."""
    hot_hashes = set()
    split_threshold = get_split_threshold(warehouse.spark)

    def collect_hot_hashes(batch_df: DataFrame, batch_id: int) -> None:
        card_counts = materialize(
            batch_df.dropna().groupBy(xxhash64("card_number").alias("card")).count()
        )
        capacity = card_counts.agg(
            F.sum("count") * _DEFAULT_SALT_COUNT / num_partitions
        ).scalar()
        hot_hashes.update(
            row.card
            for row in card_counts.filter(
                col("count") > greatest(capacity, lit(split_threshold))
            ).collect()
        )

    await_queries(
        start_foreach_batch(
            warehouse,
            f"{stream_name}/{generate_hidden_name()}",
            transactions.select("card_number"),
            collect_hot_hashes,
        )
    )
    return sorted(hot_hashes)


@dataclass(frozen=True)
class Matching:
    """Watermark and salting configuration for the stream-stream join.

    A row more than ``lateness`` behind both streams may be dropped from the join. Streaming join
    state cannot be repartitioned at run time, so each card's transactions are salted across
    several join keys, and each watchlist entry is replicated to every salt of its card. Hot cards,
    listed by hash in ``busy_cards``, get ``salts`` salts and other cards get at most eight. If only
    ``salts`` is set, it applies to every card.

    By default, hot cards are detected on the stream's first run and get as many salts as there are
    state partitions. One hot card can then use the whole cluster while state size stays
    proportional to the input.
    """

    lateness: timedelta = ALLOWED_LATENESS
    salts: int | None = None
    busy_cards: tuple[int, ...] | None = None

    def __post_init__(self) -> None:
        if self.salts is not None and self.salts < 1:
            raise ValueError("a join needs at least one salt")

    def for_stream(
        self,
        warehouse: Warehouse,
        stream_name: str,
        transactions: DataFrame | None = None,
    ) -> "Matching":
        """Return a copy pinned to the salts of the stream's first run, since its state is keyed by them.

        The first run detects hot cards from the pending rows of the ``transactions`` stream.
        """
        checkpoint = Folder(warehouse.spark, warehouse.checkpoint_of(stream_name))
        if not checkpoint.exists(_SALTS_FILE):
            salt_count = self.salts or get_state_partition_count(warehouse)
            hot_hashes = self.busy_cards
            if (
                self.salts is None
                and hot_hashes is None
                and salt_count > _DEFAULT_SALT_COUNT
            ):
                hot_hashes = (
                    []
                    if transactions is None
                    else _find_hot_card_hashes(
                        warehouse, stream_name, transactions, salt_count
                    )
                )
            content = (
                str(salt_count)
                if hot_hashes is None
                else f"{salt_count}\n{json.dumps(hot_hashes)}"
            )
            checkpoint.write_text(temp_name := generate_hidden_name(), content)
            checkpoint.rename(temp_name, _SALTS_FILE)
        count_text, _, hashes_json = checkpoint.read_text(_SALTS_FILE).partition("\n")
        salt_count = int(count_text)
        if self.salts not in (None, salt_count):
            raise ValueError(
                f"{stream_name} began with {salt_count} salts, and would lose matches with {self.salts}"
            )
        return replace(
            self,
            salts=salt_count,
            busy_cards=tuple(json.loads(hashes_json)) if hashes_json else None,
        )

    def match_any_time(self, transactions: DataFrame, entries: DataFrame) -> DataFrame:
        """Join transaction references to watchlist entries on card number, regardless of arrival order.

        Rows are never evicted, so the state grows with the input.
        """
        left = transactions.select(*TRANSACTION_REFERENCE_COLUMNS)
        return self._join(
            left,
            prepare_entries_for_join(entries),
            "watchlist_effective_from",
            lit(True),
        )

    def match_within(
        self, transactions: DataFrame, entries: DataFrame, validity: timedelta
    ) -> DataFrame:
        """Join transactions to watchlist entries that took effect up to ``validity`` before them.

        Rows are evicted from state once the watermark rules out further matches.
        """
        left = transactions.select(
            *_MESSAGE_POSITION_COLUMNS,
            "transaction_id",
            "customer_id",
            "card_number",
            "amount",
            "transaction_timestamp",
        )
        right = entries.select(
            col("entity_id").alias("card_number"),
            "source_file_path",
            "watchlist_id",
            "effective_from",
        )
        validity_interval = make_interval(
            secs=lit(Decimal(duration_micros(validity)).scaleb(-6))
        )

        def is_in_range(time_col: str, start_col: str) -> Column:
            return col(time_col).between(
                col(start_col), col(start_col) + validity_interval
            )

        # The first range defines the match; the second is implied by it but lets Spark evict state.
        time_condition = is_in_range(
            "transaction_timestamp", "effective_from"
        ) & is_in_range("used_at", "listed_at")
        return self._join(left, right, "effective_from", time_condition)

    def _join(
        self, left: DataFrame, right: DataFrame, entry_time_col: str, condition: Column
    ) -> DataFrame:
        salt_count = self._salts_of_card(get_shuffle_partitions(left.sparkSession))
        salt = pmod(xxhash64(*_MESSAGE_POSITION_COLUMNS), salt_count).cast("int")
        all_salts = explode(sequence(lit(0), salt_count - 1))
        salted_transactions = self._clocked(
            left, "transaction_timestamp", "used_at"
        ).withColumn("salt", salt)
        salted_entries = (
            self._clocked(right, entry_time_col, "listed_at")
            .withColumn("listed_salt", all_salts)
            .withColumnRenamed("card_number", "listed_card")
        )
        key_condition = expr("card_number = listed_card AND salt = listed_salt")
        # Keep the watermark columns in the output, or Spark prunes them and the allowed lateness is lost.
        return salted_transactions.join(salted_entries, key_condition & condition).drop(
            "salt", "listed_card", "listed_salt"
        )

    def _salts_of_card(self, num_partitions: int) -> Column:
        """Return the salt count for each row's card."""
        if self.salts is not None and self.busy_cards is None:
            return lit(self.salts)
        max_salts = self.salts or num_partitions
        is_hot = xxhash64("card_number").isin(list(self.busy_cards or ()))
        return when(is_hot, max_salts).otherwise(min(max_salts, _DEFAULT_SALT_COUNT))

    def _clocked(
        self, df: DataFrame, event_time_col: str, watermark_col: str
    ) -> DataFrame:
        """Add a watermarked copy of the event-time column.

        Watermarks start at the Unix epoch, so even the first batch would drop rows with a placeholder
        date at or before it. Those timestamps are clamped to one second after the epoch.
        """
        event_time = col(event_time_col)
        min_time = timestamp_seconds(lit(1))
        df = df.withColumn(
            watermark_col, when(event_time < min_time, min_time).otherwise(event_time)
        )
        return df.withWatermark(watermark_col, format_interval(self.lateness))
