"""Replay stored rows as a stream to run the streaming jobs on historical data."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from fraudlens.functions.times import epoch_micros
from fraudlens.session import new_scratch_folder
from fraudlens.sources.files import build_file_stream_reader

_REPLAY_BATCH_COLUMN = "instalment"
_QUANTILE_ACCURACY = 100


def _to_ordinal(rows: DataFrame, order_by: Column | str) -> Column:
    """Return the ordering column as an integer: epoch microseconds for timestamps, sequence numbers as is."""
    ((_, data_type),) = rows.select(order_by).dtypes
    column = col(order_by) if isinstance(order_by, str) else order_by
    return unix_micros(column) if data_type == "timestamp" else column


class Replay:
    """Replays each row exactly once, unchanged, through ``stream`` in batches ordered by ``order_by``.

    The rows are staged once, partitioned into batches at ``boundaries``. Each iteration moves one
    batch into the stream's source folder, where the next triggered run reads it as one micro-batch.
    Rows with equal ordering values share a batch; rows with a null value go in the first batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Column | str,
        boundaries: Sequence[datetime | int],
    ) -> None:
        self._folder = new_scratch_folder(rows.sparkSession, "replay")
        self._count = len(boundaries) + 1
        ordinal = _to_ordinal(rows, order_by)
        thresholds = [
            epoch_micros(bound) if isinstance(bound, datetime) else bound
            for bound in boundaries
        ]
        threshold_flags = [
            when(ordinal >= threshold, 1).otherwise(0) for threshold in thresholds
        ]
        batched_df = rows.withColumn(_REPLAY_BATCH_COLUMN, sum(threshold_flags, lit(0)))
        batched_df.write.partitionBy(_REPLAY_BATCH_COLUMN).parquet(
            self._folder / "waiting"
        )
        self._folder.create("delivered")
        reader = (
            build_file_stream_reader(rows.sparkSession)
            .schema(rows.schema)
            .option("recursiveFileLookup", True)
        )
        self.stream = reader.parquet(self._folder / "delivered")

    @classmethod
    def evenly(
        cls, rows: DataFrame, order_by: Column | str, num_batches: int
    ) -> "Replay":
        """Create a replay with batches of roughly equal size. ``num_batches`` must be at least two."""
        percentiles = [i / num_batches for i in range(1, num_batches)]
        boundaries = rows.agg(
            percentile_approx(
                _to_ordinal(rows, order_by), percentiles, _QUANTILE_ACCURACY
            )
        ).first()[0]
        return cls(rows, order_by, boundaries or [0] * len(percentiles))

    def __iter__(self) -> Iterator[DataFrame]:
        """Deliver the batches in order, yielding the stream after each."""
        for batch_index in range(self._count):
            staging_path = f"waiting/{_REPLAY_BATCH_COLUMN}={batch_index}"
            self._folder.create(staging_path)
            self._folder.rename(staging_path, f"delivered/{batch_index}")
            yield self.stream

    def snapshot(self) -> DataFrame:
        """Read the rows delivered so far as a batch DataFrame."""
        reader = self.stream.sparkSession.read.schema(self.stream.schema)
        return reader.parquet(self._folder / "delivered", recursiveFileLookup=True)

    def feed(self, query: StreamingQuery) -> None:
        """Deliver all batches to a running query, waiting for each to be processed, then stop the query."""
        try:
            for _ in self:
                query.processAllAvailable()
            # Wait again: the poll that ended the previous wait may have started before the last batch arrived.
            query.processAllAvailable()
        finally:
            query.stop()
