"""Skew-tolerant ordered window operations that stay parallel when one key has most of the rows.

``Window.partitionBy(key)`` sends all rows of a key to a single task. This module samples the
input to detect hot keys and choose split points in their sort order, similar to range
partitioning. Windows then run per (key, slice), and results stay exact across slice boundaries:

* ``nearby`` replicates the rows around each split point into the adjacent slice;
* ``running`` merges in the aggregates of the key's preceding slices.

Sampling affects only the split points, never the results. Without hot keys there are no split
points, and the plan is a regular window.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from fraudlens.functions.times import duration_micros
from fraudlens.session import get_shuffle_partitions

# Inputs of up to this many rows are not split. The target slice size is at least a quarter of it.
SPLIT_THRESHOLD_KEY = "spark.fraudlens.uncutRows"
_DEFAULT_SPLIT_THRESHOLD = 200_000
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 100

# Each split has three markers in sort order: the start of the overlap copied to the next slice,
# the split point itself, and the end of the overlap copied to the previous slice.
_MARKERS_PER_SPLIT = 3
_SLICE_INDEX_EXPR = f"((_passed + 1) DIV {_MARKERS_PER_SPLIT})"

Aggregates = Mapping[str, Column]


def get_split_threshold(spark: SparkSession) -> int:
    """Return the configured maximum number of rows of one key for a single task."""
    return int(spark.conf.get(SPLIT_THRESHOLD_KEY, str(_DEFAULT_SPLIT_THRESHOLD)))


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class _SplitPoints:
    """Split points of the hot keys. Their count scales with shuffle partitions, not row count.

    ``marks`` is a flat array of all markers, grouped by key. ``ranges`` holds each split key's
    ``_first`` and ``_end`` offsets into that array. ``longest`` is the maximum markers per key.
    """

    marks: Column
    ranges: DataFrame
    longest: int


@dataclass(frozen=True)
class Sequences:
    """Partition key, sort order and split points for windowing. Create with ``Sequences.plan``."""

    key: Sequence[str]
    order: Sequence[str]
    cuts: _SplitPoints | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        reach: int = 0,
    ) -> "Sequences":
        """Choose split points for ``df``, sorted ascending by ``order_cols`` with nulls first.

        ``key_cols`` must not contain nulls. ``order_cols`` should end in a unique column, because
        tied rows cannot be split across slices. ``reach`` is the maximum row offset that window
        expressions passed to ``nearby`` may access.
        """
        max_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
        split_threshold = get_split_threshold(df.sparkSession)
        row_count = df.count()
        if row_count <= split_threshold:
            return cls(key_cols, order_cols)

        rows_per_slice = max(split_threshold // 4, math.ceil(row_count / max_slices))
        # The overlap spans `reach` samples, so more samples per slice keep replication low.
        stride = max(
            min(_SAMPLES_PER_SLICE * max(reach // 2, 1), rows_per_slice), 2 * reach + 1
        )
        sample_df = (
            df.select(*key_cols, *order_cols)
            .sample(fraction=min(1.0, stride / rows_per_slice), seed=0)
            .select(*key_cols, struct(*order_cols).alias("position"))
            .distinct()
        )
        window = Window.partitionBy(*key_cols).orderBy("position")
        markers = array(
            lag("position", reach).over(window),
            col("position"),
            lead("position", reach).over(window),
        )
        markers_df = (
            sample_df.select(
                *key_cols,
                markers.alias("marks"),
                F.row_number().over(window).alias("rank"),
            )
            .filter(
                f"rank > 1 AND pmod(rank - 1, {stride}) = 0 AND marks[2] IS NOT NULL"
            )
            .groupBy(*key_cols)
            .agg(sort_array(flatten(collect_list("marks"))).alias("marks"))
        )
        return cls(key_cols, order_cols, _collect_split_points(markers_df))

    def nearby(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Aggregates],
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Add window columns that access at most ``reach`` preceding or following rows.

        ``df`` must include the rows passed to ``plan``, though their other columns may differ.
        ``context``, with one row per key, is left-joined without shuffling the rows again.
        """
        if self.cuts is None:
            sliced_df = df.selectExpr("*", "true AS _own")
        else:
            own_slice_expr = f"struct({_SLICE_INDEX_EXPR} AS _slice, true AS _own)"
            target_slices_expr = f"""
                CASE _passed % {_MARKERS_PER_SPLIT}
                    WHEN 1 THEN array({own_slice_expr}, struct({_SLICE_INDEX_EXPR} + 1 AS _slice, false AS _own))
                    WHEN 2 THEN array({own_slice_expr}, struct({_SLICE_INDEX_EXPR} - 1 AS _slice, false AS _own))
                    ELSE array({own_slice_expr})
                END"""
            sliced_df = self._sliced(df, "left", f"inline({target_slices_expr})")
        return (
            self._windowed(sliced_df, build_columns, context)
            .filter("_own")
            .drop("_slice", "_own")
        )

    def running(
        self,
        df: DataFrame,
        sums: Aggregates | None = None,
        minima: Aggregates | None = None,
        maxima: Aggregates | None = None,
        context: DataFrame | None = None,
    ) -> DataFrame:
        """Add cumulative aggregates per key, including the current row. Nulls are ignored.

        ``context`` is joined as in ``nearby``.
        """
        agg_specs = [
            (name, value, agg_fn, merge_fn)
            for columns, agg_fn, merge_fn in (
                (sums, F.sum, _null_safe_add),
                (minima, F.min, least),
                (maxima, F.max, greatest),
            )
            for name, value in (columns or {}).items()
        ]

        def build_running_aggs(window: WindowSpec) -> Aggregates:
            frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return {
                name: agg_fn(value).over(frame) for name, value, agg_fn, _ in agg_specs
            }

        if self.cuts is None:
            return self._windowed(df, build_running_aggs, context)

        slice_expr = f"explode(array({_SLICE_INDEX_EXPR})) AS _slice"
        slice_window = Window.partitionBy(*self.key).orderBy("_slice")
        # One row per slice of a split key, so like the split points it is small enough to broadcast.
        prefix_aggs_df = (
            self._sliced(df, "inner", slice_expr)
            .groupBy(*self.key, "_slice")
            .agg(*[agg_fn(value).alias(name) for name, value, agg_fn, _ in agg_specs])
            .select(
                *self.key,
                lead("_slice").over(slice_window).alias("_slice"),
                *[
                    agg_fn(name).over(slice_window).alias(f"_{name}")
                    for name, _, agg_fn, _ in agg_specs
                ],
            )
        )
        return (
            self._windowed(
                self._sliced(df, "left", slice_expr), build_running_aggs, context
            )
            .join(broadcast(prefix_aggs_df), [*self.key, "_slice"], "left")
            .withColumns(
                {
                    name: merge_fn(col(name), col(f"_{name}"))
                    for name, *_, merge_fn in agg_specs
                }
            )
            .drop("_slice", *[f"_{name}" for name, *_ in agg_specs])
        )

    def _windowed(
        self,
        df: DataFrame,
        build_columns: Callable[[WindowSpec], Aggregates],
        context: DataFrame | None,
    ) -> DataFrame:
        """Evaluate the windows per key or slice and join ``context``, replicated for each slice."""
        key_cols = list(self.key)
        if self.cuts is None:
            df = df.withColumns(
                build_columns(Window.partitionBy(key_cols).orderBy(*self.order))
            )
            return df if context is None else df.join(context, key_cols, "left")

        # Lead with a hash: Spark's fast sort prefix is the first column's leading bytes, where ids barely differ.
        sort_prefix = xxhash64(*key_cols, "_slice")
        partition_cols = ["_prefix", *key_cols, "_slice"]
        window = Window.partitionBy(partition_cols).orderBy(*self.order)
        df = df.withColumn("_prefix", sort_prefix).withColumns(build_columns(window))
        if context is not None:
            slice_bounds = [
                f"zeroifnull({offset_col}) DIV {_MARKERS_PER_SPLIT}"
                for offset_col in ("_first", "_end")
            ]
            slice_context_df = context.join(
                broadcast(self.cuts.ranges), key_cols, "left"
            ).selectExpr(
                *context.columns,
                f"explode(sequence({', '.join(slice_bounds)})) AS _slice",
            )
            df = df.join(
                slice_context_df.withColumn("_prefix", sort_prefix),
                partition_cols,
                "left",
            )
        return df.drop("_prefix")

    def _sliced(self, df: DataFrame, how: str, generator_expr: str) -> DataFrame:
        """Binary search for each row's marker offset, ``_passed``, then apply ``generator_expr``.

        Set ``how`` to "inner" to keep only split keys. The search ends in a generator to block
        predicate pushdown, which would double the size of a filter expression at every step.
        """
        markers = self.cuts.marks
        offset = col("_passed")
        search_df = df.join(
            broadcast(self.cuts.ranges), list(self.key), how
        ).withColumns(
            {"_passed": zeroifnull("_first"), "_position": struct(*self.order)}
        )
        for bit in reversed(range(self.cuts.longest.bit_length())):
            candidate_offset = offset + (1 << bit)
            marker = when(
                candidate_offset <= col("_end"), get(markers, candidate_offset - 1)
            )
            next_offset = when(marker <= col("_position"), candidate_offset).otherwise(
                offset
            )
            search_df = search_df.withColumn("_passed", next_offset)
        return search_df.select(*df.columns, expr(generator_expr))


def _collect_split_points(markers_df: DataFrame) -> _SplitPoints | None:
    """Collect the markers to the driver so that all later stages and retries use the same ones."""
    spark = markers_df.sparkSession
    markers_table = markers_df.toArrow()
    if markers_table.num_rows == 0:
        return None
    markers = markers_table["marks"].combine_chunks()
    lengths = markers.value_lengths()
    end_offsets = pc.cumulative_sum(lengths)
    ranges = markers_table.drop_columns("marks").append_column(
        "_first", pc.subtract(end_offsets, lengths)
    )
    flat_markers = pa.table(
        {
            "marks": pa.ListArray.from_arrays(
                [0, end_offsets[-1].as_py()], markers.flatten()
            )
        }
    )
    return _SplitPoints(
        spark.createDataFrame(flat_markers).scalar(),
        spark.createDataFrame(ranges.append_column("_end", end_offsets)),
        pc.max(lengths).as_py(),
    )


def with_rolling_sums(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, tuple[Column, timedelta]],
    context: DataFrame | None = None,
) -> DataFrame:
    """Add rolling sums per key over a trailing time window that ends at the current row.

    ``order_cols`` starts with the timestamp. ``sums`` maps each output column to (value, duration);
    the window's lower bound is inclusive. Values should be integers or decimals. ``context`` is
    joined as in ``Sequences.nearby``.

    A range frame would rescan the whole window for every row and include later rows with the same
    timestamp. Instead each value is added to a running sum at its timestamp and subtracted when
    it expires, which is linear in the row count regardless of event density.
    """
    timestamp_micros = unix_micros(order_cols[0])

    def build_delta_event(duration: timedelta | None) -> Column:
        deltas = [
            (
                value
                if duration is None
                else when(lit(duration == sum_duration), -value)
            ).alias(f"_{name}_by")
            for name, (value, sum_duration) in sums.items()
        ]
        event_time = (
            timestamp_micros
            if duration is None
            else timestamp_micros + duration_micros(duration)
        )
        return struct(
            event_time.alias("_at"), lit(duration is not None).alias("_leaves"), *deltas
        )

    durations = sorted({duration for _, duration in sums.values()})
    events_df = df.select(
        "*",
        inline(
            array(*[build_delta_event(duration) for duration in (None, *durations)])
        ),
    )
    sequences = Sequences.plan(events_df, key_cols, ["_at", "_leaves", *order_cols[1:]])
    totals_df = sequences.running(
        events_df, sums={name: col(f"_{name}_by") for name in sums}, context=context
    )
    return totals_df.filter(~col("_leaves")).drop(
        "_at", "_leaves", *[f"_{name}_by" for name in sums]
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], *order_cols: Column
) -> DataFrame:
    """Return the first row per key. Spark applies the limit per input partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_rank", row_number).filter(col("_rank") == 1).drop("_rank")
