"""Tests for sliced windows and range joins, checked against standard windows and brute-force results."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, lit

from fraudlens.operators.joins import Keys, range_join, lookup_join
from fraudlens.operators.sequences import Sequences, with_rolling_sums
from fraudlens.session import session_settings
from tests.comparing import assert_dataframes_equal
from tests.samples import at, make_dataframe, get_executed_plan, values

SCHEMA = {"key": "string", "time": "timestamp", "id": "bigint", "value": "bigint"}


def reference_window():
    return Window.partitionBy("key").orderBy("time", "id")


def generate_skewed_rows(seconds: int) -> list[dict]:
    rng = random.Random(seconds)
    return [
        {
            "key": rng.choice(["hot", "hot", "", str(rng.randrange(50))]),
            "time": at(rng.randrange(seconds)),
            "id": row_id,
            "value": rng.choice([None, rng.randrange(-9, 99)]),
        }
        for row_id in rng.sample(range(1500), 1500)
    ]


@pytest.mark.parametrize(("seconds", "reach"), [(1, 1), (400, 5), (400, 50)])
def test_sliced_lag_and_lead_match_reference_window(spark, tiny_slices, seconds, reach):
    df = make_dataframe(
        spark, SCHEMA, [*generate_skewed_rows(seconds), {"key": "hot", "id": -1}]
    )

    def build_offset_columns(window):
        return {
            "back": lag("id", reach).over(window),
            "ahead": lead("id", reach).over(window),
        }

    sequences = Sequences.plan(df, ["key"], ["time", "id"], reach)
    assert sequences.cuts is not None
    assert_dataframes_equal(
        sequences.nearby(df, build_offset_columns),
        df.withColumns(build_offset_columns(reference_window())),
    )


def test_hot_key_is_split_across_window_partitions(spark, tiny_slices):
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows(1))
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    sizes_df = Sequences.plan(df, ["key"], ["time", "id"], reach=1).nearby(
        df,
        lambda window: {"size": count("*").over(window.rowsBetween(*unbounded_frame))},
    )
    assert max(values(sizes_df, "size")) < 100


def test_running_aggregates_match_reference_window(spark, tiny_slices):
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows(400))
    value_col = col("value")
    actual_df = Sequences.plan(df, ["key"], ["time", "id"]).running(
        df,
        sums={"sum": value_col},
        minima={"min": value_col},
        maxima={"max": value_col},
    )
    expected_columns = {
        agg_func.__name__: agg_func(value_col).over(reference_window())
        for agg_func in (F.sum, F.min, F.max)
    }
    assert_dataframes_equal(actual_df, df.withColumns(expected_columns))


def test_rolling_sums_include_lower_bound_and_exclude_later_rows(spark, tiny_slices):
    rows = generate_skewed_rows(400)
    lookback = timedelta(seconds=30)
    counts_df = with_rolling_sums(
        make_dataframe(spark, SCHEMA, rows),
        ["key"],
        ["time", "id"],
        {"n": (lit(1), lookback)},
    )

    def brute_force_count(row):
        lower = (row["time"] - lookback, -1)
        upper = (row["time"], row["id"])
        return sum(
            r["key"] == row["key"] and lower <= (r["time"], r["id"]) <= upper
            for r in rows
        )

    assert dict(values(counts_df, "id", "n")) == {
        row["id"]: brute_force_count(row) for row in rows
    }


def test_range_join_matches_brute_force(spark):
    rng = random.Random(0)
    rows = generate_skewed_rows(400)
    intervals = []
    for interval_id in range(60):
        start = rng.randrange(-50, 400)
        length = rng.choice([None, -5, 0, 1, 8, 64, 1000])
        end = None if length is None else at(start + length)
        intervals.append(
            {
                "key": rng.choice(["hot", "7", None]),
                "n": interval_id,
                "start": at(start),
                "end": end,
            }
        )
    interval_schema = {
        "key": "string",
        "n": "int",
        "start": "timestamp",
        "end": "timestamp",
    }
    range_columns = map(col, ("time", "start", "end"))
    joined_df = range_join(
        make_dataframe(spark, SCHEMA, rows),
        make_dataframe(spark, interval_schema, intervals),
        "key",
        *range_columns,
    )
    assert values(joined_df, "id", "n") == sorted(
        (row["id"], interval["n"])
        for row in rows
        for interval in intervals
        if row["key"] == interval["key"]
        and interval["start"] <= row["time"] < (interval["end"] or at(10**6))
    )


def test_small_key_set_uses_filter_and_large_key_set_joins_without_shuffle(spark):
    def make_keys_df(*keys):
        return make_dataframe(spark, {"key": "string"}, [{"key": key} for key in keys])

    df = make_keys_df("", "it's \\ é", "other")
    small_key_set = Keys.of(make_keys_df(*[""] * 600, None, "it's \\ é"), "key")
    assert (
        values(small_key_set.narrow(df), "key")
        == values(small_key_set.select(df), "key")
        == ["", "it's \\ é"]
    )
    assert Keys.of(make_keys_df(), "key").narrow(df).isEmpty()
    large_key_set = Keys.of(make_keys_df(*map(str, range(600)), "other"), "key")
    assert large_key_set.narrow(df) is df
    assert values(large_key_set.select(df), "key") == ["other"]
    assert "hashpartitioning" not in get_executed_plan(large_key_set.select(df))


def test_lookup_join_allows_aqe_skew_join_between_aggregations(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 997) AS key", "xxhash64(id) AS x"
    )
    lookup_df = (
        spark.range(2000)
        .groupBy((col("id") % 997).alias("key"))
        .agg(F.max("id").alias("y"))
    )
    with session_settings(spark, skew_conf):
        result_df = (
            lookup_join(skewed_df, lookup_df, "key", "left")
            .groupBy("key")
            .agg(F.max("x"), F.max("y"))
        )
        assert len(result_df.collect()) == 997
        assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
