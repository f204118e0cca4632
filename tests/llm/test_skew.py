"""Test that hot keys are spread across partitions without changing operator results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, cos, lit, sin, spark_partition_id, when

from fraudlens.llm import components
from fraudlens.llm.embedding_dedup import find_similar_vectors
from fraudlens.llm.exact_dedup import find_exact_copies
from fraudlens.llm.execution import checkpoint_rows
from fraudlens.llm.mixing import Margin, calibrate
from fraudlens.llm.simhash import find_near_copies
from fraudlens.llm.skew import join_back
from fraudlens.llm.substring_dedup import remove_repeated_passages
from fraudlens.operators.sequences import SPLIT_THRESHOLD_KEY
from fraudlens.session import session_settings
from tests.llm.samples import collect_by_id, documents, generate_text

# Simulate tables too large to broadcast, with adaptive query execution disabled so it cannot mitigate skew.
FORCE_SHUFFLE_SETTINGS = {
    SPLIT_THRESHOLD_KEY: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}
ROW_COUNT = 600


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def mixing_decisions(docs):
    return calibrate(
        docs, {"source": Margin(col("source"))}, 0.5, max_sweeps=1
    ).decisions(docs)


@pytest.fixture
def half_copies(spark):
    return documents(
        spark, [generate_text(i if i % 2 else 0, 40) for i in range(ROW_COUNT)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(ROW_COUNT).selectExpr(
        "id", "if(id % 2 = 0, 0, nullif(id % 90, 7)) AS key"
    )
    counts_df = checkpoint_rows(
        df.groupBy("key").count().filter("key IS NULL OR key < 60")
    )
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        unsalted_df = df.join(counts_df, ["key"], how)
        salted_df = join_back(df, counts_df, ["key"], how, size="count", salt_by=["id"])
        assert salted_df.columns == unsalted_df.columns
        assert salted_df.orderBy("id").collect() == unsalted_df.orderBy("id").collect()
        assert (
            max_partition_rows(salted_df)
            < ROW_COUNT / 4
            < max_partition_rows(unsalted_df)
        )


def test_small_aggregate_is_broadcast_despite_hot_key(spark, tiny_slices):
    df = spark.range(ROW_COUNT).selectExpr("id", "id % 2 AS key")
    joined_df = join_back(
        df,
        checkpoint_rows(df.groupBy("key").count()),
        ["key"],
        "left",
        size="count",
        salt_by=["id"],
    )
    partitions_before, partitions_after = (
        collect_by_id(frame.select("id", spark_partition_id()))
        for frame in (df, joined_df)
    )
    assert partitions_after == partitions_before


@pytest.mark.parametrize(
    "operator", [find_exact_copies, find_near_copies, mixing_decisions]
)
def test_hot_key_is_split_across_partitions(spark, half_copies, operator):
    expected = collect_by_id(operator(half_copies))
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        result_df = operator(half_copies)
        assert collect_by_id(result_df) == expected
        assert max_partition_rows(result_df) < ROW_COUNT / 4


def test_hub_edge_relabeling_is_split_across_partitions(spark, monkeypatch):
    def join_back_spy(*args, **kwargs):
        joined_df = join_back(*args, **kwargs)
        max_partition_sizes.append(max_partition_rows(joined_df))
        return joined_df

    max_partition_sizes = []
    monkeypatch.setattr(components, "join_back", join_back_spy)
    star_edges_df = spark.range(1, ROW_COUNT).selectExpr("id AS a", "0L AS b")
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        component_by_node = dict(
            components.find_connected_components(
                star_edges_df, links_per_task=ROW_COUNT
            ).collect()
        )
    assert (
        len(component_by_node) == ROW_COUNT
        and len(set(component_by_node.values())) == 1
    )
    assert max(max_partition_sizes) < ROW_COUNT / 4


def test_substring_dedup_handles_skewed_passages(half_copies, tiny_slices):
    removed_counts = collect_by_id(
        remove_repeated_passages(half_copies).select("doc_id", "n_removed")
    )
    assert removed_counts == {
        doc_id: (0 if doc_id % 2 else 40,) for doc_id in range(ROW_COUNT)
    }


def test_embedding_dedup_handles_skewed_vectors_and_labels(spark, tiny_slices):
    angle = when(col("id") % 2 == 1, col("id") / 100).otherwise(-1.0)
    vector = array(cos(angle), sin(angle)).alias("embedding")
    vectors_df = spark.range(200).select(
        col("id").alias("vec_id"), lit(1).alias("label"), vector
    )
    actual = collect_by_id(find_similar_vectors(vectors_df, leaf_size=90).drop("kept"))
    # Vectors with odd ids are 0.02 radians apart, so a cosine threshold of 0.98 matches up to ten neighbors per side.
    expected_odd = {
        vec_id: (min(vec_id // 2, 10) + min(99 - vec_id // 2, 10), 1)
        for vec_id in range(1, 200, 2)
    }
    assert actual == expected_odd | dict.fromkeys(range(0, 200, 2), (99, 0))
