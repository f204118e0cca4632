"""Test that workers receive texts in size-limited batches and that groups are never split."""

from fraudlens.llm.execution import (
    SLICE_BYTES,
    map_batches,
    map_groups,
    checkpoint_rows,
)


def test_long_texts_use_small_batches_unless_grouped(spark):
    texts_df = spark.range(0, 30, 1, 1).selectExpr(
        "id DIV 30 AS key", f"repeat(string(id % 10), {SLICE_BYTES}) AS text"
    )
    batch_sizes_df = checkpoint_rows(
        map_batches(texts_df, lambda batch: {"texts": [len(batch)]}, "texts long")
    )
    batch_sizes = [row.texts for row in batch_sizes_df.collect()]
    assert sum(batch_sizes) == 30 and max(batch_sizes) <= 5
    group_sizes_df = checkpoint_rows(
        map_groups(
            texts_df, ["key"], lambda group: {"texts": [len(group)]}, "texts long"
        )
    )
    assert group_sizes_df.collect() == [(30,)]
