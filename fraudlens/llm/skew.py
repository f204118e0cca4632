"""Salted joins of rows to their group aggregates, for skewed data where one key may have a third of the rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fraudlens.llm.execution import checkpoint_rows
from fraudlens.operators.sequences import get_split_threshold

# A key is hot only if it has more than 1 / _MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 10_000


def join_back(
    rows: DataFrame,
    groups: DataFrame,
    join_keys: list[str],
    how: str = "inner",
    *,
    size: str,
    salt_by: list[str],
) -> DataFrame:
    """Run an inner, left or left semi join on ``join_keys``, salting hot keys to spread their rows across tasks.

    ``groups`` must be materialised, with one row per key and that key's row count in the ``size`` column.
    Each hot group is replicated across a number of salts proportional to its size. Rows get their salt
    from a hash of ``salt_by``, so task retries are deterministic. Only a hash and a salt count per hot
    key must be broadcast; a key whose hash collides with a hot key is also salted, which is harmless.
    """
    total_rows, max_group_size = groups.agg(F.sum(size), F.max(size)).first()
    rows_per_salt = max(
        get_split_threshold(rows.sparkSession),
        math.ceil((total_rows or 1) / _MAX_HOT_KEYS),
    )
    if (max_group_size or 0) <= rows_per_salt:
        return rows.join(groups, join_keys, how)

    key_hash = xxhash64(*join_keys).alias("key_hash")
    num_salts = coalesce("salts", lit(1))
    required_salts = ceil(F.max(size) / rows_per_salt).alias("salts")
    hot_keys = broadcast(
        checkpoint_rows(
            groups.filter(col(size) > rows_per_salt)
            .groupBy(key_hash)
            .agg(required_salts)
        )
    )
    rows, groups = (
        df.select("*", key_hash).join(hot_keys, "key_hash", "left")
        for df in (rows, groups)
    )
    rows = rows.withColumn(
        "salt", pmod(xxhash64("key_hash", *salt_by), num_salts)
    ).drop("key_hash", "salts")
    groups = groups.withColumn("salt", explode(sequence(lit(0), num_salts - 1))).drop(
        "key_hash", "salts"
    )
    # Checkpoint the salted groups so Spark knows their size and can still broadcast them when small.
    return rows.join(checkpoint_rows(groups), [*join_keys, "salt"], how).drop("salt")
