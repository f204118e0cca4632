"""Join helpers for data with skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    sequence,
    unix_micros,
)

from fraudlens.session import materialize

_MAX_FILTER_KEYS = 500
_MAX_BIN_LEVEL = 62


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str
) -> DataFrame:
    """Run an inner or left equi-join in which adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A ``lookup_df`` just aggregated by the join key
    fails the first condition, and a later aggregate by that key fails the second. The key is
    therefore wrapped before and after the join in no-op expressions opaque to the optimizer.
    Whether ``lookup_df`` is small enough to broadcast is left to Spark's own size check.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    aliases = {name: f"_{name}_found" for name in join_keys}
    value_cols = [name for name in lookup_df.columns if name not in aliases]
    aliased = lookup_df.selectExpr(
        *[f"greatest({key}, {key}) AS {alias}" for key, alias in aliases.items()],
        *value_cols,
    )
    join_condition = expr(
        " AND ".join(f"{key} = {alias}" for key, alias in aliases.items())
    )
    return (
        df.join(aliased, join_condition, how)
        .withColumns({key: coalesce(key, alias) for key, alias in aliases.items()})
        .drop(*aliases.values())
    )


def flag_members(
    df: DataFrame, lookup_df: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column for whether the ``on`` key exists in ``lookup_df``, without duplicating rows."""
    distinct_keys = lookup_df.select(on).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, distinct_keys, on, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


@dataclass(frozen=True)
class Keys:
    """The distinct string keys of one ``column``, used to filter large tables.

    Up to a few hundred keys are collected into an IN predicate, which lets Parquet skip most of a
    table clustered by the column. Larger sets are materialized so that Spark knows their size. If
    they are small enough to broadcast, unmatched rows are dropped in the scan, before any shuffle.
    """

    column: str
    distinct: DataFrame
    few: list[str] | None

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Keys":
        distinct_keys = df.select(column).dropna().distinct()
        collected_keys = [key for (key,) in distinct_keys.head(_MAX_FILTER_KEYS + 1)]
        return cls(
            column,
            distinct_keys,
            collected_keys if len(collected_keys) <= _MAX_FILTER_KEYS else None,
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Cheaply pre-filter ``df`` by these keys before a join. This is a no-op if there are too many keys."""
        if self.few is None:
            return df
        # One SQL string is much faster to build than a Column per key, and hex needs no escaping.
        literals = [f"string(X'{key.encode().hex()}')" for key in self.few]
        return df.filter(f"{self.column} IN ({', '.join(literals) or 'null'})")

    def select(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows that match one of these keys."""
        if self.few is not None:
            return self.narrow(df)
        return df.join(self._written, self.column, "left_semi").select(df.columns)

    @cached_property
    def _written(self) -> DataFrame:
        return materialize(self.distinct)


def range_join(
    df: DataFrame, intervals: DataFrame, on: str, at: Column, start: Column, end: Column
) -> DataFrame:
    """Join each row to the intervals with the same key for which ``start <= at < end``.

    All three are timestamps; a null ``end`` is unbounded. A plain range condition would compare
    every row with every interval of its key. Instead, each interval gets a power-of-two bin size
    that covers its length, so it overlaps at most two bins, and each row probes one bin per bin
    size used by its key. The cost then scales with the number of matches.
    """
    length = col("_end") - col("_start")
    bin_level = coalesce(ceil(log2(length)) + 1, lit(_MAX_BIN_LEVEL)).cast("int")

    def get_bin(micros: Column) -> Column:
        return call_function("shiftright", micros, col("_level"))

    inclusive_end = coalesce(col("_end") - 1, lit(2**_MAX_BIN_LEVEL - 1))
    with_level = (
        intervals.withColumns({"_start": unix_micros(start), "_end": unix_micros(end)})
        .filter(col("_start") <= inclusive_end)
        .withColumn("_level", bin_level)
    )
    binned = with_level.withColumn(
        "_bucket", explode(sequence(get_bin(col("_start")), get_bin(inclusive_end)))
    )
    at_micros = unix_micros(at)
    probes = lookup_join(df, with_level.select(on, "_level").distinct(), on, "inner")
    return (
        lookup_join(
            probes.withColumn("_bucket", get_bin(at_micros)),
            binned,
            [on, "_level", "_bucket"],
            "inner",
        )
        .filter(at_micros.between(col("_start"), inclusive_end))
        .drop("_start", "_end", "_level", "_bucket")
    )
