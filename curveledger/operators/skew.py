"""Data skew handling: hot key detection, separate query plans for hot keys, and skew-safe aggregation."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, xxhash64

from curveledger.session import materialize

# Approximate row count at which a key is considered hot. The session config overrides the default.
HOT_KEY_SETTING = "spark.curveledger.hotKeyRows"
HOT_KEY_ROWS = 20_000

# Expected number of sampled rows for a key at the threshold.
_EXPECTED_HITS = 25

# Target row count per sort or aggregation task. The session config overrides the default.
TASK_ROWS_SETTING = "spark.curveledger.taskRows"
TASK_ROWS = 250_000

# Spark streams shuffle writes up to this partition count and buffers above it, so grow tasks severalfold first.
_STREAMED_PARTITIONS = 200
_TASK_GROWTH = 6

Plan = Callable[..., DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot in this session."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``keys`` columns, stored as a DataFrame of ``hashes`` (None if no key is hot).

    The hashes only route rows between two equivalent plans, so an estimate is sufficient and no rows are dropped.
    ``total_rows`` is the estimated row count across all keys and only affects the number of partitions.
    """

    keys: Sequence[str]
    hashes: DataFrame | None
    total_rows: int = 0

    @classmethod
    def find(
        cls, keys: Sequence[str], *dfs: DataFrame, at_most_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling the union of the DataFrames' key columns.

        ``at_most_rows`` caps the threshold, for plans whose cost is superlinear in the rows per key.
        """
        threshold = get_hot_key_threshold(dfs[0].sparkSession)
        threshold = min(threshold, at_most_rows or threshold)
        fraction = _EXPECTED_HITS / max(threshold, _EXPECTED_HITS)
        keys_df = reduce(DataFrame.union, [df.select(*keys) for df in dfs])
        key_counts = (
            keys_df.sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("_hot_hash"))
            .count()
        )
        is_hot = col("count") >= min(threshold, _EXPECTED_HITS)
        sample_size, hot_key_count = key_counts.agg(
            F.sum("count"), count_if(is_hot)
        ).first()
        # Materialize so both plans see the same hot keys. The materialized size then determines the join strategy.
        hashes = (
            materialize(key_counts.filter(is_hot).select("_hot_hash"), "hot-keys")
            if hot_key_count
            else None
        )
        return cls(keys, hashes, round((sample_size or 0) / fraction))

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys`` (default: ``self.keys``), keeping rows per task bounded as the input grows.

        Adaptive query execution sizes partitions by compressed bytes and would give a task millions of narrow rows.
        It only chooses the partition count when the number of rows per core is small.
        """
        spark, keys = df.sparkSession, keys or self.keys
        tasks = math.ceil(
            self.total_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
        )
        configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if tasks <= min(configured, spark.sparkContext.defaultParallelism):
            return df.repartition(*keys)
        return df.repartition(
            min(
                tasks,
                max(configured, _STREAMED_PARTITIONS, math.ceil(tasks / _TASK_GROWTH)),
            ),
            *keys,
        )

    def grouped(self, aggregate: Plan, df: DataFrame) -> DataFrame:
        """Run ``aggregate`` with map-side aggregation for hot keys only. Each group must lie within one key.

        Other groups barely shrink before the shuffle, and the map task would hold them all in its hash table.
        """
        return self.apart(
            lambda regular_df: aggregate(self.deal(regular_df)), aggregate, df
        )

    def apart(self, regular_plan: Plan, skew_plan: Plan, *dfs: DataFrame) -> DataFrame:
        """Apply ``skew_plan`` to rows with a hot key and ``regular_plan`` to the rest, then union the results."""
        if self.hashes is None:
            return regular_plan(*dfs)
        join_condition = xxhash64(*self.keys) == col("_hot_hash")
        regular_df = regular_plan(
            *[df.join(self.hashes, join_condition, "left_anti") for df in dfs]
        )
        return regular_df.unionByName(
            skew_plan(
                *[df.join(self.hashes, join_condition, "left_semi") for df in dfs]
            )
        )


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of ``order_cols`` per key. Map-side aggregation reduces hot keys."""
    if len(order_cols) == 1:
        return df.groupBy(*keys).agg(F.max(order_cols[0]).alias(order_cols[0]))
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_cols)).alias("_best"))
        .select(*keys, "_best.*")
    )
