"""Shared join helpers: salted joins for skewed keys, and multi-way joins of summaries with the same keys."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, pmod

from curveledger.operators.skew import HotKeys

SALT_BUCKETS = 16


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a much smaller ``lookup_df`` without sending all rows of a key to one task.

    Each key is split into ``SALT_BUCKETS`` buckets by a hash of ``salt_cols``, which is deterministic across task
    retries. Both sides then have their own shuffle, so adaptive query execution can split partitions that are still
    skewed, or broadcast the lookup if it is small at runtime. ``how`` is inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted {how} join would repeat unmatched lookup rows.")
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), lit(SALT_BUCKETS)))
    # Spark's size estimate includes rows replicated by unpivot. With explode, it could underestimate and broadcast them.
    wide_df = lookup_df.selectExpr(
        "*", *[f"{salt} AS _salt_{salt}" for salt in range(SALT_BUCKETS)]
    )
    replicated_df = wide_df.unpivot(
        lookup_df.columns, None, "_salt_name", "_salt"
    ).drop("_salt_name")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_salting_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Detect hot keys in ``df`` and use ``salted_join`` only for those. For lookups too large to replicate in full."""
    return HotKeys.find(keys, df).apart(
        lambda regular_df, regular_lookup_df: regular_df.join(
            regular_lookup_df, list(keys), how
        ),
        lambda hot_df, hot_lookup_df: salted_join(
            hot_df, hot_lookup_df, keys, salt_cols, how
        ),
        df,
        lookup_df,
    )


def full_outer_join_all(keys: Sequence[str], *summaries: DataFrame) -> DataFrame:
    """Full outer join any number of tables in a single shuffle. Each must have at most one row per key."""
    return _union_and_aggregate(keys, summaries, partial(first, ignorenulls=True))


def sum_tables_by_key(keys: Sequence[str], *tables: DataFrame) -> DataFrame:
    """Sum every non-key column across the tables by key. A sum is null if no table with that column has the key."""
    return _union_and_aggregate(keys, tables, F.sum)


def _union_and_aggregate(
    keys: Sequence[str], tables: Sequence[DataFrame], agg_func: Callable[[str], Column]
) -> DataFrame:
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    return union_df.groupBy(*keys).agg(
        *[agg_func(name).alias(name) for name in union_df.columns if name not in keys]
    )
