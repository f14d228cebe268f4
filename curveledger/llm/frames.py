"""DataFrame utilities shared by the corpus operators. All of them avoid sending a hot key to a single task."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from curveledger.session import materialize, get_unset_settings

# Broadcast row limit: about 130 MB for rows with a few numeric columns. The config key overrides the default.
BROADCAST_ROWS_CONF_KEY = "spark.curveledger.broadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000

# Maximum number of bits set per id, all within one block (row) of the Bloom filter.
_BLOOM_MAX_PROBES = 4
_BLOOM_BITS_PER_ROW = 64

# By default Spark sends Python 10,000 texts per batch, and both the JVM and Python hold several copies of each batch.
_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def configure_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Set a session Arrow batch size suited to full document texts, unless already configured, and return ``df``."""
    for name, value in get_unset_settings(df.sparkSession, _ARROW_SETTINGS).items():
        df.sparkSession.conf.set(name, value)
    return df


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and configure Arrow batching for processing in Python."""
    return configure_arrow_batch_size(documents).select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    )


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` to a scratch table and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *[expr.alias(name) for name, expr in metrics.items()]),
        label,
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` to a scratch table and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(
        df, label, rows_written=count(lit(1))
    )
    return materialized_df, metrics["rows_written"]


def broadcast_if_small(lookup_df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table within the row limit. Larger tables shuffle, with the same join result."""
    return (
        broadcast(lookup_df)
        if row_count <= _get_broadcast_limit(lookup_df)
        else lookup_df
    )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_ROWS_CONF_KEY, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )


def join_on_id(
    documents: DataFrame, lookup_df: DataFrame, row_count: int, how: str = "inner"
) -> DataFrame:
    """Join documents on ``doc_id`` to a narrow table of ``row_count`` rows (inner, ``left_semi`` or ``left_anti``).

    If the table is too large to broadcast, a Bloom filter of its ids is broadcast instead, and only documents that
    pass it are shuffled for the exact join. If there are more ids than bits in the filter, all documents are shuffled.
    """

    def join_lookup(df: DataFrame) -> DataFrame:
        lookup_id_col = make_unique_column_name(documents, "listed_id")
        renamed_lookup_df = broadcast_if_small(
            lookup_df.withColumnRenamed("doc_id", lookup_id_col), row_count
        )
        return df.join(
            renamed_lookup_df, col("doc_id") == col(lookup_id_col), how
        ).drop(lookup_id_col)

    broadcast_limit = _get_broadcast_limit(lookup_df)
    if not broadcast_limit < row_count <= broadcast_limit * _BLOOM_BITS_PER_ROW:
        return join_lookup(documents)
    candidate_df, unmatched_df = _split_by_bloom_filter(
        documents, lookup_df, row_count, broadcast_limit
    )
    return (
        join_lookup(candidate_df).union(unmatched_df)
        if how == "left_anti"
        else join_lookup(candidate_df)
    )


def _split_by_bloom_filter(
    documents: DataFrame, lookup_df: DataFrame, row_count: int, num_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible matches and definite non-matches using a blocked Bloom filter of the lookup ids."""
    doc_id = col("doc_id").cast("bigint")
    one = lit(1).cast("bigint")
    num_probes = min(
        math.ceil(math.log(2) * _BLOOM_BITS_PER_ROW * num_blocks / row_count),
        _BLOOM_MAX_PROBES,
    )
    bit_positions = [
        hash_partition_id(_BLOOM_BITS_PER_ROW, doc_id, lit(probe)).cast("int")
        for probe in range(num_probes)
    ]
    bitmask = reduce(
        lambda acc, position: acc.bitwiseOR(call_function("shiftleft", one, position)),
        bit_positions,
        lit(0),
    )
    block_id = hash_partition_id(num_blocks, doc_id)
    block_col = make_unique_column_name(documents, "row")
    bits_col = make_unique_column_name(documents, "bits")

    bloom_filter = lookup_df.groupBy(block_id.alias(block_col)).agg(
        bit_or(bitmask).alias(bits_col)
    )
    probed_df = documents.join(
        broadcast(bloom_filter), block_id == col(block_col), "left"
    )
    might_match = col(bits_col).bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.filter(might_match).drop(block_col, bits_col), probed_df.filter(
        ~might_match
    ).drop(block_col, bits_col)


def filter_by_ids(
    documents: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or exclude them if ``how`` is ``left_anti``."""
    return join_on_id(
        documents, *materialize_with_count(ids.select("doc_id"), "ids"), how
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping a row with the greatest ``text``. Rows with unique ids are not shuffled."""
    duplicate_ids = (
        documents.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return documents
    selected_row = max_by(
        struct("*"), struct("text", xxhash64(to_json(struct("*"))))
    ).alias("row")
    deduplicated_df = (
        filter_by_ids(documents, duplicate_ids)
        .groupBy("doc_id")
        .agg(selected_row)
        .select("row.*")
    )
    return filter_by_ids(documents, duplicate_ids, "left_anti").union(deduplicated_df)


def compute_num_partitions(df: DataFrame, total_size: int, target_size: int) -> int:
    """Return a partition count for ``total_size`` with at most about ``target_size`` each, and at least one per core."""
    return max(
        -(-total_size // target_size), df.sparkSession.sparkContext.defaultParallelism
    )


def hash_partition_id(num_partitions: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to an id in ``[0, num_partitions)``. The result is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(num_partitions))


def _salt(df: DataFrame, hash_cols: Sequence[str]) -> Column:
    return hash_partition_id(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *hash_cols
    )


def with_group_total(
    df: DataFrame, key: str, value: Column, output_col: str, hash_cols: Sequence[str]
) -> DataFrame:
    """Add the sum of ``value`` per non-null ``key``. Keys are salted, so only their subtotals go to a single task."""
    salt_col = make_unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_col, _salt(df, hash_cols))
    subtotals = salted_df.groupBy(key, salt_col).agg(F.sum(value).alias(output_col))
    totals = subtotals.withColumn(
        output_col, F.sum(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(totals, [key, salt_col]).drop(salt_col)


def with_group_rank(
    df: DataFrame, key: str, output_col: str, hash_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number within each non-null ``key``, ordered by a hash of ``hash_cols``.

    Each task numbers one hash range, so the result does not depend on the number of tasks.
    """
    bucket_col = make_unique_column_name(df, "part")
    offset_col = make_unique_column_name(df, "before")
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed_df = df.withColumn(
        bucket_col, shiftright(xxhash64(*hash_cols), 64 - bucket_bits)
    )
    bucket_sizes = bucketed_df.groupBy(key, bucket_col).agg(
        count(lit(1)).alias(offset_col)
    )
    offsets = bucket_sizes.withColumn(
        offset_col,
        F.sum(offset_col).over(Window.partitionBy(key).orderBy(bucket_col))
        - col(offset_col),
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(key, bucket_col).orderBy(xxhash64(*hash_cols), *hash_cols)
    )
    return (
        bucketed_df.join(offsets, [key, bucket_col])
        .withColumn(output_col, col(offset_col) + rank_in_bucket - 1)
        .drop(bucket_col, offset_col)
    )
