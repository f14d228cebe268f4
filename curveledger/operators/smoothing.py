"""Moving statistics built on cumulative aggregates, so the cost per row does not grow with the lookback."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    unix_date,
    when,
)

from curveledger.operators.timeline import before, cumulative_window

# Cap weights within a block at e**200, well below the largest double.
_MAX_LOG_WEIGHT = 200


def with_exponential_mean(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average, decay * mean + (1 - decay) * value, seeded with each key's first ``value``.

    The recurrence unrolls to a cumulative sum with weights decay**-step. These would overflow on a long series, so
    the step resets in each block and the contribution of earlier blocks is carried forward. No history is truncated.
    """
    if not 0 < decay < 1:
        raise ValueError(f"The decay must lie between 0 and 1, not {decay}.")
    block_size = max(1, int(_MAX_LOG_WEIGHT / -math.log(decay)))
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    index = col("_index")
    decay_factor = col("_fade")

    weighted = when(index == 0, value).otherwise((1 - decay) * value)
    block_sums = collect_list(
        when(index % block_size == block_size - 1, col("_own"))
    ).over(before(key_window))
    prior_mean = aggregate(
        "_earlier", lit(0.0), lambda acc, block_sum: acc * decay**block_size + block_sum
    )
    return (
        df.withColumn("_index", row_number().over(key_window) - 1)
        .withColumns(
            {
                "_block": floor(index / block_size),
                "_fade": F.pow(lit(decay), index % block_size),
            }
        )
        .withColumn(
            "_own",
            decay_factor
            * F.sum(weighted / decay_factor).over(cumulative_window(block_window)),
        )
        .withColumn("_earlier", block_sums)
        .select(
            *df.columns,
            (col("_own") + prior_mean * decay_factor * decay).alias(output_col),
        )
    )


def with_trailing_extremes(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add the rolling ``low`` and ``high`` of ``value_col`` over the ``days`` calendar days ending on ``date_col``.

    Spark rescans a sliding frame for every row. With blocks of ``days`` days, each frame is instead a prefix of one
    block plus a suffix of the previous one (van Herk, 1992). Each row is copied to the last day whose frame includes
    it, so a block holds both parts: its original rows up to a given day, and the copies from that day on.
    """
    is_copy = col("_copy")
    position = col("_position")
    block_window = Window.partitionBy(*keys, "_block")
    original_value = when(~is_copy, col(value_col))
    copied_value = when(is_copy, col(value_col))
    prefix_window = block_window.orderBy(position)
    suffix_window = block_window.orderBy(position.desc())
    low = least(
        F.min(original_value).over(prefix_window),
        F.min(copied_value).over(suffix_window),
    )
    high = greatest(
        F.max(original_value).over(prefix_window),
        F.max(copied_value).over(suffix_window),
    )
    return (
        df.withColumn("_copy", explode(lit([False, True])))
        .withColumn(
            "_position", unix_date(date_col) + when(is_copy, days - 1).otherwise(0)
        )
        .withColumn("_block", floor(position / days))
        .withColumns({"low": low, "high": high})
        .filter(~is_copy)
        .select(*df.columns, "low", "high")
    )
