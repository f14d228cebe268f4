"""Find the latest day known as of a timestamp, with unbounded lookback.

A day is known during its validity intervals, [``start_at``, ``end_at``). The calendar is bucketed into blocks, and each
block's known days are tracked as a bitmask over time: a day's bit is toggled at each start and end. A probe then reads
one or two masks with an as-of join, instead of being joined to every day of its key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bit_xor,
    call_function,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    pmod,
    struct,
    transform,
    unix_date,
    when,
)

from curveledger.operators.joins import salted_join
from curveledger.operators.timeline import Running, Timeline

# Sized so that a block's bitmask fits in a positive bigint.
_BLOCK_DAYS = 62


def latest_known_day(
    probes: DataFrame,
    intervals: DataFrame,
    timeline: Timeline,
    day_col: str,
    cutoff_col: str,
) -> DataFrame:
    """Return each distinct probe with the latest ``day_col``, on or before ``cutoff_col``, known as of its timestamp.

    The intervals of a day must not overlap. Probes with no matching day are dropped.
    """
    keys, time_col = list(timeline.keys), timeline.at
    block_timeline = Timeline([*keys, "_block"], time_col, split=timeline.split)
    epoch_day = unix_date(day_col)
    bucketed_df = intervals.withColumns(
        {
            "_block": floor(epoch_day / _BLOCK_DAYS),
            "_bit": _bit(pmod(epoch_day, lit(_BLOCK_DAYS))),
        }
    )
    toggles_df = (
        bucketed_df.select(
            *block_timeline.keys,
            "_bit",
            explode(array("start_at", "end_at")).alias(time_col)
        )
        .dropna(subset=[time_col])
        .groupBy(*block_timeline.keys, time_col)
        .agg(bit_xor("_bit").alias("_known"))
        .filter("_known != 0")
    )
    masks_df = block_timeline.running(toggles_df, _known=Running.xor(col("_known")))

    block_start = col("_block") * _BLOCK_DAYS
    days_through_cutoff = least(
        unix_date(cutoff_col) - block_start + 1, lit(_BLOCK_DAYS)
    )
    known_mask = col("_known").bitwiseAND(_bit(days_through_cutoff) - 1)
    return (
        block_timeline.look_up(
            _find_candidate_blocks(probes, bucketed_df, keys, time_col, cutoff_col),
            masks_df,
        )
        .filter(known_mask > 0)
        .groupBy(*probes.columns)
        .agg(
            date_from_unix_date(
                F.max(block_start + length(F.bin(known_mask)) - 1).cast("int")
            ).alias(day_col)
        )
    )


def _bit(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))


def _find_candidate_blocks(
    probes: DataFrame,
    bucketed_df: DataFrame,
    keys: list[str],
    time_col: str,
    cutoff_col: str,
) -> DataFrame:
    """Pair each probe with every candidate ``_block``, from its cutoff back to a block guaranteed to be non-empty."""
    blocks_df = (
        bucketed_df.groupBy(*keys, "_block")
        .agg(
            F.min("start_at").alias("begun"),
            F.min(when(isnull("end_at"), col("start_at"))).alias("for_good"),
        )
        .groupBy(*keys)
        .agg(
            collect_list(
                struct(col("_block").alias("number"), "begun", "for_good")
            ).alias("_blocks")
        )
    )
    probe_time = col(time_col)
    cutoff_block = col("_last")

    def get_lower_bound(block: Column) -> Column:
        return when(
            (block.number < cutoff_block) & (block.for_good <= probe_time), block.number
        )

    def is_candidate(block: Column) -> Column:
        return (block.begun <= probe_time) & block.number.between(
            coalesce("_first", block.number), cutoff_block
        )

    # Wrap ``_first`` in explode so it is computed once per probe. Otherwise Catalyst would inline it into the filter.
    return (
        salted_join(probes, blocks_df, keys, [time_col, cutoff_col])
        .withColumn("_last", floor(unix_date(cutoff_col) / _BLOCK_DAYS))
        .withColumn(
            "_first", explode(array(array_max(transform("_blocks", get_lower_bound))))
        )
        .select(
            *probes.columns,
            explode(F.filter("_blocks", is_candidate).number).alias("_block")
        )
    )
