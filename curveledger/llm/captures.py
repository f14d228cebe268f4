"""Assembling the records of a web archive into one nested row per capture.

Crawlers disagree about which record of a transaction names which in ``WARC-Concurrent-To``, and the records may lie
in different files. So links are followed in both directions, by joins on the identifiers alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    lit,
    struct,
    when,
)

from curveledger.llm.frames import (
    hash_partition_id,
    materialize_with_metrics,
    with_group_total,
)
from curveledger.session import materialize

RESPONSE_TYPES = ("response", "revisit", "resource")

# A capture with more records than this continues in further rows.
RECORDS_PER_ROW = 1024


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """A row per capture: its ``capture_id``, its ``response``, and the lists of its ``requests`` and ``metadata``.

    ``records`` needs ``record_id``, ``record_type`` and ``concurrent_to``; each nested record has all its columns,
    whatever their names. A capture's id is that of its response, revisit or resource record. A request or metadata
    record joins the capture that it names or is named by, directly or through one other such record; of several, the
    one with the smallest id. One that reaches none is a capture of its own, with a null ``response``.

    Lists are in order of record id. Records that share an id count once. Records without an id, and those of other
    types, are left out. ``part`` is 0 unless a capture has over ``records_per_row`` records; its response is always
    in part 0. No records give no rows.
    """
    kind = col("record_type")
    records = records.filter(
        kind.isin(*RESPONSE_TYPES, "request", "metadata") & col("record_id").isNotNull()
    )
    records = records.select(
        "record_id", "record_type", "concurrent_to", struct("*").alias("record")
    )
    records = materialize(records, "records")

    members = with_group_total(
        _assign_capture_ids(records), "capture_id", lit(1), "size", ["record_id"]
    )
    part = hash_partition_id(ceil(col("size") / records_per_row), "record_id")
    members = members.withColumn(
        "part", when(col("record_id") == col("capture_id"), 0).otherwise(part)
    )
    placed = (
        records.drop("concurrent_to")
        .dropDuplicates(["record_id"])
        .join(members, "record_id")
    )
    return placed.groupBy("capture_id", "part").agg(
        get(_collect_records_by_type(*RESPONSE_TYPES), 0).alias("response"),
        _collect_records_by_type("request").alias("requests"),
        _collect_records_by_type("metadata").alias("metadata"),
    )


def _assign_capture_ids(records: DataFrame) -> DataFrame:
    """The ``capture_id`` of each ``record_id``.

    A record's handles are its own id and those that it names. Each round lets the records that have a capture claim
    their handles for it, and gives the others the smallest capture that claims one of theirs.
    """
    handles = array_compact(
        array_append(coalesce("concurrent_to", array()), col("record_id"))
    )
    own = when(col("record_type").isin(*RESPONSE_TYPES), col("record_id")).alias(
        "capture_id"
    )
    state = records.select("record_id", handles.alias("handles"), own)
    for _ in range(2):
        held = state.select(
            "record_id", "capture_id", explode("handles").alias("handle")
        )
        claims = (
            held.filter("capture_id IS NOT NULL")
            .groupBy("handle")
            .agg(F.min("capture_id").alias("claim"))
        )
        # With a shuffle of its own on both sides, the join can be split where very many records name one handle.
        offers = held.join(materialize(claims, "claims"), "handle", "left")
        state = offers.groupBy("record_id").agg(
            collect_set("handle").alias("handles"),
            coalesce(F.min("capture_id"), F.min("claim")).alias("capture_id"),
        )
        state, progress = materialize_with_metrics(
            state, "capture-ids", open=count_if(col("capture_id").isNull())
        )
        if not progress["open"]:
            break
    return state.select(
        "record_id", coalesce("capture_id", "record_id").alias("capture_id")
    )


def _collect_records_by_type(*kinds: str) -> Column:
    def by_id(one: Column, other: Column) -> Column:
        left, right = one["record_id"], other["record_id"]
        return when(left < right, -1).when(left > right, 1).otherwise(0)

    return array_sort(
        collect_list(when(col("record_type").isin(*kinds), col("record"))), by_id
    )
