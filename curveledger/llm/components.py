"""Compute the connected components of a graph of document ids using iterative joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from curveledger.llm.frames import broadcast_if_small, materialize_with_metrics

# Parent pointers followed per iteration. An extra join is much cheaper than an extra iteration.
_POINTER_JUMPS = 3


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (``doc_id``, ``other_id``) edges, label each id with the smallest id in its component as ``component_id``.

    The smallest id itself gets no row. Each iteration points every id and its smaller neighbours at the smallest of
    them, then applies pointer jumping. This shortens paths by a constant factor until every component is a star.
    Iterations are materialized to scratch tables to truncate lineage, so losing an executor only reruns its tasks.
    """
    edges = pairs.select(
        greatest("doc_id", "other_id").alias("high"),
        least("doc_id", "other_id").alias("low"),
    )
    while True:
        edges_with_parent = (
            edges.filter("high > low")
            .distinct()
            .withColumn("top", F.min("low").over(Window.partitionBy("high")))
        )
        is_parent_edge = col("low") == col("top")
        edges_with_parent, metrics = materialize_with_metrics(
            edges_with_parent,
            "components",
            hooks=count_if(is_parent_edge),
            others=count_if(~is_parent_edge),
        )
        parents = broadcast_if_small(
            edges_with_parent.filter(is_parent_edge).selectExpr(
                "high AS top", "low AS above"
            ),
            metrics["hooks"],
        )

        compressed_edges = edges_with_parent.select(
            when(is_parent_edge, col("high")).otherwise(col("low")).alias("high"), "top"
        )
        for _ in range(_POINTER_JUMPS):
            compressed_edges = compressed_edges.join(parents, "top", "left").select(
                "high", coalesce("above", "top").alias("top")
            )
        if (
            not metrics["others"]
            and compressed_edges.join(parents, "top", "left_semi").isEmpty()
        ):
            return compressed_edges.toDF("doc_id", "component_id")
        edges = compressed_edges.toDF("high", "low")
