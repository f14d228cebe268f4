"""Block a curve's loads after a validation failure, and publish them once the source sends a correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit

from curveledger.domain import OBSERVATION_RULES
from curveledger.operators.expectations import summarize_rules
from curveledger.operators.joins import join_salting_hot_keys
from curveledger.plans.blocking import FILE_LOAD, resolve_loads
from curveledger.plans.observations import valid_observations
from curveledger.session import run_concurrently, materialize
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.layouts import CurveBuckets
from curveledger.sources.tables import BatchLog, PartitionedTable
from curveledger.streaming.job import StreamJob

_LOAD_SCHEMA = (
    "curve_id bigint, source_file string, file_modified_at timestamp, ingested_at timestamp, "
    "broken_rules array<string>, arrived_in bigint, "
    "correction struct<ingested_at: timestamp, source_file: string, file_modified_at: timestamp>, "
    "published_at timestamp, state string"
)


class LoadGate(StreamJob):
    """Appends the valid rows of each passing load to ``published`` exactly once, as soon as its curve is unblocked.

    Input must be ordered by ``ingested_at``, with equal timestamps in the same batch. ``loads`` tracks each load's
    state, plus ``broken_rules`` and ``correction`` for failed loads. Blocked rows are buffered in ``held``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.loads = PartitionedTable(
            spark,
            f"{folder}/loads",
            _LOAD_SCHEMA,
            CurveBuckets.of(spark, folder).by_curve,
        )
        self.held = BatchLog(spark, f"{folder}/held", SCHEMAS["yield_observations"])
        self.published = BatchLog(
            spark, f"{folder}/published", SCHEMAS["yield_observations"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_loads = summarize_rules(batch, OBSERVATION_RULES, FILE_LOAD).withColumn(
            "arrived_in", lit(batch_id).cast("bigint")
        )
        new_loads = new_loads.select(*FILE_LOAD, "broken_rules", "arrived_in")
        valid_df = valid_observations(batch)

        def resolve_and_route(stored_df: DataFrame, _: DataFrame) -> DataFrame:
            existing_loads = stored_df.select(
                *new_loads.columns,
                col("published_at").isNotNull().alias("was_published"),
            )
            loads = materialize(
                existing_loads.union(new_loads.withColumn("was_published", lit(False))),
                "loads",
            )
            loads = materialize(resolve_loads(loads), "resolved-loads")
            # Write the rows first: once loads are marked as published, a retry cannot tell which are still pending.
            self._route(batch_id, valid_df, loads.filter("NOT was_published"))
            return loads.drop("was_published")

        self.loads.merge(batch_id, batch, resolve_and_route)

    def outcomes(self) -> DataFrame:
        """Return every load with its row count in ``published``."""
        counts = (
            self.published.read()
            .groupBy(*FILE_LOAD)
            .agg(count("*").alias("published_rows"))
        )
        return (
            self.loads.read()
            .join(counts, FILE_LOAD, "left")
            .fillna(0, ["published_rows"])
        )

    def _route(
        self, batch_id: int, valid_df: DataFrame, pending_loads: DataFrame
    ) -> None:
        ready_loads = pending_loads.filter("published_at IS NOT NULL")
        held_batch_ids = set(ready_loads.agg(collect_set("arrived_in")).first()[0]) - {
            batch_id
        }
        run_concurrently(
            self.spark,
            lambda: self.published.append(
                batch_id,
                _filter_by_loads(
                    valid_df.unionByName(self.held.read(held_batch_ids)), ready_loads
                ),
            ),
            lambda: self.held.append(
                batch_id,
                _filter_by_loads(valid_df, pending_loads.filter("state = 'BLOCKED'")),
            ),
        )


def _filter_by_loads(observations: DataFrame, loads: DataFrame) -> DataFrame:
    # Materialize the keys so Spark knows their size and can broadcast a small set instead of shuffling observations.
    load_keys = materialize(loads.select(*FILE_LOAD), "listed-loads")
    return join_salting_hot_keys(
        observations, load_keys, FILE_LOAD, ["curve_date", "yield_pct"], "left_semi"
    )
