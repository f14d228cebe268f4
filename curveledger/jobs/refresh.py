"""Refresh task: process new landing files through every layer, applying data quality rules and logging events.

landing -> raw -> observations -> history -> current
                                          -> curve days -> metrics
                                                        -> curve totals -> health
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, concat, lit, struct

from curveledger.domain import (
    CURVE_DATE_KEY,
    FILE_KEY,
    KEY_YIELDS,
    MAX_AGE_DAYS,
    METRIC_RULES,
    OBSERVATION_RULES,
    health_rules,
)
from curveledger.functions.events import (
    TOTALS_FIELD_TYPES,
    sum_failed_records,
    build_final_event,
    build_flow_event,
)
from curveledger.jobs.ingest import IngestResult, ingest
from curveledger.jobs.updates import UpdateLog
from curveledger.operators.expectations import (
    RULE_COUNTS_TYPE,
    Rule,
    merge_rule_summaries,
    summarize_rules,
)
from curveledger.operators.joins import full_outer_join_all, sum_tables_by_key
from curveledger.plans import observations as typed
from curveledger.plans.current import CURRENT_SCHEMA, current_rows
from curveledger.plans.health import (
    CURVE_DAYS_SCHEMA,
    HEALTH_SCHEMA,
    curve_days,
    table_health,
    with_health_checks,
)
from curveledger.plans.metrics import METRICS_SCHEMA, with_curve_metrics
from curveledger.session import run_concurrently, use_small_tasks
from curveledger.sources.event_log import event_log
from curveledger.sources.inputs import SCHEMAS
from curveledger.sources.layouts import (
    CurveBuckets,
    get_buckets,
    filter_partitions_by_bucket,
    get_partitions_from_year,
)
from curveledger.sources.tables import BatchLog, PartitionedTable, empty
from curveledger.streaming.history import HistoryStore
from curveledger.streaming.raw_ingest import RawIngest
from curveledger.views import register_tables

_CURVE_TOTALS_SCHEMA = f"curve_id bigint, row_count bigint, curve_date date, duplicate_keys bigint, metric_rules {RULE_COUNTS_TYPE}"


class ChangeSet(NamedTuple):
    """The raw ``batches`` processed by an update and the year/bucket partitions (``folders``) they affected."""

    batches: list[int]
    folders: set[int]


class Ledger(RawIngest):
    """Manage all tables of a deployment under one folder.

    Files are loaded into the raw table in batches. The history and its derived tables are refreshed once per update,
    and only in the buckets that changed. Health checks use ``curve_totals``, which has one row per curve, so an update
    without new files scans no table at daily grain. If ``namespace`` is set, every update also re-registers the
    layers there for SQL access.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing_folder: str,
        rules: Sequence[Rule] = OBSERVATION_RULES,
        namespace: str | None = None,
    ):
        super().__init__(spark, folder, landing_folder)
        self.rules = rules
        self.namespace = namespace
        self.buckets = CurveBuckets.of(spark, folder)
        self.file_verdicts = BatchLog(
            spark, f"{folder}/file_verdicts", typed.FILE_VALIDATION_SCHEMA
        )
        self.history = HistoryStore(spark, folder)
        self.current = PartitionedTable(
            spark, f"{folder}/current", CURRENT_SCHEMA, self.buckets.as_read
        )
        self.curve_days = PartitionedTable(
            spark, f"{folder}/curve_days", CURVE_DAYS_SCHEMA, self.buckets.by_date
        )
        self.metrics = PartitionedTable(
            spark, f"{folder}/metrics", METRICS_SCHEMA, self.buckets.by_date
        )
        self.curve_totals = PartitionedTable(
            spark, f"{folder}/curve_totals", _CURVE_TOTALS_SCHEMA, self.buckets.by_curve
        )
        self.health = PartitionedTable(
            spark, f"{folder}/health", HEALTH_SCHEMA, self.buckets.by_curve
        )
        self.events = event_log(spark, f"{folder}/events")
        self.updates = UpdateLog(self.events, self._renew_names)
        self._absorbed = set()

    def ingest(self, job_runs: DataFrame, feed_files: DataFrame) -> IngestResult:
        """Start an update and land the runs' files. The next ``refresh`` completes it; an error marks it as failed."""
        self.updates.begin(self.known_curves(job_runs), awaits_refresh=True)
        with self.updates.failing(self.updates.current(), "ingest"):
            return ingest(job_runs, feed_files, self.landing.folder)

    def refresh(
        self,
        today: date,
        max_age_days: int = MAX_AGE_DAYS,
        expected_curves: DataFrame | None = None,
        own_files: DataFrame | None = None,
    ) -> None:
        """Run an incremental update of every curve: load new files, check health and log the results.

        A curve's update fails if the curve is unhealthy or one of its files violates a fail rule; other curves are
        unaffected. Validation covers new files and any previously loaded ``own_files``, so rerunning a job gives the
        same result. An error that aborts the whole refresh is logged for every known curve and re-raised.
        """
        if self.updates.progress("rebuilding"):
            self.rebuild(today, max_age_days, expected_curves)
        if not self.updates.progress("awaits_refresh"):
            self.updates.begin(self.known_curves(expected_curves))
        with self.updates.failing(
            curves := self.updates.current(), "refresh"
        ), use_small_tasks(self.spark):
            changes = self.advance(
                self.new_files(),
                self.known_curves(expected_curves, curves),
                today,
                max_age_days,
            )
            validations = self.file_verdicts.read(
                set(changes.batches).intersection(self.file_verdicts.batches())
            )
            if (
                own_files is not None
                and self.updates.progress("reported_batch", -1) >= 0
            ):
                file_keys = own_files.select(*FILE_KEY).union(
                    validations.select(*FILE_KEY)
                )
                validations = self.file_verdicts.read().join(
                    file_keys, FILE_KEY, "left_semi"
                )
            self._finish(changes, validations, max_age_days)

    def rebuild(
        self,
        today: date,
        max_age_days: int = MAX_AGE_DAYS,
        expected_curves: DataFrame | None = None,
    ) -> None:
        """Rebuild all tables downstream of the raw table in one logged update, e.g. after ``rules`` change.

        The raw table is not modified. An interrupted rebuild is retried by the next rebuild or refresh.
        """
        self.updates.begin(self.known_curves(expected_curves), rebuilding=True)
        with self.updates.failing(
            curves := self.updates.current(), "rebuild"
        ), use_small_tasks(self.spark):
            batches, raw = self.raw.batches(), self.raw.read()
            observations = self._observations(raw)
            last_batch = max(batches, default=-1)
            self.file_verdicts.supersede(
                last_batch, typed.file_verdicts(observations, self.rules)
            )
            validations = self.file_verdicts.read()
            self.history.replace(
                last_batch,
                typed.filter_publishable(observations, validations, self.rules),
            )
            self.derive(None, self.known_curves(raw, curves), today, max_age_days)
            self._finish(
                ChangeSet(batches, set(self.history.versions.partitions())),
                validations,
                max_age_days,
            )

    def advance(
        self, files: DataFrame, curves: DataFrame, today: date, max_age_days: int
    ) -> ChangeSet:
        """Process the given new files through every layer, plus any unreported batches from an interrupted update."""
        self.load_new_files(files=files)
        batches = self._unreported_batches()
        self.absorb(max(batches, default=-1))
        changed_partitions = {
            partition
            for batch in batches
            for partition in self.history.log.partitions(batch)
        }
        self.derive(
            changed_partitions,
            self.known_curves(self.raw.read(batches), curves),
            today,
            max_age_days,
        )
        return ChangeSet(batches, changed_partitions)

    def absorb(self, raw_batch: int) -> None:
        """Validate the files in unreported batches up to ``raw_batch`` and merge them into the history together.

        Validation results and observations are logged under the last batch ID. The most recently validated batches
        may not have been merged, so they are replayed with the same batch range before any newer ones.
        """
        last_merged, last_validated = [-1, -1, *self.file_verdicts.batches()][-2:]
        for start, end in ((last_merged, last_validated), (last_validated, raw_batch)):
            batches = [
                batch for batch in self._unreported_batches() if start < batch <= end
            ]
            if batches and end not in self._absorbed:
                observations = self._observations(self.raw.read(batches))
                self.file_verdicts.append(
                    end, typed.file_verdicts(observations, self.rules)
                )
                self.history.apply(
                    end,
                    typed.filter_publishable(
                        observations, self.file_verdicts.read([end]), self.rules
                    ),
                )
                self._absorbed.add(end)

    def derive(
        self,
        partitions: Iterable[int] | None,
        curves: DataFrame,
        today: date,
        max_age_days: int = MAX_AGE_DAYS,
    ) -> None:
        """Refresh derived tables from the history ``partitions`` (all if None) and run health checks on ``curves``."""
        if partitions is None or partitions:
            self._derive_dates(partitions)
        self.health.overwrite(
            with_health_checks(
                table_health(self.curve_totals.read(), today, curves), max_age_days
            )
        )

    def name_layers(self, namespace: str) -> None:
        """Register the stored layers in ``namespace`` for SQL access, without rewriting or computing any data."""
        layers = {
            "raw_rows": self.raw,
            "history": self.history.versions,
            "current_values": self.current,
            "daily_metrics": self.metrics,
            "health": self.health,
            "events": self.events,
        }
        register_tables(self.spark, namespace, f"{self.folder}/_namespace", layers)

    def known_curves(
        self, extra: DataFrame | None, base: DataFrame | None = None
    ) -> DataFrame:
        """Union the curve IDs in ``extra`` and ``base``, which defaults to the health table and latest event batch."""
        if base is None:
            base = (
                self.health.read()
                .select("curve_id")
                .union(self.events.read_latest().select("curve_id"))
            )
        return (
            base.select("curve_id")
            if extra is None
            else base.select("curve_id").union(extra.select("curve_id"))
        )

    def _renew_names(self) -> None:
        if self.namespace:
            self.name_layers(self.namespace)

    def _unreported_batches(self) -> list[int]:
        last_reported = self.updates.progress("reported_batch", -1)
        return [batch for batch in self.raw.batches() if batch > last_reported]

    def _observations(self, raw: DataFrame) -> DataFrame:
        if typed.has_maturities(raw):
            return typed.to_observations(raw)
        return empty(self.spark, SCHEMAS["yield_observations"])

    def _derive_dates(self, partitions: Iterable[int] | None) -> None:
        write = (
            PartitionedTable.overwrite
            if partitions is None
            else PartitionedTable.replace_partitions
        )
        current = current_rows(self.history.versions.read(partitions))
        summary = curve_days(current)
        run_concurrently(
            self.spark,
            lambda: write(self.current, current),
            lambda: write(self.curve_days, summary),
        )

        all_partitions = self.curve_days.partitions()
        partitions = all_partitions if partitions is None else partitions
        days = self.curve_days.read(
            filter_partitions_by_bucket(all_partitions, get_buckets(partitions))
        )
        metrics = with_curve_metrics(
            days.select(*CURVE_DATE_KEY, *KEY_YIELDS).dropna(
                how="all", subset=KEY_YIELDS
            )
        )
        # Updating one date also affects the daily change of the next date, which may be in any later year.
        changed = metrics.filter(
            self.metrics.layout.holds(
                get_partitions_from_year(all_partitions, partitions)
            )
        )
        totals = full_outer_join_all(
            ["curve_id"],
            days.groupBy("curve_id").agg(
                F.sum("row_count").alias("row_count"),
                F.max("curve_date").alias("curve_date"),
                F.sum("duplicate_keys").alias("duplicate_keys"),
            ),
            summarize_rules(metrics, METRIC_RULES, ["curve_id"]).select(
                "curve_id", col("rule_counts").alias("metric_rules")
            ),
        )
        run_concurrently(
            self.spark,
            lambda: write(self.metrics, changed),
            lambda: write(self.curve_totals, totals),
        )

    def _finish(
        self, changes: ChangeSet, validations: DataFrame, max_age_days: int
    ) -> None:
        update_id = lit(self.updates.current_id())
        last_batch = max(self.raw.batches(), default=-1)
        stats = self._figures(changes, validations, max_age_days).withColumn(
            "update_id", update_id
        )
        self.updates.log(
            stats, _build_update_events(), reported_batch=last_batch, rebuilding=False
        )

    def _figures(
        self, changes: ChangeSet, validations: DataFrame, max_age_days: int
    ) -> DataFrame:
        """Compute per-curve statistics: rows written by each flow, results for each rule set and update totals."""
        rule_summaries = {
            "observation_rules": merge_rule_summaries(
                validations, self.rules, ["curve_id"]
            ),
            "health_rules": summarize_rules(
                self.health.read(), health_rules(max_age_days), ["curve_id"]
            ),
        }
        result_struct = struct("rule_counts", "broken_rules")
        rule_results = [
            df.select("curve_id", result_struct.alias(name))
            for name, df in rule_summaries.items()
        ]
        metrics = self.metrics.read(
            get_partitions_from_year(self.metrics.partitions(), changes.folders)
        )
        row_counts = sum_tables_by_key(
            ["curve_id"],
            self.raw.read(changes.batches).selectExpr("curve_id", "1 AS raw_rows"),
            validations.select("curve_id", *typed.file_count_columns()),
            self.history.versions.read(changes.folders).selectExpr(
                "curve_id", "1 AS history"
            ),
            self.curve_days.read(changes.folders).selectExpr(
                "curve_id", "row_count AS current_values"
            ),
            metrics.selectExpr("curve_id", "1 AS daily_metrics"),
        )
        totals = self.curve_totals.read().selectExpr(
            "curve_id",
            "row_count AS current_rows",
            "curve_date AS latest_curve_date",
            "metric_rules",
        )
        stats = full_outer_join_all(
            ["curve_id"], row_counts, totals, *rule_results
        ).fillna(0)
        return stats.withColumn("warned_dates", sum_failed_records(col("metric_rules")))


def _build_update_events() -> list[Column]:
    """Build the event expressions for a curve's update from its row in ``Ledger._figures``."""
    violated_rules = concat(
        coalesce("observation_rules.broken_rules", array()), "health_rules.broken_rules"
    )
    return [
        build_flow_event("raw_rows", col("raw_rows")),
        build_flow_event(
            "long_rows", col("long_rows"), col("observation_rules.rule_counts")
        ),
        build_flow_event("history", col("history")),
        build_flow_event("current_values", col("current_values")),
        build_flow_event("daily_metrics", col("daily_metrics"), col("metric_rules")),
        build_flow_event("health", lit(1), col("health_rules.rule_counts")),
        build_final_event(
            violated_rules,
            struct(*[name for name in TOTALS_FIELD_TYPES if name != "files_loaded"]),
        ),
    ]
