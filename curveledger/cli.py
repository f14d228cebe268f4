"""Command-line interface: one subcommand per daily job task, for use by a scheduler, and one for named queries."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from curveledger.domain import MAX_AGE_DAYS
from curveledger.functions.events import FAILED
from curveledger.jobs import scheduled
from curveledger.jobs.daily import (
    open_ledger,
    generate_update_reports,
    get_reports_folder,
    run_daily_job,
)
from curveledger.plans.runs import latest_updates
from curveledger.queries import catalog
from curveledger.session import build_session
from curveledger.sources.inputs import SCHEMAS, read_table
from curveledger.sources.tables import empty


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate each run's payloads and write them to the landing folder."""
    ledger = open_ledger(spark, options.root)
    runs = _build_job_runs(spark, options)
    feed_files = read_table(spark, options.inputs, "feed_files")
    if options.run_id is None:
        ingested = ledger.ingest(runs, feed_files)
    else:
        ingested = scheduled.ingest_runs(
            ledger, runs, feed_files.filter(col("run_id") == options.run_id)
        )
    print(f"payloads superseded by a later fetch: {ingested.superseded.count()}")
    return int(bool(_print_status_counts(ingested.runs, "outcome") - {"complete"}))


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Incrementally refresh all layers from the new landing files."""
    ledger = open_ledger(spark, options.root, namespace=options.namespace)
    runs = _build_job_runs(spark, options)
    if options.run_id is None:
        ledger.refresh(options.today, options.max_age_days, expected_curves=runs)
    else:
        scheduled.refresh_runs(ledger, runs, options.max_age_days)
    return int(
        FAILED
        in _print_status_counts(latest_updates(ledger.events.read_latest()), "state")
    )


def run_report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write the run reports, even after a failed ingest or refresh."""
    runs = _build_job_runs(spark, options)
    if options.run_id is None or options.update_id is not None:
        reports = generate_update_reports(
            options.root, runs, options.environment, options.pages, options.update_id
        )
    else:
        ledger = open_ledger(spark, options.root)
        folder = get_reports_folder(options.root)
        reports = scheduled.report_runs(
            ledger, runs, options.environment, folder, options.pages
        )
    _print_status_counts(reports, "status")
    return 0


def run_daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run the ingest, refresh and report tasks in order."""
    runs = _build_job_runs(spark, options)
    feed_files = read_table(spark, options.inputs, "feed_files")
    job_kwargs = {
        name: getattr(options, name)
        for name in ("environment", "max_age_days", "pages")
    }
    if options.run_id is None:
        summary = run_daily_job(
            runs,
            feed_files,
            options.root,
            options.today,
            namespace=options.namespace,
            **job_kwargs,
        )
    else:
        ledger = open_ledger(spark, options.root, namespace=options.namespace)
        run_filter = col("run_id") == options.run_id
        folder = get_reports_folder(options.root)
        summary = scheduled.run_tasks(
            ledger,
            runs,
            feed_files.filter(run_filter),
            reports_folder=folder,
            **job_kwargs,
        )
    return int(FAILED in _print_status_counts(summary, "state"))


def run_rebuild(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild all layers from the raw table using the current rules."""
    ledger = open_ledger(spark, options.root, namespace=options.namespace)
    ledger.rebuild(options.today, options.max_age_days)
    return int(
        FAILED
        in _print_status_counts(latest_updates(ledger.events.read_latest()), "state")
    )


def run_compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact the observation log, keeping only the rows needed to process late-arriving files."""
    history = open_ledger(spark, options.root).history
    history.compact(options.horizon)
    print(
        f"batches up to {history.log.superseded_through()} of {history.log.path} are no longer read"
    )
    return 0


def run_name(spark: SparkSession, options: argparse.Namespace) -> int:
    """Register the stored layers in the session's SQL catalog."""
    open_ledger(spark, options.root).name_layers(options.namespace)
    return 0


def run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query, and write its result or show its first rows."""
    result = catalog()[options.name](spark, options.inputs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return 0


def _build_job_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    runs = (
        read_table(spark, options.inputs, "job_runs")
        if options.inputs
        else empty(spark, SCHEMAS["job_runs"])
    )
    if (
        options.run_id is not None
        and (runs := runs.filter(col("run_id") == options.run_id)).isEmpty()
    ):
        raise SystemExit(f"The job runs under --inputs have no run {options.run_id}.")
    return runs


def _print_status_counts(df: DataFrame, status_col: str) -> set[str]:
    """Print the row count for each value of a low-cardinality status column and return the distinct values."""
    counts = dict(df.groupBy(coalesce(status_col, lit("unreadable"))).count().collect())
    for value in sorted(counts):
        print(f"{status_col} {value}: {counts[value]}")
    return set(counts)


def parse_options(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the command line, storing the subcommand handler in ``run``.

    Unknown arguments, such as those added by a scheduler, are ignored with a warning.
    """
    inputs, runs, root, scope, freshness, reporting = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    inputs.add_argument(
        "--inputs",
        required=True,
        help="folder with the input tables, each as <name>.parquet",
    )
    runs.add_argument(
        "--inputs",
        help="folder with job_runs.parquet, so that curves without any file are checked too",
    )
    root.add_argument(
        "--root", required=True, help="folder for the landing files, tables and reports"
    )
    scope.add_argument(
        "--run-id",
        type=int,
        help="handle this job run alone, judging freshness on its own day",
    )
    today = datetime.now(timezone.utc).date()
    freshness.add_argument(
        "--today",
        type=date.fromisoformat,
        default=today,
        help="date for the freshness rule",
    )
    freshness.add_argument(
        "--max-age-days",
        type=int,
        default=MAX_AGE_DAYS,
        help="age at which a curve is still fresh",
    )
    freshness.add_argument(
        "--namespace",
        help="SQL namespace in which to keep the names of the layers up to date",
    )
    reporting.add_argument("--environment", default="dev", help="label for the reports")
    reporting.add_argument(
        "--pages", action="store_true", help="also write each report as an HTML page"
    )

    exit_status_help = (
        "The exit status is 1 if a run stopped early or an update failed."
    )
    parser = argparse.ArgumentParser("curveledger", epilog=exit_status_help)
    commands = parser.add_subparsers(required=True)

    def add_command(
        name: str, run: Callable, *parents: argparse.ArgumentParser, **kwargs
    ) -> argparse.ArgumentParser:
        help_kwargs = {"help": run.__doc__, "description": run.__doc__}
        command = commands.add_parser(
            name, parents=parents, allow_abbrev=False, **help_kwargs, **kwargs
        )
        command.set_defaults(run=run)
        return command

    add_command("ingest", run_ingest, inputs, root, scope)
    add_command("refresh", run_refresh, runs, root, scope, freshness)
    report = add_command("report", run_report, runs, root, scope, reporting)
    report.add_argument(
        "--update-id", help="report on this update instead of the latest"
    )
    add_command("daily", run_daily, inputs, root, scope, freshness, reporting)
    add_command("rebuild", run_rebuild, root, freshness)
    compact = add_command("compact", run_compact, root)
    compact.add_argument(
        "--horizon",
        type=datetime.fromisoformat,
        help="oldest file time that is still expected",
    )
    add_command("name", run_name, root).add_argument(
        "--namespace", required=True, help="SQL namespace for the names"
    )

    queries = catalog()
    listing = "\n".join(
        f"{name}: {inspect.getdoc(queries[name]).splitlines()[0]}"
        for name in sorted(queries)
    )
    query = add_command(
        "query",
        run_query,
        inputs,
        epilog=listing,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query.add_argument(
        "name", choices=sorted(queries), metavar="name", help="one of the queries below"
    )
    query.add_argument("--output", help="new folder to write the result to, as Parquet")
    options, unknown = parser.parse_known_args(argv)
    if unknown:
        print(f"ignoring unknown arguments: {' '.join(unknown)}", file=sys.stderr)
    return options


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = parse_options(argv)
    return options.run(build_session(), options)
