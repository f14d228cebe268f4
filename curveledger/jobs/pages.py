"""Render run reports as self-contained HTML pages and write them from the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    lit,
    log,
    sequence,
    size,
    try_divide,
    when,
)

from curveledger.functions.events import HEALTHY
from curveledger.functions.instants import format_utc_timestamp
from curveledger.functions.markup import each, escaped, table
from curveledger.session import materialize
from curveledger.sources.text_files import write_files

_HTML_HEAD = """<!DOCTYPE html>
<html lang="en"><head><meta charset="utf-8"/><title>Run report</title><style>
:root { --paper: #fcfcfb; --ink: #0b0b0b; --faint: #52514e; --rule: #e1e0d9; --latest: #2a78d6; --comparison: #eb6834 }
@media (prefers-color-scheme: dark) {
  :root { --paper: #1a1a19; --ink: #fff; --faint: #c3c2b7; --rule: #383835; --latest: #3987e5; --comparison: #d95926 }
}
body { font: 15px system-ui; max-width: 760px; margin: 32px auto; background: var(--paper); color: var(--ink) }
th, td { padding: 4px 24px 4px 0; text-align: left; font-variant-numeric: tabular-nums }
svg text { font-size: 11px; fill: var(--faint) }
svg line { stroke: var(--rule) }
svg polyline { fill: none; stroke: currentColor; stroke-width: 2 }
svg circle { fill: currentColor; stroke: var(--paper); stroke-width: 2 }
svg rect { fill: var(--faint); opacity: 0 }
svg rect:hover { opacity: 0.15 }
.latest { color: var(--latest) }
.comparison { color: var(--comparison) }
.comparison polyline { stroke-dasharray: 6 4 }
</style></head><body>
"""

# Bounds of the plot area within the 760 by 300 chart.
_LEFT, _RIGHT, _TOP, _BOTTOM = 60, 740, 36, 270
_GRID_LINES = 5
_AXIS_STEP_PCT = 0.2

# Field-to-heading mappings for each detail table.
_POINT_HEADINGS = {
    "maturity_label": "Maturity",
    "latest_yield_pct": "Latest",
    "comparison_yield_pct": "Month before",
}
_RULE_HEADINGS = {
    "verdict": "Verdict",
    "rule_name": "Rule",
    "dataset": "On",
    "failed_records": "Failed",
    "passed_records": "Passed",
}
_FLOW_HEADINGS = {"flow_name": "Flow", "rows_written": "Rows"}


def render_pages(reports: DataFrame) -> DataFrame:
    """Add an HTML ``page`` column to stored reports, with the status, a chart of both curves and three tables."""
    heading = format_string(
        "<h1>Curve %s: %s %s</h1><p>Run %s in %s. Update %s is %s. Written at %s UTC.</p>",
        "curve_id",
        when(col("status") == HEALTHY, "✓").otherwise("⚠"),
        *map(escaped, ["status", "run_id", "environment", "update_id", "state"]),
        format_utc_timestamp("generated_at"),
    )
    sections = [
        heading,
        when(size("_plotted") > 0, _render_chart()),
        table("Yields in percent", "points", _POINT_HEADINGS),
        table("Quality rules", "rule_results", _RULE_HEADINGS),
        table("Flows", "flows", _FLOW_HEADINGS),
    ]
    yields = concat("_plotted.latest_yield_pct", "_plotted.comparison_yield_pct")
    min_step, max_step = (
        floor(agg_fn(yields) / _AXIS_STEP_PCT) for agg_fn in (array_min, array_max)
    )
    return (
        reports.withColumn(
            "_plotted", F.filter("points", lambda point: point.maturity_months > 0)
        )
        .withColumns(
            {
                "_low": min_step * _AXIS_STEP_PCT,
                "_high": (max_step + 1) * _AXIS_STEP_PCT,
            }
        )
        .select(
            *reports.columns,
            concat_ws("\n", lit(_HTML_HEAD), *sections, lit("</body></html>")).alias(
                "page"
            ),
        )
    )


def write_pages(reports: DataFrame, folder: str) -> DataFrame:
    """Write each page as ``curve_<id>/latest.html`` and, if it has a run, ``curve_<id>/run_<id>.html``."""
    file_stems = array_compact(
        array(lit("latest"), concat(lit("run_"), col("run_id").cast("string")))
    )
    files = (
        render_pages(reports)
        .select(
            "curve_id",
            "run_id",
            "status",
            "generated_at",
            "page",
            explode(file_stems).alias("path"),
        )
        .withColumn("path", format_string("curve_%s/%s.html", "curve_id", "path"))
    )
    return materialize(
        write_files(files, folder, "path", "page", "generated_at"), "page-receipts"
    )


def _x_coordinate(point: Column) -> Column:
    """Map a point's maturity to an x coordinate on a logarithmic scale."""
    min_maturity = array_min("_plotted.maturity_months")
    max_maturity = array_max("_plotted.maturity_months")
    fraction = try_divide(
        log(point.maturity_months / min_maturity), log(max_maturity / min_maturity)
    )
    return _LEFT + coalesce(fraction, lit(0.5)) * (_RIGHT - _LEFT)


def _y_coordinate(yield_pct: Column) -> Column:
    return _BOTTOM - (yield_pct - col("_low")) / (col("_high") - col("_low")) * (
        _BOTTOM - _TOP
    )


def _render_chart() -> Column:
    def render_grid_line(index: Column) -> Column:
        yield_pct = col("_low") + (col("_high") - col("_low")) * index / (
            _GRID_LINES - 1
        )
        template = f'<g transform="translate(0 %.1f)"><line x1="{_LEFT}" x2="{_RIGHT}"/><text y="4">%.2f%%</text></g>'
        return format_string(template, _y_coordinate(yield_pct), yield_pct)

    def render_maturity_tick(point: Column) -> Column:
        template = (
            f'<g transform="translate(%.1f)"><text y="{_BOTTOM + 20}" text-anchor="middle">%s</text>'
            f'<rect x="-12" y="{_TOP}" width="24" height="{_BOTTOM - _TOP}"><title>%s now, %s before</title></rect></g>'
        )
        display_values = (
            point.maturity_label,
            point.latest_yield_pct,
            point.comparison_yield_pct,
        )
        return format_string(
            template, _x_coordinate(point), *map(escaped, display_values)
        )

    return concat_ws(
        "",
        lit('<svg viewBox="0 0 760 300" role="img" aria-label="Yield by maturity">'),
        each(sequence(lit(0), lit(_GRID_LINES - 1)), render_grid_line),
        _render_curve("comparison", legend_x=_LEFT + 160),
        _render_curve("latest", legend_x=_LEFT),
        each("_plotted", render_maturity_tick),
        lit("</svg>"),
    )


def _render_curve(series: str, legend_x: int) -> Column:
    """Render the line, markers and legend entry for the 'latest' or 'comparison' curve, or null if it is missing."""
    field = f"{series}_yield_pct"
    date = col(f"{series}_curve_date")
    points = F.filter("_plotted", lambda point: point[field].isNotNull())

    def render_points(template: str) -> Column:
        return each(
            points,
            lambda point: format_string(
                template, _x_coordinate(point), _y_coordinate(point[field])
            ),
        )

    legend = f'<polyline points="{legend_x},12 {legend_x + 26},12"/><text x="{legend_x + 32}" y="16">%s</text>'
    parts = (
        escaped(date),
        render_points("%.1f,%.1f "),
        render_points('<circle cx="%.1f" cy="%.1f" r="5"/>'),
    )
    return when(
        date.isNotNull(),
        format_string(
            f'<g class="{series}">{legend}<polyline points="%s"/>%s</g>', *parts
        ),
    )
