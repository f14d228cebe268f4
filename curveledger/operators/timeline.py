"""Time-ordered window operations that stay parallel on skewed keys.

A standard window sends all rows for a key to one task. A split timeline first processes fixed-size slices of
consecutive rows, then colocates only the rows at slice boundaries. Each task sees either one slice of a key or a few
rows per slice, however clustered the timestamps are. Both modes produce the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    equal_null,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from curveledger.operators.skew import HotKeys, max_per_key, get_hot_key_threshold


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value``, with functions to aggregate rows and to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    @classmethod
    def max(cls, value: Column) -> "Running":
        """Create a running maximum."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column) -> "Running":
        """Create a running minimum."""
        return cls(value, F.min, least)

    @classmethod
    def sum(cls, value: Column) -> "Running":
        """Create a running sum."""
        return cls(value, F.sum, add)

    @classmethod
    def xor(cls, value: Column) -> "Running":
        """Create a running bitwise XOR."""
        return cls(value, bit_xor, lambda earlier, later: earlier.bitwiseXOR(later))

    @classmethod
    def last(cls, value: Column) -> "Running":
        """Create a forward fill of the last non-null value."""
        return cls(
            value,
            partial(F.last, ignorenulls=True),
            lambda earlier, later: coalesce(later, earlier),
        )


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class Timeline:
    """Window operations partitioned by ``keys`` and ordered by ``at`` (usually a timestamp), then ``tie_break``.

    A split timeline is skew-safe but costs two or three extra shuffles, so ``apply`` uses it only for hot keys.
    Each slice has ``slice_rows`` rows, defaulting to the hot key threshold. Exact duplicates are sorted by a single
    task, so deduplicate them first with ``winners`` or ``with_copies``.
    """

    keys: Sequence[str]
    at: str
    tie_break: Sequence[str] = ()
    split: bool = True
    slice_rows: int | None = None

    def apply(
        self,
        rows: DataFrame,
        plan: Callable[[DataFrame, "Timeline"], DataFrame],
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Run ``plan(rows, timeline)`` with a split timeline for hot keys and an unsplit one for the rest.

        Pass ``hot_keys``, for all or some of the key columns, if they can be detected more cheaply than from ``rows``.
        """
        # Exclude floating-point keys: after partitioning on one, Spark shuffles again to aggregate.
        dtypes = dict(rows.dtypes)
        partition_keys = [
            key for key in self.keys if dtypes[key] not in ("double", "float")
        ] or self.keys
        hot_keys = hot_keys or HotKeys.find(partition_keys, rows)
        return hot_keys.apart(
            lambda df: plan(
                hot_keys.deal(df, *partition_keys), replace(self, split=False)
            ),
            lambda df: plan(df, replace(self, split=True)),
            rows,
        )

    def winners(self, rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
        """Deduplicate by key and timestamp, keeping the lexicographic maximum of ``order_cols``."""
        if self.split:
            return max_per_key(rows, [*self.keys, self.at], order_cols)
        # Downstream windows reuse this shuffle and sort.
        next_at = lead(self.at).over(
            Window.partitionBy(*self.keys).orderBy(self.at, *order_cols)
        )
        deduplicated = rows.withColumn("_next_at", next_at).filter(
            f"_next_at IS DISTINCT FROM {self.at}"
        )
        return deduplicated.select(*self.keys, self.at, *order_cols)

    def with_copies(self, rows: DataFrame) -> DataFrame:
        """Add ``copies``, the number of input rows each row represents. Only a split timeline collapses duplicates."""
        if self.split:
            return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
        return rows.withColumn("copies", lit(1).cast("bigint"))

    def look_back(
        self, rows: DataFrame, max_lag: int, **columns: Callable[[WindowSpec], Column]
    ) -> DataFrame:
        """Add window expressions that read at most ``max_lag`` preceding rows. The ordering must have no ties."""
        if not self.split:
            return rows.withColumns(
                {name: fn(self._window()) for name, fn in columns.items()}
            )
        slice_window = self._window("_slice")
        edge_window = self._window("_lane")
        sliced = self._sliced(rows).withColumns(
            {
                "_head": row_number().over(slice_window) <= max_lag,
                "_tail": lead("_slice", max_lag).over(slice_window).isNull(),
                **{name: fn(slice_window) for name, fn in columns.items()},
            }
        )
        merged = {
            name: when(col("_head"), fn(edge_window)).otherwise(col(name))
            for name, fn in columns.items()
        }
        subpartitioned = _with_subpartition(sliced, col("_head") | col("_tail"))
        return subpartitioned.withColumns(merged).drop(
            "_slice", "_lane", "_head", "_tail"
        )

    def running(self, rows: DataFrame, **aggs: Running) -> DataFrame:
        """Add running aggregates that include the current row."""

        def aggregate_over(window: WindowSpec) -> dict[str, Column]:
            return {
                name: agg.aggregate(agg.value).over(cumulative_window(window))
                for name, agg in aggs.items()
            }

        if not self.split:
            return rows.withColumns(aggregate_over(self._window()))
        by_slice = self._window("_slice")
        whole_slice = Window.partitionBy(*self.keys, "_slice")
        sliced = self._sliced(rows).withColumns(
            {
                "_tail": lead("_slice").over(by_slice).isNull(),
                **aggregate_over(by_slice),
            }
        )

        # Each slice's last row holds its total. Aggregate the preceding totals there, then propagate to the slice.
        edge_window = Window.partitionBy(*self.keys, "_lane").orderBy("_slice")
        has_prior_slice = col("_tail") & (row_number().over(edge_window) > 1)
        prefixes, merged = {}, {}
        for name, agg in aggs.items():
            prefixes[f"_earlier_{name}"] = when(
                has_prior_slice, agg.aggregate(col(name)).over(before(edge_window))
            )
            prefix = F.first(f"_earlier_{name}", ignorenulls=True).over(whole_slice)
            merged[name] = coalesce(agg.combine(prefix, col(name)), prefix, col(name))
        subpartitioned = _with_subpartition(sliced, col("_tail"))
        return (
            subpartitioned.withColumns(prefixes)
            .withColumns(merged)
            .drop("_slice", "_lane", "_tail", *prefixes)
        )

    def look_up(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """As-of join each ``left`` row to its key's latest ``right`` row at or before it, with nulls if none exists.

        ``right`` must be unique by key and timestamp. The inputs are unioned and sorted to avoid join fan-out.
        """
        value_cols = [
            name for name in right.columns if name not in (*self.keys, self.at)
        ]
        packed = right.select(*self.keys, self.at, struct(*value_cols).alias("_step"))
        combined = left.unionByName(packed, allowMissingColumns=True).withColumn(
            "_is_probe", isnull("_step")
        )
        filled = replace(self, tie_break=["_is_probe"]).running(
            combined, _step=Running.last(col("_step"))
        )
        return filled.filter("_is_probe").select(*left.columns, "_step.*")

    def runs(
        self,
        rows: DataFrame,
        tracked_cols: Sequence[str],
        first: Sequence[str] = (),
        last: Sequence[str] = (),
    ) -> DataFrame:
        """Collapse consecutive rows with equal ``tracked_cols`` into one row per run. The ordering must have no ties.

        Each run has ``start_at`` and ``last_at`` (its first and last timestamps), ``end_at`` (the next run's start,
        or null), ``length``, the ``first`` columns from its first row and the ``last`` columns from its last row.
        """
        first_cols = [*self.tie_break, *first]
        required_cols = dict.fromkeys(
            [*self.keys, self.at, *tracked_cols, *first_cols, *last]
        )
        ts = col(self.at)
        segments = rows.select(*required_cols).withColumns(
            {"start_at": ts, "last_at": ts, "length": lit(1).cast("bigint")}
        )
        if self.split:
            slice_window = self._window("_slice")
            segments = self._sliced(segments).withColumn(
                "_head", row_number().over(slice_window) == 1
            )
            segments = _merge_adjacent_segments(
                segments, slice_window, tracked_cols, [*first_cols, "_head"]
            )
            subpartitioned = _with_subpartition(
                segments, expr("_head OR end_at IS NULL")
            )
            merged = _merge_adjacent_segments(
                subpartitioned,
                replace(self, at="start_at")._window("_lane"),
                tracked_cols,
                first_cols,
            )
        else:
            merged = _merge_adjacent_segments(
                segments, self._window(), tracked_cols, first_cols
            )
        return merged.select(
            *self.keys,
            *tracked_cols,
            *first,
            *last,
            "start_at",
            "last_at",
            "end_at",
            "length",
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            self.at, *self.tie_break
        )

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Assign ordered slice IDs. A row hash breaks ties so that task retries produce the same boundaries."""
        sort_cols = [*self.keys, self.at, *self.tie_break, "_tie"]
        hashed = rows.withColumn("_tie", xxhash64(*rows.columns))
        ordered = hashed.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        slice_rows = self.slice_rows or get_hot_key_threshold(rows.sparkSession)
        return ordered.withColumn(
            "_slice", expr(f"monotonically_increasing_id() DIV {slice_rows:d}")
        ).drop("_tie")


def _with_subpartition(rows: DataFrame, is_boundary: Column) -> DataFrame:
    """Add the ``_lane`` subpartition: null for boundary rows, colocating them per key, and the slice ID otherwise."""
    return rows.withColumn("_lane", when(~is_boundary, col("_slice")))


def _merge_adjacent_segments(
    segments: DataFrame,
    window: WindowSpec,
    tracked_cols: Sequence[str],
    first_cols: Sequence[str],
) -> DataFrame:
    """Merge adjacent segments with equal ``tracked_cols`` into runs. A non-null ``end_at`` ends a run."""
    next_start = lead("start_at").over(window)
    is_start = isnull(lag("start_at").over(window))
    is_end = isnull(next_start)
    end_at = next_start
    for name in tracked_cols:
        is_start |= ~equal_null(lag(name).over(window), name)
        is_end |= ~equal_null(lead(name).over(window), name)
    if "end_at" in segments.columns:
        is_start |= isnotnull(lag("end_at").over(window))
        is_end |= isnotnull("end_at")
        end_at = coalesce("end_at", next_start)
    markers = {
        "_opens": is_start,
        "_closes": is_end,
        "end_at": end_at,
        "_through": F.sum("length").over(cumulative_window(window)),
    }
    boundaries = (
        segments.withColumns(markers)
        .filter("_opens OR _closes")
        .withColumn("_before", expr("_through - length"))
    )

    # Only the first and last segments of each run remain, so the last can read the first with a single lag.
    is_first = col("_opens")
    first_values = {
        name: when(is_first, col(name)).otherwise(lag(name).over(window))
        for name in ["start_at", "_before", *first_cols]
    }
    runs = (
        boundaries.withColumns(first_values)
        .filter("_closes")
        .withColumn("length", expr("_through - _before"))
    )
    return runs.drop("_opens", "_closes", "_through", "_before")
