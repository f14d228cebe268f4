"""Compare split and unsplit timelines with pure Python reference implementations."""

from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lag

from curveledger.operators.timeline import Running, Timeline
from tests.builders import make_df, at_hour, sort_rows, collect_sorted

SCHEMA = "key int, at timestamp, value bigint"
parametrize_timelines = pytest.mark.parametrize(
    "timeline",
    [
        Timeline(["key"], "at", split=False),
        *(Timeline(["key"], "at", slice_rows=rows) for rows in (2, 9)),
    ],
)
given_random = given(random=st.randoms(use_true_random=True))


def random_series(random):
    """Generate sorted (timestamp, value) pairs per key, from a single row to several per slice, with some nulls."""
    return {
        key: [
            (at_hour(step / 8), random.choice([None, 1, 1, 1, 2]))
            for step in sorted(random.sample(range(64), size))
        ]
        for key, size in enumerate(random.choices([1, 2, 5, 20, 60], k=30))
    }


def series_to_df(spark, series):
    return make_df(
        spark, SCHEMA, [(key, *row) for key, rows in series.items() for row in rows]
    )


@parametrize_timelines
@given_random
def test_running_aggregates(spark, timeline, random):
    series = random_series(random)
    expected = []
    for key, rows in series.items():
        for (ts, _), prefix in zip(
            rows, accumulate([] if value is None else [value] for _, value in rows)
        ):
            expected.append(
                (
                    key,
                    ts,
                    *(
                        (sum(prefix), max(prefix), min(prefix), prefix[-1])
                        if prefix
                        else [None] * 4
                    ),
                )
            )
    aggs = {
        name: getattr(Running, name)(col("value"))
        for name in ("sum", "max", "min", "last")
    }
    assert (
        collect_sorted(
            timeline.running(series_to_df(spark, series), **aggs), "key", "at", *aggs
        )
        == expected
    )


@parametrize_timelines
@given_random
def test_lag_crosses_slice_boundaries(spark, timeline, random):
    series = random_series(random)
    expected = [
        (key, ts, rows[index - 3][0] if index >= 3 else None)
        for key, rows in series.items()
        for index, (ts, _) in enumerate(rows)
    ]
    result = timeline.look_back(
        series_to_df(spark, series), 3, earlier=lag("at", 3).over
    )
    assert collect_sorted(result, "key", "at", "earlier") == expected


@parametrize_timelines
@given_random
def test_runs_group_consecutive_equal_values(spark, timeline, random):
    series = random_series(random)
    expected = []
    for key, rows in series.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        for run, end in zip(runs, [*[next_run[0][0] for next_run in runs[1:]], None]):
            expected.append((key, run[0][0], run[-1][0], end, run[0][1], len(run)))
    result = timeline.runs(series_to_df(spark, series), ["value"])
    assert (
        collect_sorted(
            result, "key", "start_at", "last_at", "end_at", "value", "length"
        )
        == expected
    )


@parametrize_timelines
@given_random
def test_as_of_lookup_returns_latest_value_at_or_before_timestamp(
    spark, timeline, random
):
    series = random_series(random)
    probes = [
        (random.randrange(32), at_hour(random.randrange(-4, 70) / 8))
        for _ in range(400)
    ]
    expected = [
        (
            key,
            ts,
            [
                None,
                *[value for start_at, value in series.get(key, []) if start_at <= ts],
            ][-1],
        )
        for key, ts in probes
    ]
    result = timeline.look_up(
        make_df(spark, "key int, at timestamp", probes), series_to_df(spark, series)
    )
    assert collect_sorted(result) == sort_rows(expected)


@parametrize_timelines
@given_random
def test_deduplicates_by_key_and_timestamp(spark, timeline, random):
    rows = [
        (random.randrange(5), at_hour(random.randrange(4)), random.randrange(9))
        for _ in range(100)
    ]
    max_values = defaultdict(int)
    for key, ts, value in rows:
        max_values[key, ts] = max(max_values[key, ts], value)
    expected = sorted((*group_key, value) for group_key, value in max_values.items())
    assert (
        collect_sorted(timeline.winners(make_df(spark, SCHEMA, rows), ["value"]))
        == expected
    )
