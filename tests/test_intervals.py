"""Tests for interval lookups against a brute-force comparison of every timestamp with every interval."""

from datetime import date, datetime, timedelta, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from curveledger.operators.intervals import (
    max_over_covering_intervals,
    drop_empty_intervals,
    build_step_function,
)
from curveledger.operators.known_days import latest_known_day
from curveledger.operators.skew import HotKeys
from curveledger.operators.timeline import Timeline
from tests.builders import make_df, sort_rows, collect_sorted

SCHEMA = "key int, start_at timestamp, end_at timestamp, value double"
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
given_random = given(random=st.randoms(use_true_random=True))


def random_timestamp(random):
    """Return a timestamp microseconds to decades either side of the epoch, drawn from a small set to produce ties."""
    return EPOCH + timedelta(
        microseconds=random.randrange(-6, 7) * random.choice([1, 10**6, 10**10, 10**14])
    )


def random_intervals(random):
    return [
        (
            random.randrange(8),
            random_timestamp(random),
            None if random.random() < 0.03 else random_timestamp(random),
            value,
        )
        for value in random.choices([None, *map(float, range(-3, 20))], k=300)
    ]


def holds(start, end, ts):
    return ts is not None and start <= ts and (end is None or ts < end)


def max_value_at(intervals, key, ts):
    values = [
        value
        for interval_key, start, end, value in intervals
        if interval_key == key and holds(start, end, ts)
    ]
    return max((value for value in values if value is not None), default=None)


@pytest.mark.parametrize("split", [False, True])
@given_random
def test_step_function_takes_max_of_covering_intervals(spark, split, random):
    intervals = random_intervals(random)
    timeline = Timeline(["key"], "at", split=split)
    steps = collect_sorted(
        build_step_function(
            drop_empty_intervals(make_df(spark, SCHEMA, intervals)), timeline, ["value"]
        )
    )
    breakpoints = {(key, start) for key, start, _ in steps}
    assert len(breakpoints) == len(steps)
    for key, ts in breakpoints | {
        (key, ts) for key, *bounds, _ in intervals for ts in bounds if ts
    }:
        preceding_values = [
            None,
            *[
                value
                for step_key, start, value in steps
                if step_key == key and start <= ts
            ],
        ]
        assert preceding_values[-1] == max_value_at(intervals, key, ts)


@pytest.mark.parametrize("all_crowded", [False, True])
@given_random
def test_point_lookup_returns_max_of_covering_intervals(spark, all_crowded, random):
    key_hashes_df = make_df(
        spark, "key int", [(key,) for key in (None, *range(9))]
    ).selectExpr("xxhash64(key) AS _hot_hash")
    hot_keys = HotKeys(["key"], key_hashes_df if all_crowded else None)
    intervals = random_intervals(random)
    probes = [
        (0, None),
        (None, EPOCH),
        *[(random.randrange(9), random_timestamp(random)) for _ in range(500)],
    ]
    probes_df = make_df(spark, "key int, at timestamp", probes)
    result_df = max_over_covering_intervals(
        probes_df, make_df(spark, SCHEMA, intervals), ["key"], "at", ["value"], hot_keys
    )
    assert collect_sorted(result_df) == sort_rows(
        (*probe, max_value_at(intervals, *probe)) for probe in set(probes)
    )


@pytest.mark.parametrize("split", [False, True])
@given_random
def test_latest_known_day_handles_long_lookbacks(spark, split, random):
    days = [
        EPOCH.date() + timedelta(offset)
        for offset in (-9000, -63, -62, -1, 0, 1, 60, 61, 62, 124, 700, 20000)
    ]
    intervals = []
    for key in range(6):
        for day in random.sample(days, 8):
            bounds = [
                *sorted(
                    {random_timestamp(random) for _ in range(random.randrange(1, 6))}
                ),
                None,
            ]
            intervals += [
                (key, day, *interval)
                for interval in zip(bounds, bounds[1:])
                if random.random() < 0.6
            ]
    probes = {
        (
            random.randrange(7),
            random_timestamp(random),
            random.choice([*days, date.max]),
        )
        for _ in range(600)
    }

    expected = []
    for key, ts, cutoff in probes:
        known_days = [
            day
            for interval_key, day, *interval in intervals
            if interval_key == key and day <= cutoff and holds(*interval, ts)
        ]
        expected += [(key, ts, cutoff, max(known_days))] if known_days else []
    result_df = latest_known_day(
        make_df(spark, "key int, at timestamp, cutoff date", probes),
        make_df(
            spark, "key int, day date, start_at timestamp, end_at timestamp", intervals
        ),
        Timeline(["key"], "at", split=split),
        "day",
        "cutoff",
    )
    assert collect_sorted(result_df) == sorted(expected)
