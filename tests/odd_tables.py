"""Generate small input tables of edge-case rows. All data is synthetic, including the corrupted text.

Values are drawn from narrow ranges so that ties, duplicates, overlaps and boundary cases are frequent.
"""

import json
import math
from datetime import date, datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from curveledger.sources.inputs import SCHEMAS
from tests.builders import make_arrow_table

ONE_MICROSECOND = timedelta(microseconds=1)
CURVE_IDS = [1, 1, 1, 2, 3, -4]
MATURITY_MONTHS = [
    -3.0,
    0.0,
    0.5,
    1.5,
    3.0,
    6.0,
    18.0,
    24.0,
    60.0,
    120.0,
    360.0,
    600.0,
    1200.0,
]
YIELDS = [-2.0, -0.0, 0.0, 3.95, 4.0, 4.0, 4.05, 4.0999, 4.1, 4.5, 25.0]
NUMERIC_CELLS = [
    "4",
    "4.10",
    " 4.1 ",
    "+4.",
    "-.5",
    "25",
    "-2",
    "25.01",
    "4e0",
    "1e999",
]
CELLS = [*NUMERIC_CELLS, "4.2d", "0x1p2", "\t4", "٤", "N/A", "NaN", " ", ""]
BAD_DATES = [
    "02/30/2025",
    "2/3/2025",
    "2025-02-03",
    " 02/03/2025",
    "02/03/0000",
    "13/01/2025",
    "",
]
HEADERS = [
    *[
        '"3 Mo"',
        "2 Yr",
        "10-YR",
        "30 years",
        "1.5 Month",
        "12 Mo",
        "1 Yr",
        " 2\xa0Yr. ",
        "120 MONTHS",
        "0 Mo",
    ],
    *[
        "T 3 mo",
        "6 Wk",
        "",
        "%",
        '"Note, ""long"""',
        "_Batch.No `1`",
        "_batch.no `1`",
        "_é",
    ],
    *["Source File", "Batch Id", "DATE", "fields"],
]
RAW_CELL_COLUMNS = [
    "t_1_5_month",
    "t_3_mo",
    "t_1_yr",
    "t_12_mo",
    "t_2_yr",
    "t_10_years",
    "t_0_5_year",
    "t_6_wk",
]
RAW_SCHEMA = (
    f"curve_id bigint, date_text string, {', '.join(f'{name} string' for name in RAW_CELL_COLUMNS)}, "
    "rescued_data string, source_file string, file_modified_at timestamp, ingested_at timestamp"
)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    for name, ddl in {**SCHEMAS, "raw_yields": RAW_SCHEMA}.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)
    runs = _generate_job_runs(rng)
    history = _generate_history(rng)
    curve_months = sorted({(row[0], row[1].replace(day=1)) for row in history})
    return {
        "job_runs": runs,
        "feed_files": _generate_feed_files(rng, runs),
        "raw_yields": _generate_raw_rows(rng),
        "yield_observations": _observations(rng),
        "yield_history": history,
        "run_events": _generate_events(rng),
        "asof_requests": _generate_requests(rng, history),
        "recession_labels": [
            (*curve_month, rng.choice([0, 0, 1, 1, None, 2]))
            for curve_month in curve_months[1:]
        ],
        "market_holidays": [
            (date(2024, 12, 20) + timedelta(days), "Made-up Day")
            for days in (0, 1, 5, 6, 12)
        ],
    }


def _random_timestamp(
    rng: Random, num_steps: int = 12, step_hours: float = 6
) -> datetime:
    jitter = timedelta(milliseconds=rng.choice([0, 0, 0, 1, 90_000, -1]))
    return (
        datetime(2025, 1, 31, tzinfo=timezone.utc)
        + timedelta(hours=step_hours * rng.randrange(num_steps))
        + jitter
    )


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_recent_date(rng: Random) -> date:
    return rng.choice(
        [
            date(2023, 6, 1),
            date(2024, 12, 31),
            date(2025, 1, 2),
            date(2025, 2, 7),
            date(2025, 2, 8),
        ]
    )


def _random_date_text(rng: Random) -> str:
    return _maybe_edge_case(
        rng, 0.04, BAD_DATES, f"{_random_recent_date(rng):%m/%d/%Y}"
    )


def _generate_job_runs(rng: Random) -> list[tuple]:
    start_years = [None, 2023, 2024, 2024, 2025, 2026, 1990]
    runs = [
        (
            n,
            rng.choice(CURVE_IDS),
            "dev",
            rng.choice(start_years),
            _random_timestamp(rng, 30, 0.5),
        )
        for n in range(40)
    ]
    return [
        *runs,
        (40, 77, None, None, datetime(2024, 12, 31, 23, 59, tzinfo=timezone.utc)),
    ]


def _generate_payload(rng: Random) -> str | None:
    first_header = _maybe_edge_case(rng, 0.05, ["DateTime", "Date "], "Date")
    headers = [first_header, *rng.choices(HEADERS, k=rng.randrange(14))]
    lines = [",".join(headers)]
    for _ in range(rng.randrange(7)):
        num_cells = len(headers) - 1 + _maybe_edge_case(rng, 0.2, [-2, -1, 1], 0)
        cells = rng.choices(
            [*CELLS, '"4.5"', '"3,85"', '"a ""b"""', '""', '"4"x', 'a"b'],
            k=max(num_cells, 0),
        )
        line = ",".join([_random_date_text(rng), *cells]) + _maybe_edge_case(
            rng, 0.1, [',"cut, off', ',"', " "], ""
        )
        lines.append(_maybe_edge_case(rng, 0.1, ["", " \t", ","], line))
    line_ending = rng.choice(["\n", "\r\n", "\r"])
    text = (
        "\ufeff" * rng.choice([0, 0, 1, 2])
        + line_ending.join(lines)
        + rng.choice(["", line_ending])
    )
    invalid_payloads = [
        None,
        "",
        "\ufeff",
        " \r\n",
        "<html>" + "😀" * 90,
        '"Date",1 Mo',
        "\nDate",
    ]
    return _maybe_edge_case(rng, 0.15, invalid_payloads, text)


def _generate_feed_files(rng: Random, runs: list[tuple]) -> list[tuple]:
    downloads = [
        (run[0], run[1], year)
        for run in runs[:-1]
        for year in (2023, 2024, 2025)
        if rng.random() < 0.9
    ]
    return [
        (
            file_id,
            run_id,
            _maybe_edge_case(rng, 0.05, [2, 88], curve_id),
            year,
            _random_timestamp(rng, 8, 100),
            _random_timestamp(rng, 40, 24),
            _generate_payload(rng),
        )
        for file_id, (run_id, curve_id, year) in enumerate([*downloads, (99, 1, 2025)])
    ]


def _generate_loads(rng: Random, count: int) -> list[tuple]:
    files = [
        (
            rng.choice(CURVE_IDS),
            rng.choice("aBé😀～") + str(n % 7),
            _random_timestamp(rng),
        )
        for n in range(count)
    ]
    return [
        (*file, _random_timestamp(rng, 12, 30)) for file in _with_duplicates(rng, files)
    ]


def _generate_raw_rows(rng: Random) -> list[tuple]:
    cells = [*CELLS, None, None]
    rows = [
        (
            curve_id,
            _random_date_text(rng) or None,
            *rng.choices(cells, k=len(RAW_CELL_COLUMNS)),
            rescued_data,
            *lineage,
        )
        for curve_id, *lineage in _generate_loads(rng, 40)
        for rescued_data in (None, None, "a,b")
    ]
    unknown_unit_row = (
        9,
        "Average",
        *[None] * 7,
        "4",
        None,
        "z",
        _random_timestamp(rng),
        _random_timestamp(rng),
    )
    return _with_duplicates(rng, [*rows, unknown_unit_row])


def _observations(rng: Random) -> list[tuple]:
    rows = [
        (
            curve_id,
            _maybe_edge_case(rng, 0.005, [None], _random_recent_date(rng)),
            _maybe_edge_case(
                rng, 0.005, [None], rng.choice([1.5, 3.0, 24.0, 120.0, 120.0, 360.0])
            ),
            rng.choice(["10Y", None]),
            _maybe_edge_case(
                rng,
                0.15,
                [None, math.nan, math.inf, -math.inf, -2.01, 25.01],
                rng.choice(YIELDS),
            ),
            *lineage,
        )
        for curve_id, *lineage in _generate_loads(rng, 50)
        for _ in range(25)
    ]
    replayed_rows = [(*row[:-1], row[-1] + timedelta(days=9)) for row in rows[::5]]
    return _with_duplicates(rng, rows + replayed_rows)


def _generate_versions(
    rng: Random, day: date, count: int, usual_yield: float
) -> list[tuple]:
    midnight = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    starts = sorted(
        midnight + timedelta(rng.randrange(-1, 30), rng.choice([0, 0, 1, 2]))
        for _ in range(count)
    )
    return [
        (
            _maybe_edge_case(rng, 0.25, YIELDS, usual_yield),
            rng.choice("aBz"),
            start,
            _maybe_edge_case(
                rng,
                0.2,
                [
                    None,
                    start,
                    start - timedelta(1),
                    start + timedelta(3),
                    start + ONE_MICROSECOND,
                ],
                end,
            ),
        )
        for start, end in zip(starts, [*starts[1:], None])
    ]


def _generate_history(rng: Random) -> list[tuple]:
    old_dates = [date(1969, 12, 30), date(2021, 3, 1), date(2023, 12, 29)]
    recent_dates = [date(2024, 10, 20) + timedelta(days) for days in range(90)]
    rows = [
        (curve_id, day, months, rng.choice(["a", "B"]), *version)
        for curve_id in (1, 2, -4, 5)
        for day in [*old_dates, *rng.sample(recent_dates, 45 if curve_id < 5 else 2)]
        for months in rng.sample(MATURITY_MONTHS, rng.choice([2, 11, 13, 13, 13]))
        for version in _generate_versions(
            rng, day, rng.choice([1, 1, 2, 4]), usual_yield=4.0
        )
    ]
    hot_key_rows = [
        (
            1,
            date(2025, 1, 2),
            months,
            "a",
            round(rng.uniform(3, 5), 2),
            source_file,
            start,
            end or start + timedelta(9),
        )
        for months in (24.0, 120.0)
        for _, source_file, start, end in _generate_versions(
            rng, date(2025, 1, 2), 300, usual_yield=4.0
        )
    ]
    closed_curve_row = (
        6,
        recent_dates[0],
        24.0,
        "2Y",
        4.0,
        "a",
        _random_timestamp(rng),
        _random_timestamp(rng),
    )
    return _with_duplicates(
        rng, [*rows, *hot_key_rows, closed_curve_row, *_generate_model_curves(rng)]
    )


def _generate_model_curves(rng: Random) -> list[tuple]:
    """Generate constant, trending, perfectly correlated and noisy curves.

    Each has either just enough history for the models or one day too few.
    """
    curve_specs = {
        10: (23, lambda step: 4.0),
        11: (23, lambda step: 4 + step / 100),
        12: (21, lambda step: 4 + step % 3 / 10),
        13: (21, lambda step: round(rng.uniform(3, 5), 2)),
        14: (20, lambda step: round(rng.uniform(3, 5), 2)),
    }
    start = datetime(2024, 9, 20, 22, tzinfo=timezone.utc)
    return [
        (
            curve_id,
            start.date() + timedelta(step),
            months,
            "a",
            yield_fn(step),
            "a",
            start + timedelta(step),
            None,
        )
        for curve_id, (num_days, yield_fn) in curve_specs.items()
        for step in range(num_days)
        for months in (3.0, 24.0, 60.0, 120.0, 360.0)
    ]


def _generate_requests(rng: Random, history: list[tuple]) -> list[tuple]:
    rows = [
        (
            request_id,
            _maybe_edge_case(rng, 0.05, [404], curve_id),
            _maybe_edge_case(
                rng,
                0.3,
                [None, date(1900, 1, 1), date(2022, 5, 5), day + timedelta(40)],
                day,
            ),
            _maybe_edge_case(rng, 0.1, [None, 7.0], months),
            rng.choice(
                [
                    start,
                    start,
                    end,
                    start - ONE_MICROSECOND,
                    start + timedelta(5),
                    _random_timestamp(rng),
                ]
            ),
        )
        for request_id, (curve_id, day, months, *_, start, end) in enumerate(
            rng.choices(history, k=600)
        )
    ]
    return _with_duplicates(rng, rows)


def _generate_event_details(rng: Random) -> str | None:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() < 0.85}

    def generate_expectation() -> dict:
        counts = {
            "passed_records": rng.choice([0, 7, 2**40]),
            "failed_records": rng.choice([0, 0, 0, 0, 3]),
        }
        return drop_random_fields(
            {"name": rng.choice("aAé"), "dataset": rng.choice("xy"), **counts}
        )

    flow = {
        "metrics": drop_random_fields(
            {"num_output_rows": rng.choice([0, 5, 10, 10, 20, 41])}
        ),
        "data_quality": {
            "expectations": [generate_expectation() for _ in range(rng.randrange(3))]
        },
    }
    state = drop_random_fields(
        {
            "state": rng.choice(
                ["COMPLETED", "COMPLETED", "FAILED", "FAILED", "RUNNING", "failed"]
            )
        }
    )
    text = json.dumps(
        drop_random_fields(
            {
                "update_progress": state,
                "flow_progress": drop_random_fields(flow),
                "error": "x",
            }
        )
    )
    malformed_details = [
        None,
        "",
        "7",
        text[:-1],
        text + " x",
        text + "}",
        text.replace('"', "'"),
        f"[{text}]",
    ]
    return _maybe_edge_case(rng, 0.15, malformed_details, text)


def _generate_events(rng: Random) -> list[tuple]:
    def generate_origin() -> dict | None:
        update_id = _maybe_edge_case(
            rng, 0.1, [None], rng.choice("uUü") + str(rng.randrange(12))
        )
        return _maybe_edge_case(
            rng,
            0.05,
            [None],
            {"update_id": update_id, "flow_name": rng.choice(["f", "F", None])},
        )

    event_types = ["update_progress", "flow_progress", "flow_progress", "flow_estimate"]
    rows = [
        (
            event_id,
            rng.choice(CURVE_IDS),
            rng.choice(event_types),
            _random_timestamp(rng, 30, 0.5),
            generate_origin(),
            _generate_event_details(rng),
        )
        for event_id in range(900)
    ]
    malformed_state_event = (
        901,
        8,
        "update_progress",
        _random_timestamp(rng),
        generate_origin(),
        "{",
    )
    return [
        *rows,
        (
            900,
            7,
            "flow_progress",
            _random_timestamp(rng),
            generate_origin(),
            _generate_event_details(rng),
        ),
        malformed_state_event,
    ]
