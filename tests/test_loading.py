"""Tests for landing fetched payloads, loading the raw table and exporting CSV. All payloads are synthetic."""

from datetime import date

import pytest

from curveledger.jobs.export import export_yearly_csv, read_export
from curveledger.jobs.ingest import ingest, get_latest_valid_payloads
from curveledger.plans.observations import raw_column_profile, to_observations
from curveledger.sources import text_files
from curveledger.sources.landing import LandingZone
from curveledger.sources.raw_table import RawTable
from curveledger.streaming.raw_ingest import RawIngest
from tests.builders import DAY, make_current_history, make_df, at_hour, collect_sorted


def make_feed_files(spark, *files):
    """Build a ``feed_files`` DataFrame for curve 7 from (run ID, year, file hour, payload) tuples."""
    rows = [
        (index, run_id, 7, year, at_hour(hour), at_hour(hour), payload)
        for index, (run_id, year, hour, payload) in enumerate(files)
    ]
    return make_df(spark, "feed_files", rows)


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def loader(spark, tmp_path):
    return RawIngest(spark, f"{tmp_path}/tables", f"{tmp_path}/landing zone")


def test_ingest_writes_payloads_unchanged_until_first_invalid_or_missing_year(
    spark, tmp_path
):
    valid_payload = "\ufeffDate,1 Mo\r\n03/06/2025,4.3"
    start_years = [2023, 2023, None, 2026]
    runs_df = make_df(
        spark,
        "job_runs",
        [
            (run_id, 7, "dev", year, at_hour(0))
            for run_id, year in enumerate(start_years)
        ],
    )
    files_df = make_feed_files(
        spark,
        *[
            (0, 2023, 1, valid_payload),
            (0, 2024, 1, "<html>"),
            (0, 2025, 1, valid_payload),
        ],
        *[
            (1, 2024, 1, valid_payload),
            (2, 2024, 1, valid_payload),
            (2, 2025, 1, valid_payload),
        ],
    )
    for _ in range(2):
        outcomes_df = ingest(runs_df, files_df, str(tmp_path)).runs
        assert collect_sorted(
            outcomes_df, "run_id", "files_written", "outcome", "failed_year"
        ) == [
            (0, 1, "invalid", 2024),
            (1, 0, "missing", 2023),
            (2, 1, "complete", None),
            (3, 0, "complete", None),
        ]
        expected_paths = [
            "curve_7/run_0/yields_2023.csv",
            "curve_7/run_2/yields_2025.csv",
        ]
        assert read_folder_contents(tmp_path) == dict.fromkeys(
            expected_paths, valid_payload.encode()
        )
    assert (tmp_path / expected_paths[0]).stat().st_mtime == at_hour(1).timestamp()


def test_file_times_are_preserved_when_storage_cannot_set_mtime(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(text_files, "can_set_file_times", lambda *_: False)
    landing = LandingZone(spark, str(tmp_path))
    landing.write(make_feed_files(spark, (1, 2025, 5, "Date")))
    (tmp_path / "curve_7/run_1/yields_2025.csv").touch()
    assert collect_sorted(landing.read(), "file_modified_at") == [(at_hour(5),)]


def test_added_or_reordered_columns_do_not_shift_values(spark, loader):
    loader.landing.write(
        make_feed_files(spark, (1, 2025, 1, "Date,1 Mo,2 Yr\n03/05/2025,1,24"))
    )
    loader.load_new_files()
    assert "t_1_5_month" not in loader.raw.read().columns

    loader.landing.write(
        make_feed_files(
            spark,
            (
                2,
                2025,
                2,
                'Date,"2 Yr",1.5 Month,1 Mo\n03/06/2025,24,1.5,1\n03/07/2025,24',
            ),
        )
    )
    loader.load_new_files()
    assert collect_sorted(
        loader.raw.read(),
        "date_text",
        "t_1_mo",
        "t_1_5_month",
        "t_2_yr",
        "rescued_data",
    ) == [
        ("03/05/2025", "1", None, "24", None),
        ("03/06/2025", "1", "1.5", "24", None),
        ("03/07/2025", None, None, "24", "03/07/2025,24"),
    ]


def test_each_file_is_loaded_exactly_once_regardless_of_age(spark, loader):
    for run_id, hour in enumerate([0, -24 * 400]):
        loader.landing.write(
            make_feed_files(
                spark, (run_id, 2024, hour, "Date\na"), (run_id, 2025, hour, "Date\nb")
            )
        )
        loader.load_new_files(files_per_batch=1)
    loader.load_new_files()
    assert loader.raw.batches() == [0, 1, 2, 3]
    assert (
        collect_sorted(loader.raw.read().groupBy("source_file").count(), "count")
        == [(1,)] * 4
    )


def test_maturity_column_is_added_after_hundreds_of_unrecognized_headers(spark, loader):
    extra_headers = ",".join(f"note {number}" for number in range(600))
    for run_id, payload in enumerate(
        [f"Date,{extra_headers}\n03/05/2025,x", "Date,10 Yr\n03/06/2025,4.28"]
    ):
        loader.landing.write(make_feed_files(spark, (run_id, 2025, run_id, payload)))
        loader.load_new_files()
    raw_df = loader.raw.read()
    assert len(raw_df.columns) == 6 + 601
    assert collect_sorted(
        raw_column_profile(raw_df), "column_name", "null_cells", "valid_cells"
    ) == [("t_10_yr", 1, 1)]


def test_reserved_and_colliding_headers_map_to_distinct_columns(spark, tmp_path):
    landing = LandingZone(spark, f"{tmp_path}/landing")
    raw_table = RawTable(spark, f"{tmp_path}/raw")
    landing.write(
        make_feed_files(
            spark, (1, 2025, 1, "Date,1 Mo,Curve Id,_a,_A\n03/06/2025,1,x,y,z")
        )
    )
    raw_table.append(0, landing.read())
    assert raw_table.read_cells().first().cells == {
        "t_1_mo": "1",
        "curve_id": "x",
        "_a": "y",
        "_A": "z",
    }
    cells_by_column = raw_table.read_cells(by_column=True).first().cells
    assert cells_by_column == {
        "t_1_mo": "1",
        "curve_id_": "x",
        "_a": "y",
        "x__5f41": "z",
    }
    assert cells_by_column == raw_table.read().select(*cells_by_column).first().asDict()
    assert collect_sorted(
        to_observations(raw_table.read()), "curve_id", "maturity_label", "yield_pct"
    ) == [(7, "1M", 1.0)]


def test_imported_rows_and_streamed_files_share_a_raw_table(spark, loader):
    for run_id in (0, 1):
        loader.landing.write(
            make_feed_files(spark, (run_id, 2025, run_id, f"Date,1 Mo\nday {run_id},1"))
        )
        loader.load_new_files()
        loader.raw.append_rows(
            loader.raw.read([0]).drop("t_2_mo").withColumnRenamed("t_1_mo", "t_2_mo")
        )
    expected = [
        ("day 0", None, "1"),
        ("day 0", None, "1"),
        ("day 0", "1", None),
        ("day 1", "1", None),
    ]
    assert (
        collect_sorted(loader.raw.read(), "date_text", "t_1_mo", "t_2_mo") == expected
    )


def test_checkpoint_does_not_contain_landing_paths(spark, loader, tmp_path):
    loader.landing.write(make_feed_files(spark, (1, 2025, 1, "Date\na")))
    loader.load_new_files()
    assert collect_sorted(loader.manifest(), "source_file") == [
        ("curve_7/run_1/yields_2025.csv",)
    ]
    assert not any(
        b"yields_2025" in content
        for content in read_folder_contents(tmp_path / "tables/checkpoint").values()
    )


def test_superseded_payloads_are_reported(spark, tmp_path):
    files_df = make_feed_files(
        spark, (1, 2025, 2, "Date\nlater"), (1, 2025, 1, "Date\nearlier")
    )
    with pytest.warns(UserWarning, match="1 payload"):
        assert collect_sorted(get_latest_valid_payloads(files_df), "payload") == [
            ("Date\nlater",)
        ]
    result = ingest(
        make_df(spark, "job_runs", [(1, 7, "dev", None, at_hour(0))]),
        files_df,
        str(tmp_path),
    )
    assert collect_sorted(result.superseded) == [(1, 2025, 1)]
    assert list(read_folder_contents(tmp_path).values()) == [b"Date\nlater"]


def test_to_observations_raises_without_maturity_columns(spark):
    with pytest.raises(ValueError, match="no maturity columns"):
        to_observations(
            make_df(spark, "curve_id bigint, date_text string, t_6_wk string", [])
        )


def test_export_matches_feed_format(spark, tmp_path):
    quotes = [
        (7, DAY, 120.0, 4.28),
        (7, DAY, 1.5, 0.1 + 0.2),
        (7, date(2025, 1, 2), 24.0, -0.00001),
    ]
    export_yearly_csv(make_current_history(spark, quotes), str(tmp_path))
    expected_csv = b"Date,1.5 Mo,2 Yr,10 Yr\n03/06/2025,0.30000000000000004,,4.28\n01/02/2025,,-1.0E-5,\n"
    assert read_folder_contents(tmp_path) == {"curve_7/yields_2025.csv": expected_csv}
    assert collect_sorted(read_export(spark, str(tmp_path)), "yield_pct") == sorted(
        (quote[-1],) for quote in quotes
    )


def test_reexport_removes_stale_yields_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("Date,mine\n1,2")
    export_yearly_csv(
        make_current_history(spark, [(7, DAY, 3.0, 1.0), (8, DAY, 3.0, 2.0)]),
        str(tmp_path),
    )
    export_yearly_csv(make_current_history(spark, [(7, DAY, 3.0, 3.0)]), str(tmp_path))
    assert collect_sorted(
        read_export(spark, str(tmp_path)), "curve_id", "yield_pct"
    ) == [(7, 3.0)]
    assert (tmp_path / "notes.csv").read_text() == "Date,mine\n1,2"
