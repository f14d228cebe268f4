"""Tests that file ingestion stays efficient when schema evolution has made the raw table wide."""

from pyspark.sql import DataFrameWriter

from curveledger.plans.feeds import raw_rows
from curveledger.session import materialize
from curveledger.sources.raw_table import RawTable
from tests.builders import make_df, at_hour, get_physical_plan, collect_sorted

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def make_landed_file(spark):
    """Build a synthetic landed file with one data row."""
    schema = "curve_id bigint, source_file string, file_modified_at timestamp, payload string"
    return materialize(
        make_df(
            spark,
            schema,
            [(1, "a", at_hour(0), 'Date,"2 Yr",3 Mo\n03/06/2025,4.1,4.3')],
        ),
        "files",
    )


def test_header_normalization_is_not_repeated_per_column(spark):
    raw_df = raw_rows(
        make_landed_file(spark), {name: name for name in ("t_3_mo", "t_1_yr", "t_2_yr")}
    )
    (lookup_line,) = [
        line
        for line in get_physical_plan(raw_df).splitlines()
        if "array_position(" in line
    ]
    assert "translate(" not in lookup_line
    assert collect_sorted(raw_df, "t_3_mo", "t_1_yr", "t_2_yr") == [
        ("4.3", None, "4.1")
    ]


def test_raw_write_caps_codegen_method_size_at_jit_limit(spark, tmp_path, monkeypatch):
    files = make_landed_file(spark)
    limits = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    RawTable(spark, str(tmp_path)).append(0, files)
    assert limits == ["8000"]
    assert spark.conf.get(METHOD_LIMIT_SETTING, None) is None
