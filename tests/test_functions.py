"""Tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime, timezone

from curveledger.functions import csv_text, headers, instants, markup, yields
from tests.builders import evaluate


def assert_maps(spark, func, expected, input_type="string"):
    assert evaluate(spark, func, expected, input_type) == expected


def test_payload_must_start_with_date_header(spark):
    valid = ["Date,1 Mo\n", "\ufeff\ufeffDate", "DateTime,1 Mo"]
    invalid = [None, "", "\ufeff", " Date", "date", '"Date"', "\nDate", "<html>Date"]
    assert_maps(
        spark,
        csv_text.is_feed_payload,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_split_lines_handles_lf_crlf_and_cr(spark):
    assert_maps(
        spark,
        csv_text.split_lines,
        {"a\nb\r\nc\rd": ["a", "b", "c", "d"], "a\n\r": ["a", "", ""]},
    )


def test_fields_are_unquoted_but_not_trimmed(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        '"3,85","say ""no""",""': ["3,85", 'say "no"', ""],
        'a,"cut, off': ["a", "cut, off"],
        'a"b,c': ['a"b', "c"],
    }
    assert_maps(spark, csv_text.split_fields, expected)


def test_split_fields_handles_very_long_quoted_field(spark):
    assert_maps(
        spark,
        csv_text.split_fields,
        {'1,"' + 'x"",' * 200_000 + '"': ["1", 'x",' * 200_000]},
    )


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid = {" 4.25 ": 4.25, "+4.": 4.0, "-.5": -0.5, "42e-1": 4.2}
    invalid = [
        "N/A",
        "3,85",
        "NaN",
        "Infinity",
        "4.2d",
        "0x1p2",
        "\t4",
        "4\n",
        ".",
        "",
        None,
    ]
    assert_maps(spark, csv_text.parse_number, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_only_valid_dates_in_feed_format(spark):
    invalid = [
        "02/29/2025",
        "3/6/2025",
        "2025-03-06",
        " 03/06/2025",
        "03/06/20255",
        "00/01/2025",
        None,
    ]
    assert_maps(
        spark,
        csv_text.parse_date,
        {"02/29/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_headers_are_normalized_to_column_names(spark):
    expected = {
        "\ufeffDate": "date",
        "1 Mo": "t_1_mo",
        "1.5 Month": "t_1_5_month",
        " 10\xa0-YR. ": "t_10_yr",
        "Größe": "gr_e",
        "_As Is": "_As Is",
        "%": "",
    }
    assert_maps(spark, headers.clean_name, expected)


def test_maturity_parsing_matches_between_spark_and_python(spark):
    months_by_column = {
        "t_1_mo": 1.0,
        "t_1_5_month": 1.5,
        "t_2_yr": 24.0,
        "t_30_years": 360.0,
        "t_0_1_yr": 1.2,
        "t_1_2_mo": 1.2,
    }
    non_maturity_columns = dict.fromkeys(
        ["date", "t_6_wk", "t_1_2_3_mo", "t_yr", "x_t_1_mo", "source_file"]
    )
    assert_maps(spark, headers.maturity_months, months_by_column | non_maturity_columns)
    assert (
        headers.get_maturity_columns([*months_by_column, *non_maturity_columns])
        == months_by_column
    )


def test_labels_use_years_only_for_whole_years(spark):
    labels = {
        0.0: "0M",
        1.5: "1.5M",
        3.0: "3M",
        10.0: "10M",
        12.0: "1Y",
        18.0: "18M",
        1200.0: "100Y",
        -12.0: "-12M",
    }
    assert_maps(spark, headers.maturity_label, labels, "double")
    assert {
        months: headers.format_maturity_label(months) for months in labels
    } == labels


def test_maturity_round_trips_through_exported_header(spark):
    def round_trip(months):
        return headers.maturity_months(
            headers.clean_name(headers.maturity_header(months))
        )

    assert_maps(
        spark,
        round_trip,
        {months: months for months in (0.25, 1.5, 3.0, 12.0, 18.0, 600.0)},
        "double",
    )


def test_curve_is_flat_from_zero_to_below_ten_basis_points(spark):
    expected = {
        -0.05: "inverted",
        0.0: "flat",
        0.0999: "flat",
        0.10: "normal",
        None: None,
    }
    assert_maps(spark, yields.curve_shape, expected, "double")


def test_spread_is_rounded_before_classification(spark):
    assert 4.1 - 4.0 < yields.FLAT_THRESHOLD_PCT
    assert_maps(
        spark,
        lambda long_yield: yields.curve_shape(yields.difference(long_yield, 4.0)),
        {4.1: "normal"},
        "double",
    )


def test_dates_are_extracted_in_utc(spark):
    expected = {
        datetime(2024, 12, 31, 23, 59, 59, 999_999, timezone.utc): date(2024, 12, 31),
        datetime(2025, 1, 1, tzinfo=timezone.utc): date(2025, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, timezone.utc): date(1969, 12, 31),
    }
    assert_maps(spark, instants.utc_date, expected, "timestamp")


def test_text_is_escaped_for_markup(spark):
    assert_maps(
        spark, markup.escaped, {'<b a="&">': "&lt;b a=&quot;&amp;&quot;&gt;", None: "–"}
    )
