"""Test WARC round trips, other crawlers' conventions and corrupt archives. All pages and records are synthetic."""

import gzip
from pathlib import Path

import pytest

from curveledger.llm.captures import assemble_captures
from curveledger.llm.warc import list_archives, read_archives, write_archives
from curveledger.llm.warc_records import build_compressed_record, payload_digest
from tests.builders import make_df, at_hour, collect_sorted
from tests.llm.corpora import COLLIDING_COLUMNS, with_colliding_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORDS_SCHEMA = "record_id string, record_type string, concurrent_to array<string>"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (5, "https://a.example/x?y=1#top", WARC_LIKE_PAYLOAD),
    (3, "https://b.example/a b\r\nWARC-Type: forged", WARC_LIKE_PAYLOAD),
    (None, "https://c.example", WARC_LIKE_PAYLOAD),
    (7, None, None),
    (8, "", ""),
    (9, "https://long.example/", "<p>" * 700_000),
    (9, "https://long.example/", "<p>" * 700_000),
]


def test_empty_payload_digest_matches_known_value():
    assert payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_edge_case_pages_round_trip_as_one_capture_each(spark, tmp_path):
    write_archives(
        with_colliding_columns(make_df(spark, PAGES_SCHEMA, EDGE_CASE_PAGES)),
        f"{tmp_path}/a b",
        at_hour(0),
    )
    captures = assemble_captures(
        read_archives(list_archives(spark, f"{tmp_path}/a b"))
    ).collect()
    assert [(len(capture.requests), len(capture.metadata)) for capture in captures] == [
        (1, 1)
    ] * 6
    by_page_id = {
        capture.metadata[0].fields.get("page-id"): capture for capture in captures
    }
    for page_id, _, html in EDGE_CASE_PAGES:
        response = by_page_id[page_id and str(page_id)].response
        payload = (html or "").encode()
        assert (response.payload_bytes, response.payload_digest) == (
            len(payload),
            payload_digest(payload),
        )
        assert (response.payload, response.error) == (
            payload if response.record_type == "response" else b"",
            None,
        )
    duplicate_of = {
        page: capture.metadata[0].fields.get("duplicate-of")
        for page, capture in by_page_id.items()
    }
    assert duplicate_of == {
        "3": None,
        "5": "3",
        None: "3",
        "7": None,
        "8": "7",
        "9": None,
    }
    assert by_page_id["5"].response.refers_to == by_page_id["3"].capture_id
    assert by_page_id["5"].requests[0].start_line == "GET /x?y=1 HTTP/1.1"
    assert (
        by_page_id["3"].response.target_uri
        == "https://b.example/a%20b%0D%0AWARC-Type:%20forged"
    )


def test_small_payloads_are_not_deduplicated_and_output_is_deterministic(
    spark, tmp_path
):
    def write_and_read_bytes(name, rows):
        archives = write_archives(
            make_df(spark, PAGES_SCHEMA, rows),
            f"{tmp_path}/{name}",
            at_hour(0),
            min_revisit_bytes=1,
        )
        return archives, {
            path.name: path.read_bytes() for path in Path(tmp_path, name).iterdir()
        }

    archives, files = write_and_read_bytes("first", EDGE_CASE_PAGES[:5])
    assert write_and_read_bytes("second", EDGE_CASE_PAGES[4::-1])[1] == files
    counts_by_type = dict(
        collect_sorted(
            read_archives(archives, payloads=False).groupBy("record_type").count()
        )
    )
    assert counts_by_type == {
        "warcinfo": len(files),
        "request": 5,
        "metadata": 5,
        "response": 3,
        "revisit": 2,
    }


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    valid_record = build_compressed_record(
        {"WARC-Type": "resource", "warc-record-id": "<a>\r\n\tfolded"}, b"text"
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        valid_record + build_compressed_record({}, bytes(range(256)) * 9)[:-60]
    )
    (tmp_path / "junk.warc").write_bytes(gzip.decompress(valid_record) + b"junk")
    (tmp_path / "wrong.warc.gz").write_bytes(
        build_compressed_record({"WARC-Payload-Digest": "sha1:" + "A" * 32}, b"")
    )
    records_df = read_archives(list_archives(spark, str(tmp_path)))
    records_df = records_df.selectExpr(
        "substring_index(archive, '/', -1) AS file", "record_id", "error IS NULL AS ok"
    )
    assert collect_sorted(records_df) == [
        ("cut.warc.gz", None, False),
        ("cut.warc.gz", "<a> folded", True),
        ("junk.warc", None, False),
        ("junk.warc", "<a> folded", True),
        ("wrong.warc.gz", None, False),
    ]


def test_resolves_links_in_both_directions_and_via_one_intermediate_record(spark):
    records = [
        *[
            ("a", "response", []),
            ("a1", "request", ["a"]),
            ("a3", "metadata", ["a"]),
            ("a2", "metadata", ["a1"]),
        ],
        *[
            ("b1", "request", None),
            ("b", "revisit", ["b1"]),
            ("b2", "metadata", [None, "b1"]),
            ("b1", "request", None),
        ],
        *[
            ("c", "response", None),
            ("d1", "request", ["lost"]),
            ("e1", "metadata", ["c", "b"]),
        ],
        *[("info", "warcinfo", []), (None, "request", ["a"]), ("f", None, ["a"])],
    ]
    captures_df = assemble_captures(
        with_colliding_columns(make_df(spark, RECORDS_SCHEMA, records))
    )
    assert captures_df.select("response.*").columns[3:] == COLLIDING_COLUMNS
    id_exprs = [
        f"{name}.record_id AS {name}" for name in ("response", "requests", "metadata")
    ]
    assert collect_sorted(captures_df.selectExpr("capture_id", *id_exprs)) == [
        ("a", "a", ["a1"], ["a2", "a3"]),
        ("b", "b", ["b1"], ["b2", "e1"]),
        ("c", "c", [], []),
        ("d1", None, ["d1"], []),
    ]


def test_splits_large_capture_across_multiple_rows(spark):
    records_df = make_df(
        spark,
        RECORDS_SCHEMA,
        [("a", "response", []), *((f"m{n}", "metadata", ["a"]) for n in range(500))],
    )
    parts = assemble_captures(records_df, records_per_row=50).collect()
    assert sum(len(part.metadata) for part in parts) == 500
    assert max(len(part.metadata) for part in parts) < 100
    assert [part.part for part in parts if part.response] == [0]


@pytest.mark.parametrize("payloads", [True, False])
def test_empty_input_produces_no_captures(spark, tmp_path, payloads):
    archives = write_archives(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path), at_hour(0)
    )
    assert assemble_captures(read_archives(archives, payloads)).isEmpty()
