"""Write pages to WARC archives as request, response and metadata records, and read the records back.

Executors stream the files directly, so an archive never has to fit in memory. ``captures`` joins the records of
each transaction back together.
"""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    md5,
    sha2,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from curveledger.llm.frames import (
    hash_partition_id,
    materialize_with_metrics,
    compute_num_partitions,
)
from curveledger.llm.warc_records import (
    RECORD_SCHEMA,
    build_compressed_record,
    format_fields,
    payload_digest,
    read_records,
)
from curveledger.session import materialize
from curveledger.sources import stores

ARCHIVE_BYTES = 16 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH = re.compile(r"(?:[^:/?#]+://([^/?#]*))?([^#]*)")

# Approximate size of a page's three records, excluding the payload.
_HEADER_BYTES = 1000
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder; return each archive's ``path`` and ``pages``.

    Each page is written as a response record with concurrent request and metadata records. The metadata holds its
    ``page-id``. Payloads of at least ``min_revisit_bytes`` are deduplicated: only the page with the smallest id gets
    a response. Its duplicates get a revisit record, with that id in the ``duplicate-of`` metadata field.

    A null ``html`` is written as empty and a null ``url`` as ``about:blank``; control characters in a URL are
    percent-encoded. A null id sorts last and its field is omitted. Rows identical in all three columns are written
    once, and other columns are ignored. Empty input produces no files. File names and contents are deterministic
    and writes are atomic, so tasks are safe to retry.
    """
    root = stores.create_shared_root(pages.sparkSession, folder)
    date = f"{fetched_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = pages.select(
        col("page_id").cast("bigint"),
        coalesce("url", lit("about:blank")).alias("url"),
        payload,
    )
    pages = pages.withColumn(
        "key", md5(to_json(struct("page_id", "url", xxhash64("payload").alias("hash"))))
    )

    digests = pages.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    ).drop("payload")
    digests, metrics = materialize_with_metrics(
        digests, "page-digests", size=F.sum(col("size") + _HEADER_BYTES)
    )
    archive_id = hash_partition_id(
        compute_num_partitions(pages, metrics["size"] or 0, archive_bytes), "key"
    )

    def write_archive(
        key: tuple, archive_pages: pa.Table, revisits: pa.Table
    ) -> pa.Table:
        originals = dict(
            zip(revisits["key"].to_pylist(), revisits["original"].to_pylist())
        )
        filename = f"pages-{key[0].as_py():07d}.warc.gz"
        unique_pages = {page["key"]: page for page in archive_pages.to_pylist()}
        filesystem, base_path = stores.open_filesystem(root)
        with stores.new_file(filesystem, f"{base_path}/{filename}") as stream:
            stream.write(_build_warcinfo_record(filename, date))
            for page_key in sorted(unique_pages):
                stream.write(
                    _build_capture_records(
                        unique_pages[page_key], originals.get(page_key), date
                    )
                )
        return pa.table({"path": [f"{root}/{filename}"], "pages": [len(unique_pages)]})

    revisits = _find_revisits(
        digests.where(col("size") >= min_revisit_bytes)
    ).withColumn("archive", archive_id)
    by_archive = (
        pages.withColumn("archive", archive_id)
        .groupBy("archive")
        .cogroup(revisits.groupBy("archive"))
    )
    return materialize(
        by_archive.applyInArrow(write_archive, "path string, pages bigint"), "archives"
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file under ``folder``."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archive at each ``path`` into one row per record, omitting ``payload`` if ``payloads`` is false.

    ``fields`` holds the HTTP headers, or the named fields of a metadata record, with lowercased names.
    ``payload_bytes`` and ``payload_digest`` are computed from the payload, except for revisit records, which declare
    the values of the original payload. ``error`` reports a digest mismatch. A corrupt archive yields the records
    before the corruption, followed by one row with only an ``error``.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["path"].drop_null().to_pylist()
        ):
            filesystem, file_path = stores.open_filesystem(path)
            with filesystem.open_input_stream(file_path, compression=None) as stream:
                for record in read_records(stream, path):
                    records.append(record)
                    buffered_bytes += len(record.get("payload", b"")) + _HEADER_BYTES
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    # Path rows are tiny but expensive to process, so repartition them evenly and prevent size-based coalescing.
    num_partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("path")
        .repartition(num_partitions)
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the ``key`` of each page that duplicates an earlier page's payload, along with that ``original``."""
    page = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url", "key")
    originals = digests.groupBy("digest").agg(
        F.min(page).alias("original"), count("key").alias("pages")
    )
    # Materializing gives each side of the join its own shuffle, so adaptive execution can split a skewed digest.
    duplicated = materialize(originals.where("pages > 1"), "repeated-payloads")
    return (
        digests.join(duplicated, "digest")
        .where("key != original.key")
        .select("key", "original")
    )


def _record_id(key: str, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind}:{key}')}>"


def _build_record(
    record_type: str, record_id: str, headers: dict, content_type: str, block: bytes
) -> bytes:
    all_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **headers,
        "Content-Type": content_type,
    }
    return build_compressed_record(all_headers, block)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {"WARC-Date": date, "WARC-Filename": filename}
    block = format_fields({"format": "WARC File Format 1.1"})
    return _build_record(
        "warcinfo",
        _record_id(filename + date, "warcinfo"),
        headers,
        "application/warc-fields",
        block,
    )


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)


def _build_capture_records(page: dict, original: dict | None, date: str) -> bytes:
    key = page["key"] + date
    uri = _escape_uri(page["url"])
    payload = page["payload"]
    capture_id = _record_id(key, "capture")
    common_headers = {"WARC-Date": date, "WARC-Target-URI": uri}
    host, path = _HOST_AND_PATH.match(uri).groups()
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host or ''}\r\n\r\n".encode()
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    metadata = format_fields(
        {"page-id": page["page_id"], "duplicate-of": original and original["page_id"]}
    )

    headers = common_headers | {
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["key"] + date, "capture"),
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    record_type, body = ("revisit", b"") if original else ("response", payload)
    concurrent_headers = common_headers | {"WARC-Concurrent-To": capture_id}
    return (
        _build_record(
            "request",
            _record_id(key, "request"),
            concurrent_headers,
            "application/http; msgtype=request",
            request,
        )
        + _build_record(
            record_type,
            capture_id,
            headers,
            "application/http; msgtype=response",
            response.encode() + body,
        )
        + _build_record(
            "metadata",
            _record_id(key, "metadata"),
            concurrent_headers,
            "application/warc-fields",
            metadata,
        )
    )
