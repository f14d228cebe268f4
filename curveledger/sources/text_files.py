"""Distributed listing, reading and writing of whole text files, with one row per file.

Spark's built-in writers generate file names and append a newline to every row. Landing files need an exact path,
content and modification time, so executors write them directly. Executors also list and read them, because Spark's
readers collect every path on the driver.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from curveledger.session import spread
from curveledger.sources import folders, stores, tables

_LISTING_SCHEMA = "path string, file_modified_at timestamp"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "file_modified_at": pa.timestamp("us", "UTC")}
)

_FILES_PER_BATCH = 256


def list_csv_files(
    spark: SparkSession, folder: str, subfolders: DataFrame | None = None
) -> DataFrame:
    """List the relative ``path`` and millisecond-precision ``file_modified_at`` of CSVs in ``folder``'s subdirectories.

    ``subfolders`` is an optional single-column DataFrame of subdirectories to search. Hidden and empty files are
    skipped because they may be partially written. Returns an empty DataFrame if ``folder`` does not exist.
    """
    if not folders.exists(spark, folder):
        return tables.empty(spark, _LISTING_SCHEMA)
    root = folders.qualify_path(spark, folder)

    def list_subfolders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = stores.open_filesystem(root)
        for _ in batches:
            names = [
                entry.base_name
                for entry in filesystem.get_file_info(fs.FileSelector(base_path))
                if not entry.is_file
            ]
            yield pa.record_batch({"name": pa.array(names, pa.string())})

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = stores.open_filesystem(root)
        names = (name for batch in batches for name in batch["name"].to_pylist())
        csv_files = (
            file
            for name in names
            for file in _iter_csv_files(filesystem, base_path, name)
        )
        while chunk := list(islice(csv_files, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _LISTING_ARROW_SCHEMA)

    if subfolders is None:
        subfolders = spark.range(1, numPartitions=1).mapInArrow(
            list_subfolders, "name string"
        )
    return (
        spread(subfolders.toDF("name"), "name")
        .distinct()
        .mapInArrow(list_files, _LISTING_SCHEMA)
    )


def _iter_csv_files(
    filesystem: fs.FileSystem, base_path: str, subfolder: str
) -> Iterator[dict]:
    for entry in filesystem.get_file_info(
        fs.FileSelector(
            f"{base_path}/{subfolder}", allow_not_found=True, recursive=True
        )
    ):
        path = entry.path.removeprefix(f"{base_path}/")
        is_hidden = any(part.startswith((".", "_")) for part in path.split("/"))
        if entry.is_file and entry.size and path.endswith(".csv") and not is_hidden:
            yield {"path": path, "file_modified_at": entry.mtime_ns // 1_000_000 * 1000}


def with_payloads(files: DataFrame, folder: str, path: str) -> DataFrame:
    """Add each file's text as ``payload``. ``path`` names the column of paths relative to ``folder``."""
    root = folders.qualify_path(files.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filesystem, base_path = stores.open_filesystem(root)
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                contents = [
                    _read_bytes(filesystem, f"{base_path}/{rel_path}")
                    for rel_path in chunk[path].to_pylist()
                ]
                yield chunk.append_column("payload", pa.array(contents, pa.binary()))

    schema = files.withColumn("payload", lit(None).cast("binary")).schema
    return (
        spread(files, path)
        .mapInArrow(read_partition, schema)
        .withColumn("payload", col("payload").cast("string"))
    )


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_file(path) as file:
        return file.read()


def can_set_file_times(spark: SparkSession, folder: str) -> bool:
    """Return whether modification times can be set under ``folder`` (mounted file systems only, not object stores)."""
    return folders.qualify_path(spark, folder).startswith(stores.LOCAL_SCHEME)


def write_files(
    rows: DataFrame, folder: str, path: str, text: str, mtime_col: str
) -> DataFrame:
    """Lazily write each non-null ``text`` as UTF-8 to its relative ``path`` when the result is evaluated.

    The result replaces the text column with ``bytes_written``. Each file write is atomic and idempotent, so tasks
    are safe to retry.
    """
    root = stores.create_shared_root(rows.sparkSession, folder)
    with_size_df = rows.withColumn("bytes_written", octet_length(text).cast("bigint"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = stores.open_filesystem(root)
        for batch in batches:
            files = zip(
                batch[path],
                batch[text].cast(pa.large_binary()),
                batch[mtime_col].cast(pa.int64()),
            )
            for rel_path, content, mtime_micros in files:
                if content.is_valid:
                    with stores.new_file(
                        filesystem,
                        f"{base_path}/{rel_path.as_py()}",
                        mtime_micros.as_py(),
                    ) as stream:
                        stream.write(content.as_buffer())
            yield batch.drop_columns([text])

    return with_size_df.mapInArrow(write_partition, with_size_df.drop(text).schema)
