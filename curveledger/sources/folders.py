"""File system utilities that use the Hadoop FileSystem API, so they work on any storage Spark can read."""

import json
import uuid

from pyspark.sql import SparkSession

# Spark ignores files with a leading underscore, so commit metadata can be stored alongside a table's data files.
COMMIT_METADATA_FILE = "_note.json"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parent directories if they do not exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the ``column=N`` partitions in ``folder``, in ascending order."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    name_parts = (
        status.getPath().getName().partition("=")
        for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(int(value) for name, _, value in name_parts if name == column)


def read_commit_metadata(spark: SparkSession, folder: str) -> dict | None:
    """Return the commit metadata for ``folder``, or None if it has not been committed."""
    filesystem, metadata_path = _resolve(spark, f"{folder}/{COMMIT_METADATA_FILE}")
    if not filesystem.exists(metadata_path):
        return None
    stream = filesystem.open(metadata_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_note(spark: SparkSession, folder: str, note: dict) -> None:
    """Commit a newly written directory by atomically writing ``note`` as its commit metadata."""
    filesystem, temp_path = _resolve(
        spark, f"{folder}/{COMMIT_METADATA_FILE}.{uuid.uuid4().hex}"
    )
    stream = filesystem.create(temp_path)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()
    if not filesystem.rename(
        temp_path, _resolve(spark, f"{folder}/{COMMIT_METADATA_FILE}")[1]
    ):
        raise OSError(f"Could not mark {folder} as complete.")


def get_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for listing many small directories with one task per core instead of one per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
