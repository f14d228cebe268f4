"""Idempotent writes to Parquet tables.

Plain Parquet has no transactions. Every write here overwrites whole directories, so it is safe to retry.
A table supports one writer at a time, and readers may see a partially completed write.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from curveledger.session import use_small_tasks
from curveledger.sources import folders


@dataclass(frozen=True)
class Layout:
    """A table's partition column (``folder``), integer partition value (``number``), clustering and sort order.

    Partition values must be derived from dates or a fixed number of buckets, because writers collect the affected
    values on the driver. Without ``cluster``, rows are written without a shuffle.
    """

    folder: str
    number: Callable[[], Column]
    cluster: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by the clustering key. AQE splits large shuffle partitions and coalesces small ones."""
        if self.cluster is None:
            return rows
        return (
            rows.withColumn("_cluster", self.cluster())
            .hint("rebalance", "_cluster")
            .drop("_cluster")
        )

    def save(self, df: DataFrame, path: str, keep_other_folders: bool = False) -> None:
        """Write sorted, partitioned Parquet, using dynamic overwrite if ``keep_other_folders`` and static otherwise."""
        sorted_df = df.withColumn(self.folder, self.number()).sortWithinPartitions(
            self.folder, *self.sort_by
        )
        writer = sorted_df.write.option(
            "partitionOverwriteMode", "dynamic" if keep_other_folders else "static"
        )
        with use_small_tasks(df.sparkSession):
            writer.parquet(path, mode="overwrite", partitionBy=self.folder)

    def holds(self, partitions: Iterable[int]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return self.number().isin(list(partitions))

    def touched_by(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows`` in ascending order."""
        return sorted(rows.agg(collect_set(self.number())).first()[0])


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def _read(
    spark: SparkSession, schema: StructType | str, base_path: str, paths: list[str]
) -> DataFrame:
    if not paths:
        return empty(spark, schema)
    read_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(read_schema).option("basePath", base_path).parquet(*paths)
    return df.drop(*set(df.columns).difference(read_schema.names))


def _replace(rows: DataFrame, path: str, layout: Layout | None) -> None:
    if layout is None:
        rows.write.parquet(path, mode="overwrite")
    else:
        layout.save(layout.gather(rows), path)


def overwrite_table(
    rows: DataFrame, path: str, layout: Layout | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    _replace(rows, path, layout)
    return _read(rows.sparkSession, rows.schema, path, [path])


@dataclass(frozen=True)
class PartitionedTable:
    """A table updated by overwriting individual partitions. It reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: StructType | str
    layout: Layout

    def partitions(self) -> list[int]:
        """Return the existing partition values."""
        return folders.list_partition_values(self.spark, self.path, self.layout.folder)

    def is_new(self) -> bool:
        """Return whether the table has no partitions and no staged change."""
        return (
            not self.partitions()
            and folders.read_commit_metadata(self.spark, self._staged) is None
        )

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the others."""
        selected = (
            set(self.partitions())
            if partitions is None
            else set(self.partitions()).intersection(partitions)
        )
        paths = [
            f"{self.path}/{self.layout.folder}={partition}"
            for partition in sorted(selected)
        ]
        return _read(self.spark, self.schema, self.path, paths)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        _replace(rows, self.path, self.layout)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``. Use this only for rows that can be recomputed on retry."""
        self.layout.save(self.layout.gather(rows), self.path, keep_other_folders=True)

    def rewrite(
        self,
        change_id: int | str,
        partitions: Iterable[int] | None,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite the given partitions (all if None) with ``transform_fn(existing rows)``, exactly once.

        The output is staged first and republished after an interruption, so ``transform_fn`` never reads partially
        overwritten partitions, and retrying the latest ``change_id`` does not apply it twice. Returns the staged
        rows, which may have more columns than the table and remain readable until the next change.
        """
        self._publish_staged()
        metadata = folders.read_commit_metadata(self.spark, self._staged)
        if metadata is None or metadata["change_id"] != change_id:
            with use_small_tasks(self.spark):
                updated_df = transform_fn(self.read(partitions))
                _replace(self.layout.gather(updated_df), self._staged, None)
            metadata = {"change_id": change_id, "schema": updated_df.schema.jsonValue()}
            folders.write_note(self.spark, self._staged, metadata)
            self._publish_staged()
        return _read(
            self.spark,
            StructType.fromJson(metadata["schema"]),
            self._staged,
            [self._staged],
        )

    def merge(
        self,
        change_id: int | str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` with ``merge_fn(existing rows, changes_df)``."""
        affected_partitions = self.layout.touched_by(changes_df)
        if affected_partitions:
            self.rewrite(
                change_id,
                affected_partitions,
                lambda existing_df: merge_fn(existing_df, changes_df),
            )

    def upsert(
        self, change_id: int | str, changes_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Insert ``changes_df``, replacing existing rows with matching keys."""

        def apply_upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            keys_match = [
                col(f"stored.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
            ]
            return (
                existing_df.alias("stored")
                .join(new_df.alias("new"), keys_match, "left_anti")
                .unionByName(new_df)
            )

        self.merge(change_id, changes_df, apply_upsert)

    @property
    def _staged(self) -> str:
        # Readers ignore directories with a leading underscore. A full overwrite also clears the latest staged change.
        return f"{self.path}/_staged/rows"

    def _publish_staged(self) -> None:
        marker_path = f"{self._staged}/_published"
        if (
            folders.read_commit_metadata(self.spark, self._staged)
            and folders.read_commit_metadata(self.spark, marker_path) is None
        ):
            staged_df = _read(self.spark, self.schema, self._staged, [self._staged])
            self.layout.save(staged_df, self.path, keep_other_folders=True)
            folders.write_note(self.spark, marker_path, {})


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch. A batch is committed and immutable once its metadata is written.

    ``supersede`` compacts earlier batches into one snapshot. They are then skipped by full reads and may be expired.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    layout: Layout | None = None

    def note(self, batch_id: int) -> dict | None:
        """Return a batch's commit metadata, or None if the batch is not committed."""
        return folders.read_commit_metadata(self.spark, self._folder(batch_id))

    def batches(self) -> list[int]:
        """Return the committed batch IDs, ascending. Writes are sequential, so only the latest can be uncommitted."""
        batch_ids = folders.list_partition_values(self.spark, self.path, "batch_id")
        return (
            batch_ids[:-1]
            if batch_ids and self.note(batch_ids[-1]) is None
            else batch_ids
        )

    def latest_note(self) -> dict:
        """Return the metadata of the latest committed batch, or an empty dict if there is none."""
        batch_ids = self.batches()
        return self.note(batch_ids[-1]) if batch_ids else {}

    def partitions(self, batch_id: int) -> list[int]:
        """Return the layout's partition values present in a batch."""
        return folders.list_partition_values(
            self.spark, self._folder(batch_id), self.layout.folder
        )

    def append(self, batch_id: int, rows: DataFrame, **metadata) -> None:
        """Write and commit a batch, unless an earlier attempt already committed it."""
        if any(committed_id > batch_id for committed_id in self.batches()):
            raise ValueError(
                f"{self.path} is already past batch {batch_id}. Was the stream's checkpoint lost?"
            )
        if self.note(batch_id) is None:
            _replace(rows, self._folder(batch_id), self.layout)
            folders.write_note(self.spark, self._folder(batch_id), metadata)

    def supersede(self, last_batch_id: int, rows: DataFrame) -> None:
        """Atomically commit ``rows`` as a snapshot that replaces all batches up to and including ``last_batch_id``."""
        self._bases.append(
            max(self._bases.batches(), default=-1) + 1, rows, through=last_batch_id
        )

    def superseded_through(self) -> int:
        """Return the ID of the last compacted batch, or -1 if there is none."""
        return self._bases.latest_note().get("through", -1)

    def read(
        self,
        batch_ids: Iterable[int] | None = None,
        partitions: Iterable[int] | None = None,
        without: int | None = None,
    ) -> DataFrame:
        """Read the given batches and partitions, or all. Reads of all batches skip ``without`` if it is uncompacted."""
        partition_filter = None if partitions is None else set(partitions)
        if batch_ids is not None:
            return self._read_batches(batch_ids, partition_filter)
        last_compacted = self.superseded_through()
        delta_df = self._read_batches(
            [
                batch
                for batch in self.batches()
                if batch > last_compacted and batch != without
            ],
            partition_filter,
        )
        return (
            delta_df
            if last_compacted < 0
            else self._bases.read(self._bases.batches()[-1:], partition_filter).union(
                delta_df
            )
        )

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.batches()[-1:])

    @property
    def _bases(self) -> "BatchLog":
        return replace(self, path=f"{self.path}/_superseding")

    def _read_batches(
        self, batch_ids: Iterable[int], partition_filter: set[int] | None
    ) -> DataFrame:
        if self.layout is None:
            paths = [self._folder(batch_id) for batch_id in batch_ids]
        else:
            paths = [
                f"{self._folder(batch_id)}/{self.layout.folder}={partition}"
                for batch_id in batch_ids
                for partition in self.partitions(batch_id)
                if partition_filter is None or partition in partition_filter
            ]
        return _read(self.spark, self.schema, self.path, paths)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"
