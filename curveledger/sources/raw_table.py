"""Raw table that stores every delivered CSV row as strings, with one column per distinct header."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, map_filter, map_from_arrays

from curveledger.functions.headers import deduplicate_column_names
from curveledger.functions.sql_text import identifier
from curveledger.plans import feeds
from curveledger.session import configured, use_small_tasks, get_unset_settings
from curveledger.sources.tables import BatchLog

_LEADING_COLUMNS = {"curve_id": "bigint", "date_text": "string"}
_TRAILING_COLUMNS = {
    "rescued_data": "string",
    "source_file": "string",
    "file_modified_at": "timestamp",
    "ingested_at": "timestamp",
}
_RESERVED_COLUMNS = {*_LEADING_COLUMNS, *_TRAILING_COLUMNS, "batch_id"}

# The JVM does not JIT-compile methods over 8000 bytes. By default, Spark codegen exceeds that at a few dozen columns.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def column_of(name: str) -> str:
    """Map a normalized header name to a column name that is unique even when compared case-insensitively.

    Reserved names get a trailing underscore, and names with characters other than a-z, digits and underscores are
    hex-encoded. Header normalization never produces either form.
    """
    if not re.fullmatch("[a-z0-9_]+", name):
        return f"x__{name.encode().hex()}"
    return f"{name}_" if name in _RESERVED_COLUMNS else name


@dataclass(frozen=True)
class RawTable:
    """An append-only audit table whose schema evolves as new headers appear, with no column limit.

    Each batch's commit metadata lists all headers seen so far, so reads never need to merge file schemas.
    """

    spark: SparkSession
    path: str

    def append(self, stream_batch_id: int, files: DataFrame) -> int:
        """Idempotently append the data rows of a micro-batch of landed files and return the table's batch ID."""
        metadata = self._log().latest_note()
        last_stream_batch_id, table_batch_id = metadata.get("streamed", (-1, -1))
        if stream_batch_id < last_stream_batch_id:
            raise ValueError(
                f"{self.path} is already past batch {stream_batch_id}. Was the stream's checkpoint lost?"
            )
        if stream_batch_id == last_stream_batch_id:
            return table_batch_id
        headers_df = (
            feeds.with_headers(files)
            .select(explode(deduplicate_column_names(col("names"))))
            .distinct()
        )
        headers = sorted(
            {name for (name,) in headers_df.collect()} - {feeds.DATE_COLUMN}
        )
        raw_df = feeds.raw_rows(files, {name: column_of(name) for name in headers})
        with configured(
            raw_df.sparkSession,
            get_unset_settings(raw_df.sparkSession, _WIDE_ROW_SETTINGS),
        ):
            return self._append(
                raw_df, headers, streamed=(stream_batch_id, self._next_batch())
            )

    def append_rows(self, df: DataFrame) -> int:
        """Append already parsed raw rows of complete files, e.g. from another deployment, and return the batch ID."""
        # Use small tasks to keep output files small, since each row expands to about a dozen rows when unpivoted.
        with use_small_tasks(self.spark):
            return self._append(
                df.drop("batch_id"),
                [name for name in df.columns if name not in _RESERVED_COLUMNS],
            )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return self._log().batches()

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the stored rows. Columns missing from a row's source file are null."""
        return self._log(self._names()).read(batch_ids)

    def read_cells(self, by_column: bool = False) -> DataFrame:
        """Read rows in a fixed schema, with non-null values in a ``cells`` map keyed by header or column name."""
        headers = self._names()
        columns = [column_of(name) for name in headers]
        keys = lit(columns if by_column else headers).cast("array<string>")
        cells = map_from_arrays(keys, array(*columns).cast("array<string>"))
        non_null_cells = map_filter(cells, lambda _, cell: cell.isNotNull()).alias(
            "cells"
        )
        return self.read().select(
            "curve_id",
            "source_file",
            "file_modified_at",
            "date_text",
            non_null_cells,
            "rescued_data",
        )

    def _append(self, df: DataFrame, headers: list[str], **progress) -> int:
        batch_id = self._next_batch()
        all_headers = {column_of(name): name for name in [*self._names(), *headers]}
        self._log().append(
            batch_id,
            df,
            **self._log().latest_note()
            | progress
            | {"names": list(all_headers.values())},
        )
        return batch_id

    def _next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def _names(self) -> list[str]:
        return self._log().latest_note().get("names", [])

    def _log(self, headers: Iterable[str] = ()) -> BatchLog:
        dtypes = (
            _LEADING_COLUMNS
            | dict.fromkeys(map(column_of, headers), "string")
            | _TRAILING_COLUMNS
        )
        return BatchLog(
            self.spark,
            self.path,
            ", ".join(f"{identifier(name)} {dtype}" for name, dtype in dtypes.items()),
        )
