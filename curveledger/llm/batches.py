"""Task-side Arrow batch utilities: size-bounded slicing, iteration over complete groups, and record serialization."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curveledger.llm.text import to_binary_column, from_binary_column, is_run_start

# Vectorized operations use tens of times a slice's text size in memory, and are fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 20

RECORD_BLOB_SCHEMA = "destination bigint, records binary"


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` bytes of ``column``, not counting each slice's first row."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_bounds(np.cumsum(lengths, dtype=np.int64) // max_bytes)
        ):
            yield batch.slice(start, end - start)


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.Table]:
    """Rebatch rows sorted by an integer key into tables that never split a group. Group size must be bounded.

    Unlike ``applyInArrow``, this yields thousands of small groups at a time.
    """
    pending_batches = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = find_run_bounds(batch[key].to_numpy())[-2]
        if last_group_start or (
            pending_batches and pending_batches[0][key][0] != batch[key][0]
        ):
            yield pa.Table.from_batches(
                [*pending_batches, batch.slice(0, last_group_start)]
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_group_start))
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def build_record_array(
    dtype: np.dtype, count: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """Build a structured array of ``count`` fixed-width records with the given field values."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_records(records: np.ndarray, destinations: np.ndarray) -> pa.Table:
    """Serialize records into one ``RECORD_BLOB_SCHEMA`` row per destination, avoiding per-row overhead for tiny records."""
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    destinations = destinations[order].astype(np.int64)
    bounds = find_run_bounds(destinations)
    return pa.table(
        {
            "destination": destinations[bounds[:-1]],
            "records": to_binary_column(records.take(order), bounds),
        }
    )


def deserialize_records(blobs: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize all record blobs into a single array."""
    return from_binary_column(blobs["records"], dtype)[0]
