"""Backfill a streaming job from a stored table in batches, restarting the query between them."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64

from curveledger.streaming.job import StreamJob

NUM_BATCHES = 3


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split into consecutive batches of similar size. Rows with the same non-null ``arrival_col`` share a batch."""
    quantiles = [index / num_batches for index in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(arrival_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for boundary in sorted(set(boundaries or [])):
        yield df.filter(col(arrival_col) <= boundary)
        df = df.filter(col(arrival_col) > boundary)
    yield df


def split_by_group(
    df: DataFrame, keys: Sequence[str], num_batches: int = NUM_BATCHES
) -> Iterator[DataFrame]:
    """Split into batches by the hash of ``keys``, so each group stays in one batch."""
    for index in range(num_batches):
        yield df.filter(pmod(xxhash64(*keys), lit(num_batches)) == index)


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> None:
    """Append each batch to the job's input directory and run the job until it has caught up."""
    input_path = f"{job.folder}/inbox"
    for batch in batches:
        batch.write.parquet(input_path, mode="append")
        job.catch_up(job.spark.readStream.schema(batch.schema).parquet(input_path))
