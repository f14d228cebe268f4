"""Partitioning, clustering and sort order of the stored tables."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, dayofmonth, lit, month, pmod, xxhash64, year

from curveledger.functions.instants import utc_date
from curveledger.sources import folders
from curveledger.sources.tables import Layout

# The number of curve buckets for tables that are created in this session.
CURVE_BUCKETS_SETTING = "spark.curveledger.curveBuckets"
CURVE_BUCKETS = 4

_BUCKET_MULTIPLIER = 100_000

_DATE_ORDER = ("curve_date", "curve_id")
_DATE_AND_MATURITY_ORDER = ("curve_date", "maturity_months", "curve_id")


def _curve_year() -> Column:
    return year("curve_date")


def _curve_month() -> Column:
    return year("curve_date") * 100 + month("curve_date")


def make_daily_layout(
    timestamp_col: str, partition_col: str, sort_by: tuple[str, ...] = ()
) -> Layout:
    """Build a layout partitioned by the UTC date of ``timestamp_col``, encoded as yyyymmdd (0 for null)."""

    def date_key() -> Column:
        day = utc_date(timestamp_col)
        return coalesce(year(day) * 10_000 + month(day) * 100 + dayofmonth(day), lit(0))

    return Layout(partition_col, date_key, date_key, sort_by)


# Layouts for fully overwritten tables, partitioned by year or by month (yyyymm). Rows are clustered by month and
# sorted so that readers can use Parquet statistics to skip other dates and maturities.
BY_DATE = Layout("curve_year", _curve_year, _curve_month, _DATE_ORDER)
BY_MONTH_AND_MATURITY = Layout(
    "curve_month", _curve_month, _curve_month, _DATE_AND_MATURITY_ORDER
)


@dataclass(frozen=True)
class CurveBuckets:
    """Layouts for incrementally updated tables, with curves hashed into ``count`` buckets.

    A feed file covers one year of one curve, so an update rewrites one year of one bucket. The partition value is
    the year followed by a five-digit bucket ID. Choose ``count`` so that each partition holds about 1 GB.
    """

    count: int

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "CurveBuckets":
        """Load the bucketing for the tables in ``folder``. The first call permanently stores the session's setting."""
        metadata = folders.read_commit_metadata(spark, f"{folder}/_layout")
        if metadata is None:
            metadata = {
                "curve_buckets": int(
                    spark.conf.get(CURVE_BUCKETS_SETTING, str(CURVE_BUCKETS))
                )
            }
            if not 1 <= metadata["curve_buckets"] <= _BUCKET_MULTIPLIER:
                raise ValueError(
                    f"{CURVE_BUCKETS_SETTING} must be from 1 to {_BUCKET_MULTIPLIER}."
                )
            folders.write_note(spark, f"{folder}/_layout", metadata)
        return cls(metadata["curve_buckets"])

    @property
    def by_curve(self) -> Layout:
        """Layout partitioned by bucket, for tables with few rows per curve."""
        return Layout("curve_bucket", self._bucket, self._bucket, ("curve_id",))

    @property
    def by_date(self) -> Layout:
        """Layout partitioned by year and bucket, sorted by date."""
        return Layout("year_bucket", self._year_bucket, self._year_bucket, _DATE_ORDER)

    @property
    def by_date_and_maturity(self) -> Layout:
        """Layout partitioned by year and bucket, sorted by date and maturity."""
        return Layout(
            "year_bucket",
            self._year_bucket,
            self._year_bucket,
            _DATE_AND_MATURITY_ORDER,
        )

    @property
    def as_loaded(self) -> Layout:
        """Layout partitioned by year and bucket with no shuffle or sort order, for logs."""
        return Layout("year_bucket", self._year_bucket)

    @property
    def as_read(self) -> Layout:
        """The ``by_date`` layout without a shuffle, for rows read from a table with the same partitioning."""
        return Layout("year_bucket", self._year_bucket, sort_by=_DATE_ORDER)

    def _bucket(self) -> Column:
        return pmod(xxhash64("curve_id"), lit(self.count))

    def _year_bucket(self) -> Column:
        return _curve_year().cast("bigint") * _BUCKET_MULTIPLIER + self._bucket()


def get_buckets(year_buckets: Iterable[int]) -> set[int]:
    """Extract the bucket IDs from ``year_bucket`` partition values."""
    return {partition % _BUCKET_MULTIPLIER for partition in year_buckets}


def filter_partitions_by_bucket(
    year_buckets: Iterable[int], buckets: Iterable[int]
) -> list[int]:
    """Return the ``year_bucket`` partition values that belong to the given buckets."""
    bucket_ids = set(buckets)
    return [
        partition
        for partition in year_buckets
        if partition % _BUCKET_MULTIPLIER in bucket_ids
    ]


def get_partitions_from_year(
    year_buckets: Iterable[int], affected_partitions: Iterable[int]
) -> list[int]:
    """Return the partitions of each affected bucket, from its earliest affected year onward."""
    min_by_bucket = {
        value % _BUCKET_MULTIPLIER: value
        for value in sorted(affected_partitions, reverse=True)
    }
    return [
        value
        for value in year_buckets
        if value >= min_by_bucket.get(value % _BUCKET_MULTIPLIER, value + 1)
    ]
