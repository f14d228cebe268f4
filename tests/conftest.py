"""Shared fixtures for the Spark session and input tables."""

import os

import pytest
from hypothesis import HealthCheck, Phase, settings

from curveledger.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables

# Each example runs a Spark job, so property tests use a few examples with many keys each and skip shrinking.
settings.register_profile(
    "spark",
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            # Hadoop spawns a process to set each local file's permissions, so checksum and marker files are costly.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


class _DataDirs(dict):
    def __missing__(self, name):
        return os.path.join(os.environ["TEST_DATA_DIR"], {"sample": "sf0.01"}[name])


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory):
    """Return input directories by dataset: "odd" (synthetic edge cases), "empty" and "sample" (resolved lazily)."""
    return _DataDirs(
        odd=write_tables(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )
