"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support.odd_market import write_tables
from tickloom.operators.series import PIECE_ROWS_SETTING
from tickloom.session import build_session, local_settings
from tickloom.sources.table import COMPACT_EVERY_SETTING
from tickloom.workspace import SHARED_FOLDER_SETTING


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Session with two attempts per task. Tiny Arrow batches and a DST time zone expose code that depends on them."""
    session = build_session(
        {
            **local_settings(cores=3),
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(SHARED_FOLDER_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Directory containing the sample tables at each scale factor. Tests on generated tables do not need it."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("odd")
    write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables_dir = tmp_path_factory.mktemp("empty")
    write_tables(tables_dir, empty=True)
    return str(tables_dir)


@pytest.fixture
def short_pieces(spark: SparkSession) -> Iterator[None]:
    """Lower the chunk size so that short series are split; in production only the longest are."""
    spark.conf.set(PIECE_ROWS_SETTING, 9)
    yield
    spark.conf.unset(PIECE_ROWS_SETTING)


@pytest.fixture
def frequent_compaction(spark: SparkSession) -> Iterator[None]:
    """Compact the files of earlier micro-batches on every third micro-batch."""
    spark.conf.set(COMPACT_EVERY_SETTING, 3)
    yield
    spark.conf.unset(COMPACT_EVERY_SETTING)
