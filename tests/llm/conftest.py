"""Spark session fixtures for the corpus tests."""

import pytest
from pyspark.sql import SparkSession

from tickloom.operators.series import PIECE_ROWS_SETTING
from tickloom.workspace import BROADCAST_ROWS_SETTING


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Session with low chunking and broadcast thresholds, forcing large-corpus query plans on small inputs."""
    session = spark.newSession()
    session.conf.set(PIECE_ROWS_SETTING, 7)
    session.conf.set(BROADCAST_ROWS_SETTING, 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request: pytest.FixtureRequest) -> SparkSession:
    """Run the test with both the default and the low-threshold session to cover both query plans."""
    return request.getfixturevalue(request.param)
