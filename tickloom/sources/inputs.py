"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.numbers import finite_or_null
from tickloom.market import Timeframe
from tickloom.schemas import INPUT_SCHEMAS

# Timeframes become literals in query plans, which is reasonable only for a short list.
MAX_TIMEFRAMES = 64

# With the default maxFileAge, Spark would skip a moved-in file modified over a week before the newest one.
_MAX_FILE_AGE = "36500d"


def read_input(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the files at ``path`` with the schema of the named input table."""
    return _nan_to_null(
        spark.read.schema(INPUT_SCHEMAS[table]).format(file_format).load(path),
        file_format,
    )


def read_input_stream(
    spark: SparkSession, table: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream the named input table from a landing folder.

    Each micro-batch reads all available files, so a backlog is ordered by record ID rather than by file.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).format(file_format)
    return _nan_to_null(
        reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).load(path),
        file_format,
    )


def _nan_to_null(df: DataFrame, file_format: str) -> DataFrame:
    """Replace non-finite doubles from text formats with null, which this library uses for all missing numbers."""
    if file_format == "parquet":
        return df
    return df.withColumns(
        {
            name: finite_or_null(col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return read_input(spark, table, f"{data_dir}/{table}.parquet")


def load_timeframes(spark: SparkSession, data_dir: str) -> list[Timeframe]:
    """Load the ``timeframes`` table as a list sorted by ascending duration."""
    rows = load(spark, data_dir, "timeframes").take(MAX_TIMEFRAMES + 1)
    if not 1 <= len(rows) <= MAX_TIMEFRAMES:
        raise ValueError(f"the timeframes table must have 1 to {MAX_TIMEFRAMES} rows")
    return sorted((Timeframe(*row) for row in rows), key=lambda tf: tf.minutes)
