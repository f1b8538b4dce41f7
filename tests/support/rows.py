"""Helpers to build small DataFrames from literal rows and collect results as Python values."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import BAR_SCHEMA, INPUT_SCHEMAS


def at(time: str, day: int = 5) -> datetime:
    """Return a market-local timestamp in February 2025. The default day, the 5th, is a Wednesday."""
    return datetime.fromisoformat(f"2025-02-{day:02} {time}+05:30")


def minute(number: float) -> datetime:
    """Return the timestamp ``number`` minutes after the market opens on 2025-02-05."""
    return at("09:15") + timedelta(minutes=number)


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from rows using :func:`make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ticks(
    spark: SparkSession, *ticks: tuple[str, float | None, float | None]
) -> DataFrame:
    """Build one symbol's ticks from (local time, price, volume) tuples in arrival order, with ``seq`` starting at 1."""
    rows = [
        (seq, "ACME", at(time), price, volume, at(time))
        for seq, (time, price, volume) in enumerate(ticks, 1)
    ]
    return make_df(spark, "ticks", rows)


def make_bars(
    spark: SparkSession,
    closes: Sequence,
    volumes: Sequence | None = None,
    symbol: str = "ACME",
) -> DataFrame:
    """Build consecutive 1-minute bars for one symbol, with open, high and low equal to the close."""
    pairs = zip(closes, volumes or [1] * len(closes), strict=True)
    rows = [
        (symbol, "1min", minute(index), *[close] * 4, volume)
        for index, (close, volume) in enumerate(pairs)
    ]
    return make_df(spark, BAR_SCHEMA, rows)


def values(df: DataFrame, *columns: str, by: str | None = None) -> list:
    """Collect the columns as row tuples, or as scalars for a single column, sorted by ``by`` if given."""
    table = (df.orderBy(*by.split()) if by else df).select(*columns or ["*"]).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Collect all rows into pandas, with timestamps in UTC regardless of the session time zone."""
    return df.toArrow().to_pandas()
