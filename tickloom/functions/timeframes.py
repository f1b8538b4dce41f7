"""Lookups over a small list of timeframes, inlined in the query plan as literals to avoid a join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from tickloom.market import Timeframe


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return coalesce(
        *(when(key == map_key, lit(value)) for map_key, value in mapping.items())
    )


def timeframe_minutes(timeframes: Sequence[Timeframe]) -> Column:
    """Return the duration in minutes of the row's ``timeframe``."""
    return map_lookup(col("timeframe"), {tf.label: tf.minutes for tf in timeframes})


def timeframe_interval_name(timeframes: Sequence[Timeframe]) -> Column:
    """Return the candle API interval name for the row's ``timeframe``."""
    return map_lookup(
        col("timeframe"), {tf.label: tf.interval_name for tf in timeframes}
    )


def explode_timeframes(df: DataFrame, timeframes: Sequence[Timeframe]) -> DataFrame:
    """Repeat every row for each timeframe, adding ``timeframe`` and ``bar_minutes``."""
    timeframe_structs = [
        struct(lit(tf.label).alias("timeframe"), lit(tf.minutes).alias("bar_minutes"))
        for tf in timeframes
    ]
    return df.select("*", inline(array(*timeframe_structs)))
