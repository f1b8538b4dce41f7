"""Joins with no built-in Spark operator. All avoid pairwise row comparisons within a series."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)

from tickloom.operators.series import Series, latest
from tickloom.workspace import get_broadcast_row_limit, is_trivially_broadcastable

MAX_SALTS = 256


def join_as_of(
    series: Series, query_times: DataFrame, values: Sequence[str]
) -> DataFrame:
    """Join each row of ``query_times`` to the ``values`` of the latest series row at or before it.

    ``query_times`` must have the series' keys and its single order column. Both sides are unioned and
    sorted by that column, with series rows first on ties, and the values are forward-filled.
    """
    (time_column,) = series.order
    series_values = series.rows.select(
        *series.piece_keys,
        time_column,
        lit(False).alias("_asks"),
        struct(*values).alias("_answer"),
    )
    combined = (
        series.placed(query_times)
        .withColumn("_asks", lit(True))
        .unionByName(series_values, allowMissingColumns=True)
    )
    matched = replace(series, rows=combined, order=(time_column, "_asks")).running(
        _answer=latest(col("_answer"))
    )
    return matched.rows.where("_asks").select(*query_times.columns, "_answer.*")


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str, spread_by: str
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a much smaller, narrow dimension table.

    The dimension is broadcast if a size check finds it small enough. Otherwise every join key is
    salted with a hash of ``spread_by``, and the dimension is replicated once per salt.
    """
    spark = df.sparkSession
    if is_trivially_broadcastable(
        dimension
    ) or dimension.count() <= get_broadcast_row_limit(spark):
        return df.join(broadcast(dimension), list(keys), how)
    n_salts = min(spark.sparkContext.defaultParallelism, MAX_SALTS)
    salted = df.withColumn("_salt", pmod(F.hash(spread_by), lit(n_salts)))
    replicated_dimension = dimension.withColumn(
        "_salt", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted.join(replicated_dimension, [*keys, "_salt"], how).drop("_salt")


def cross_join_runs(
    df: DataFrame, runs: DataFrame, spread_by: str, max_inline_runs: int = 10_000
) -> DataFrame:
    """Cross join ``df`` with the runs of a schedule, for cases where the Cartesian product is intended.

    Up to ``max_inline_runs`` runs are collected into one array by a scalar subquery. Beyond that, ``df`` is
    sharded by ``spread_by`` and the schedule is replicated per shard, so it need not fit in memory.
    """
    if runs.count() <= max_inline_runs:
        schedule = runs.agg(collect_list(struct(*runs.columns))).scalar()
        return (
            df.withColumn("_runs", schedule)
            .selectExpr("*", "inline(_runs)")
            .drop("_runs")
        )
    n_shards = df.sparkSession.sparkContext.defaultParallelism
    sharded = df.withColumn("_shard", pmod(F.hash(spread_by), lit(n_shards)))
    replicated_runs = runs.withColumn(
        "_shard", explode(sequence(lit(0), lit(n_shards - 1)))
    )
    return sharded.join(replicated_runs, "_shard").drop("_shard")
