"""Detect bad prints by iterative sigma clipping of each day's prices."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sort_array, sqrt, struct

from tickloom.functions import clock
from tickloom.market import MARKET
from tickloom.workspace import broadcast_if_small, checkpoint

# Added to the threshold so that floating-point error flags no outliers on a day of identical prices.
CLIP_TOLERANCE = 1e-6

_DAY_KEYS = ["symbol", "trade_date"]
_OUTLIER_SCHEMA = "symbol string, trade_date date, price double, round_no int"


def find_price_spikes(
    ticks: DataFrame,
    deviations: float = 4.0,
    zone: str = MARKET.zone,
    levels_per_task: int = 50_000,
) -> DataFrame:
    """Return the ticks flagged as outliers by iterative sigma clipping per symbol and day.

    Each iteration removes prices more than ``deviations`` standard deviations from the mean of the
    remaining prices; ``round_no`` is the iteration number. Equal prices are clipped together, so each
    day is first aggregated to distinct price levels. Days with up to ``levels_per_task`` levels are
    clipped to convergence in a single task; larger days use a distributed aggregation per iteration.
    """
    dated_ticks = ticks.where(col("price").isNotNull()).withColumn(
        "trade_date", clock.local_date("ts", zone)
    )
    levels = checkpoint(
        dated_ticks.groupBy(*_DAY_KEYS, "price").agg(F.count("*").alias("weight"))
    )
    large_days = (
        levels.groupBy(*_DAY_KEYS)
        .count()
        .where(col("count") > levels_per_task)
        .select(*_DAY_KEYS)
    )

    outlier_dfs = []
    if not large_days.isEmpty():
        outlier_dfs.extend(
            _clip_distributed(
                levels.join(large_days, _DAY_KEYS, "left_semi"), deviations
            )
        )
        levels = levels.join(large_days, _DAY_KEYS, "left_anti")
    levels_by_day = levels.groupBy(*_DAY_KEYS).agg(
        sort_array(collect_list(struct("price", "weight"))).alias("levels")
    )
    outlier_dfs.append(
        levels_by_day.mapInArrow(partial(_clip_batches, deviations), _OUTLIER_SCHEMA)
    )

    spikes = dated_ticks.join(
        broadcast_if_small(reduce(DataFrame.unionByName, outlier_dfs)),
        [*_DAY_KEYS, "price"],
    )
    return spikes.select("seq", "symbol", "price", "round_no")


def _clip_distributed(levels: DataFrame, deviations: float) -> Iterator[DataFrame]:
    """Yield each iteration's outlier price levels. Days with no outliers are excluded from later iterations."""
    weight = col("weight")
    abs_deviation = F.abs(col("price") - col("mean"))
    for iteration in count(1):
        means = levels.groupBy(*_DAY_KEYS).agg(
            (F.sum(weight * col("price")) / F.sum(weight)).alias("mean")
        )
        stddev = sqrt(F.sum(weight * abs_deviation * abs_deviation) / F.sum(weight))
        thresholds = (
            levels.join(means, _DAY_KEYS)
            .groupBy(*_DAY_KEYS)
            .agg(
                F.max("mean").alias("mean"),
                (deviations * stddev + CLIP_TOLERANCE).alias("limit"),
            )
        )
        is_outlier = (abs_deviation > col("limit")).alias("is_out")
        flagged_levels = checkpoint(
            levels.join(thresholds, _DAY_KEYS).select(*levels.columns, is_outlier)
        )
        outliers = flagged_levels.where("is_out")
        if outliers.isEmpty():
            return
        yield outliers.select(*_DAY_KEYS, "price", lit(iteration).alias("round_no"))
        levels = (
            flagged_levels.where(~col("is_out"))
            .drop("is_out")
            .join(outliers.select(*_DAY_KEYS), _DAY_KEYS, "left_semi")
        )


def _clip_batches(
    deviations: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run vectorised sigma clipping over all days in each batch and yield the outliers."""
    for batch in batches:
        levels = batch["levels"].flatten()
        day_idx = batch["levels"].value_parent_indices().to_numpy()
        price = levels.field("price").to_numpy()
        weight = levels.field("weight").to_numpy()
        for iteration in count(1):
            total_weight = np.bincount(day_idx, weight)[day_idx]
            abs_deviation = np.abs(
                price - np.bincount(day_idx, weight * price)[day_idx] / total_weight
            )
            stddev = np.sqrt(
                np.bincount(day_idx, weight * abs_deviation**2)[day_idx] / total_weight
            )
            is_outlier = abs_deviation > deviations * stddev + CLIP_TOLERANCE
            if not is_outlier.any():
                break
            outliers = (
                batch.select(_DAY_KEYS)
                .take(day_idx[is_outlier])
                .append_column("price", pa.array(price[is_outlier]))
            )
            yield outliers.append_column(
                "round_no", pa.array(np.full(len(outliers), iteration, np.int32))
            )
            active_mask = ~is_outlier & np.isin(day_idx, day_idx[is_outlier])
            day_idx = day_idx[active_mask]
            price = price[active_mask]
            weight = weight[active_mask]
