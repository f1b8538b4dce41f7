"""Feed monitoring with mergeable sketches: each task shuffles one summary per group instead of raw rows."""

from collections.abc import Mapping, Sequence
from math import ceil, gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from tickloom.functions import clock
from tickloom.market import MARKET
from tickloom.operators.indicators import with_rsi
from tickloom.operators.series import Series
from tickloom.operators.signals import round_rsi
from tickloom.schemas import SERIES_KEY

# A quantile's rank error is at most about 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 2000

# 2^14 HyperLogLog registers give distinct counts a standard error under 1%.
DISTINCT_LOG_REGISTERS = 14

# With this many counters, a frequent-items sketch's count error is under 0.04% of its input rows.
MAX_TRACKED_SYMBOLS = 10_000


def _quantiles(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(value, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_latency_quantiles(ticks: DataFrame) -> DataFrame:
    """Estimate each symbol's median and tail latency from exchange to ingestion, in milliseconds."""
    latency_ms = clock.micros_between("ts", "ingest_ts") / 1000
    quantiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    return ticks.groupBy("symbol").agg(
        count("*").alias("n_ticks"), *_quantiles(latency_ms, quantiles)
    )


def estimate_rsi_quantiles(bars: DataFrame, zone: str = MARKET.zone) -> DataFrame:
    """Estimate the 5th, 50th and 95th RSI percentiles across all symbols, per timeframe and day."""
    series = Series.of(
        bars.select(*SERIES_KEY, "bar_ts", "close"), SERIES_KEY, ["bar_ts"]
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return (
        with_rsi(series)
        .rows.where(col("rsi").isNotNull())
        .groupBy("timeframe", clock.local_date("bar_ts", zone).alias("trade_date"))
        .agg(count("*").alias("n_values"), *_quantiles(round_rsi("rsi"), quantiles))
    )


def estimate_active_symbols(
    ticks: DataFrame, lengths: Sequence[int], zone: str = MARKET.zone
) -> DataFrame:
    """Count ticks and estimate distinct symbols per tumbling window, aligned to local midnight.

    ``lengths`` are window sizes in minutes. Ticks are sketched once into base buckets sized to the
    greatest common divisor of the lengths, and each window merges those sketches.
    """
    base_bucket = clock.local_bucket_start("ts", gcd(*lengths), zone).alias("start")
    # Hash symbols first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), DISTINCT_LOG_REGISTERS)
    return (
        ticks.groupBy(base_bucket)
        .agg(count("*").alias("n_ticks"), sketch.alias("symbols"))
        .withColumn("window_minutes", explode(lit(sorted(set(lengths)))))
        .withColumn(
            "window_start",
            clock.local_bucket_start("start", col("window_minutes"), zone),
        )
        .groupBy("window_minutes", "window_start")
        .agg(
            F.sum("n_ticks").alias("n_ticks"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("n_symbols"),
        )
    )


def find_heavy_hitters(
    ticks: DataFrame, share: float = 0.01, zone: str = MARKET.zone
) -> DataFrame:
    """Return every symbol with at least ``share`` of a day's ticks; symbols just below it may also appear."""
    threshold = share - 4 / MAX_TRACKED_SYMBOLS
    if threshold * MAX_TRACKED_SYMBOLS < 2:
        raise ValueError(
            f"a share of {share} is too small for a sketch of {MAX_TRACKED_SYMBOLS} counters"
        )
    top_symbols = call_function(
        "approx_top_k",
        col("symbol"),
        lit(ceil(2 / threshold)),
        lit(MAX_TRACKED_SYMBOLS),
    )
    return (
        ticks.groupBy(clock.local_date("ts", zone).alias("trade_date"))
        .agg(count("*").alias("day_ticks"), top_symbols.alias("leaders"))
        .select("trade_date", "day_ticks", inline("leaders").alias("symbol", "n_ticks"))
        .where(col("n_ticks") >= threshold * col("day_ticks"))
        .select("trade_date", "symbol", "day_ticks", "n_ticks")
    )
