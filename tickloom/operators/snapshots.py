"""Point-in-time indicator snapshots, computed without look-ahead."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    struct,
    when,
)

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.functions.timeframes import timeframe_minutes
from tickloom.market import BUFFER_TICKS, TIMEFRAMES, Timeframe
from tickloom.operators.bars import (
    aggregate_by_bucket,
    closes,
    multi_ohlcv,
    ohlcv,
    filter_priced_bars,
    aggregate_by_timeframe,
)
from tickloom.operators.indicators import (
    BATCH_RULES,
    LIVE_RULES,
    IndicatorRules,
    enrich_series,
    gain,
    indicators_from_state,
    with_indicator_state,
)
from tickloom.operators.joins import cross_join_runs, join_as_of
from tickloom.operators.series import Series, latest
from tickloom.operators.ticks import get_latest_ticks, filter_priced_ticks
from tickloom.schemas import BAR_KEY, SERIES_KEY
from tickloom.workspace import broadcast_if_small, checkpoint


def _build_bar_series(
    bars: DataFrame,
    ticks: DataFrame,
    timeframes: Sequence[Timeframe],
    **extra_keys: list[str],
) -> Series:
    """Build series of rolled-up bars, also keyed by ``extra_keys`` and split like each symbol's finest bars."""
    finest = Series.of(
        closes(ticks, min(timeframe.minutes for timeframe in timeframes)),
        ["symbol"],
        ["bar_ts"],
        stored=True,
    )
    return finest.cut_alike(
        bars, timeframe=[timeframe.label for timeframe in timeframes], **extra_keys
    )


def _with_prior_state(series: Series, rules: IndicatorRules) -> Series:
    """Add the indicator state of the preceding bars to each bar; ``close`` becomes the previous close."""
    lagged = series.previous(close=col("close"), volume=col("volume"))
    return with_indicator_state(lagged, replace(rules, period=rules.period - 1))


def _advance_state(
    prior_state: DataFrame, price: Column, volume: Column, rules: IndicatorRules
) -> DataFrame:
    """Update the prior indicator state with the current bar's ``price`` and ``volume`` so far."""
    delta = price - col("close")
    has_full_window = col("bar_no") >= rules.period
    emas = {
        name: coalesce(col(name) + (price - col(name)) * (2 / (span + 1)), price)
        for name, span in rules.emas.items()
    }
    return prior_state.withColumns(
        {
            **emas,
            "close": price,
            "volume": volume,
            "rises": when(has_full_window, col("rises") + gain(delta)),
            "falls": when(has_full_window, col("falls") + gain(-delta)),
            "turnover": zero_if_null("turnover") + price * volume,
            "traded": zero_if_null("traded") + volume,
        }
    )


def snapshot_at_bar_open(
    ticks: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    rules: IndicatorRules = LIVE_RULES,
) -> DataFrame:
    """Return each bar's first tick, with indicators computed from that tick and the earlier completed bars."""
    bars = aggregate_by_timeframe(filter_priced_ticks(ticks), timeframes)
    bars = bars.select(*BAR_KEY, "open", "open_volume", "close", "volume")
    prior_state = _with_prior_state(
        _build_bar_series(bars, ticks, timeframes), rules
    ).rows
    open_state = _advance_state(prior_state, col("open"), col("open_volume"), rules)
    return open_state.select(
        *BAR_KEY, col("open").alias("price"), "volume", *indicators_from_state(rules)
    )


def snapshot_as_of_runs(
    ticks: DataFrame,
    runs: DataFrame,
    minutes: int = 1,
    rules: IndicatorRules = LIVE_RULES,
) -> DataFrame:
    """Return the latest bar and its indicators per run and symbol, using ticks up to the run's ``as_of``.

    The history is computed once for all runs. Only the bar still open at ``as_of`` is rebuilt from
    its ticks and applied to the prior state.
    """
    runs = runs.select(
        "run_id", "as_of", clock.bucket_start("as_of", minutes).alias("_bucket")
    )
    run_ticks = ticks.withColumn("_bucket", clock.bucket_start("ts", minutes)).join(
        runs, "_bucket"
    )
    partial_bars = filter_priced_bars(
        aggregate_by_bucket(
            run_ticks.where(col("ts") <= col("as_of")), minutes, ["run_id", "symbol"]
        )
    ).select("run_id", "symbol", struct("bar_ts", "close", "volume").alias("_so_far"))
    bars = checkpoint(
        ohlcv(ticks, minutes).select("symbol", "bar_ts", "close", "volume")
    )

    # If the run's bucket has no price yet, use the previous bucket for the as-of lookup.
    bar_ts = clock.add_minutes(
        "_bucket", when(col("_so_far").isNull(), -minutes).otherwise(0)
    )
    lookups = (
        cross_join_runs(bars.select("symbol").distinct(), runs, spread_by="symbol")
        .join(partial_bars, ["run_id", "symbol"], "left")
        .select("run_id", "symbol", bar_ts.alias("bar_ts"), "_so_far")
    )

    series = Series.of(bars, ["symbol"], ["bar_ts"], stored=True)
    prior_state = _with_prior_state(
        series.with_columns(_whole=struct("bar_ts", "close", "volume")), rules
    )
    joined = join_as_of(
        prior_state, lookups, ["_whole", "close", "rises", "falls", *rules.totals]
    )
    last_bar = coalesce("_so_far", "_whole")
    return _advance_state(
        joined.where(col("bar_no").isNotNull()),
        last_bar["close"],
        last_bar["volume"],
        rules,
    ).select(
        "run_id",
        "symbol",
        last_bar["bar_ts"].alias("bar_ts"),
        col("bar_no").alias("n_bars"),
        "close",
        *indicators_from_state(rules),
    )


def compare_buffer_with_history(
    ticks: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    capacity: int = BUFFER_TICKS,
    rules: IndicatorRules = LIVE_RULES,
) -> DataFrame:
    """Compute each series' latest indicators from all its priced ticks and from only the last ``capacity``.

    If all of a symbol's ticks fit in the buffer, the indicators are computed once and used for both.
    """
    priced_ticks = filter_priced_ticks(ticks)
    last_evicted = get_latest_ticks(
        priced_ticks.select("symbol", "seq"), capacity + 1
    ).where(col("recency") > capacity)
    with_cutoff = priced_ticks.join(
        broadcast_if_small(last_evicted.selectExpr("symbol", "seq AS evicted")),
        "symbol",
        "left",
    )
    bases = (
        when(col("seq") > col("evicted"), lit(["full", "buffer"]))
        .when(col("evicted").isNotNull(), lit(["full"]))
        .otherwise(lit(["both"]))
    )
    keys = (*SERIES_KEY, "basis")
    bars = multi_ohlcv(
        with_cutoff.withColumn("basis", explode(bases)), timeframes, ["symbol", "basis"]
    )
    bars = bars.select(*keys, "bar_ts", "close", "volume")
    series = _build_bar_series(
        bars, ticks, timeframes, basis=["full", "buffer", "both"]
    )
    last_bars = (
        enrich_series(series, rules)
        .rows.groupBy(*keys)
        .agg(
            count("*").alias("n_bars"),
            F.max("bar_ts").alias("bar_ts"),
            *(max_by(name, "bar_ts").alias(name) for name in rules.names),
        )
    )
    output_bases = when(col("basis") == "both", lit(["full", "buffer"])).otherwise(
        array("basis")
    )
    return last_bars.withColumn("basis", explode(output_bases))


def join_last_closed_bar(
    ticks: DataFrame, minutes: int, rules: IndicatorRules = BATCH_RULES
) -> DataFrame:
    """Join each tick to the start time and indicators of its symbol's last closed bar as of that tick.

    All ticks in a bucket match the same bar, so the as-of lookup runs per bucket, followed by an equi-join.
    This distributes a skewed symbol across its buckets and avoids sorting the ticks.
    """
    buckets = checkpoint(
        aggregate_by_bucket(ticks, minutes).select(
            "symbol", "bar_ts", "close", "volume"
        )
    )
    bars = Series.of(filter_priced_bars(buckets), ["symbol"], ["bar_ts"], stored=True)
    series = enrich_series(bars, rules).with_columns(_found=col("bar_ts"))
    lookups = buckets.select(
        "symbol", clock.add_minutes("bar_ts", -minutes).alias("bar_ts")
    )
    keyed_ticks = ticks.withColumn(
        "bar_ts", clock.add_minutes(clock.bucket_start("ts", minutes), -minutes)
    )
    joined = keyed_ticks.join(
        join_as_of(series, lookups, ["_found", *rules.names]), ["symbol", "bar_ts"]
    )
    return joined.select(
        "seq", "symbol", "price", col("_found").alias("bar_ts"), *rules.names
    )


def align_timeframes(
    ticks: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    rules: IndicatorRules = BATCH_RULES,
) -> DataFrame:
    """Return the finest bars with their EMAs and RSI, plus those of the latest coarser bars closed by their end.

    Indicator columns are suffixed with their timeframe, e.g. ``ema20_15min``. A symbol's bars across
    all timeframes are ordered by end time, and each timeframe's indicators are forward-filled.
    """
    timeframes = sorted(timeframes, key=lambda timeframe: timeframe.minutes)
    indicator_names = [*rules.emas, rules.rsi]
    bars = multi_ohlcv(ticks, timeframes).select(*BAR_KEY, "close", "volume")
    series = enrich_series(_build_bar_series(bars, ticks, timeframes), rules)

    bar_minutes = timeframe_minutes(timeframes)
    sort_keys = {
        "_end": clock.add_minutes("bar_ts", bar_minutes),
        "_coarsest_first": -bar_minutes,
    }
    build_series = Series.of if series.is_cut else Series.whole
    forward_filled = build_series(
        series.result().withColumns(sort_keys), ["symbol"], list(sort_keys)
    ).running(
        **{
            f"_latest{index}": latest(
                when(col("timeframe") == timeframe.label, struct(*indicator_names))
            )
            for index, timeframe in enumerate(timeframes)
        }
    )
    columns = [
        col(f"_latest{index}.{name}").alias(f"{name}_{timeframe.label}")
        for index, timeframe in enumerate(timeframes)
        for name in indicator_names
    ]
    finest = forward_filled.rows.where(col("timeframe") == timeframes[0].label)
    return finest.select("symbol", "bar_ts", "close", *columns)
