"""Incremental streaming indicators, computed with the same operators as the batch versions.

The state of a series between micro-batches is its *tail*: the last RSI period + 1 bars, with their
running totals. Each micro-batch appends its new bars to that tail and resumes the computation.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lead, lit, when

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.functions.timeframes import explode_timeframes
from tickloom.market import ONE_MINUTE, Timeframe
from tickloom.operators.bars import merge_partial_bars, preaggregate_ticks
from tickloom.operators.history import (
    filter_after_watermarks,
    first_by,
    deduplicate_bars,
    get_series_watermarks,
    stack,
)
from tickloom.operators.indicators import (
    LIVE_RULES,
    IndicatorRules,
    indicators_from_state,
    with_indicator_state,
)
from tickloom.operators.series import Series, running_max, latest
from tickloom.operators.signals import direction_label, compare_to_baseline
from tickloom.operators.ticks import with_high_watermark, filter_priced_ticks
from tickloom.schemas import BAR_KEY, BAR_KEY_SCHEMA, SERIES_KEY, double_columns_ddl
from tickloom.sources.table import Table, bar_table
from tickloom.streaming.carried import SymbolStateStore
from tickloom.streaming.job import StreamJob, foreach_batch_job
from tickloom.workspace import Cache, caching, run_concurrently


def _tail_schema(rules: IndicatorRules) -> str:
    return f"{BAR_KEY_SCHEMA}, close double, volume double, {rules.totals_schema}, recency int"


def is_new() -> Column:
    """Return a predicate for rows produced by the current batch rather than loaded from the tail."""
    return col("recency").isNull()


def append_bars_to_tails(tails: DataFrame, bars: DataFrame, cache: Cache) -> Series:
    """Union the tails and the new bars into an ordered series for :func:`resume_state`."""
    return Series.of(cache(stack(bars, tails)), SERIES_KEY, ["bar_ts"], stored=True)


def resume_state(series: Series, rules: IndicatorRules) -> Series:
    """Resume indicator state from the totals on a full tail's first bar. A shorter tail holds the entire history."""
    return with_indicator_state(
        series, rules, anchor=col("recency") == rules.period + 1
    )


def get_next_tails(state: Series, rules: IndicatorRules) -> DataFrame:
    """Return the tail of each series, to be saved as state for the next batch."""
    return state.drop("recency").last(rules.period + 1)


def candle_indicators_job(
    candles: DataFrame, folder: str, rules: IndicatorRules = LIVE_RULES
) -> StreamJob:
    """Build a job that deduplicates overlapping candle fetches and appends each bar with its indicators.

    Candles must arrive in ``candle_id`` order. A candle is accepted if its close is not null and it is
    later than every candle already accepted for its series.
    """
    spark = candles.sparkSession
    tail_store = SymbolStateStore(spark, f"{folder}/tails", _tail_schema(rules))
    output = bar_table(
        spark,
        f"{folder}/bars",
        f"{BAR_KEY_SCHEMA}, close double, {double_columns_ddl(rules.names)}",
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with caching() as cache:
            tails = tail_store.of_symbols(batch, batch_no)
            valid_candles = batch.where(col("close").isNotNull())
            deduped = cache(
                deduplicate_bars(
                    valid_candles,
                    first_by("candle_id"),
                    values=["candle_id", "close", "volume"],
                )
            )
            arrivals = Series.of(deduped, SERIES_KEY, ["candle_id"], stored=True)
            in_order = arrivals.running(high_ts=running_max(col("bar_ts"))).rows.where(
                "bar_ts = high_ts"
            )
            accepted = filter_after_watermarks(in_order, get_series_watermarks(tails))
            accepted = accepted.select(
                *BAR_KEY, "close", zero_if_null("volume").alias("volume")
            )
            state = resume_state(
                append_bars_to_tails(tails, accepted, cache), rules
            ).transform(cache)
            enriched = state.rows.where(is_new()).select(
                *BAR_KEY, "close", *indicators_from_state(rules)
            )
            run_concurrently(
                spark,
                lambda: output.accumulate(enriched, batch_no),
                lambda: tail_store.save(get_next_tails(state, rules), batch_no),
            )

    return foreach_batch_job(candles, folder, process_batch, output.read)


def open_tail_schema(rules: IndicatorRules) -> str:
    """Return the minimal tail schema for :func:`close_bars`, where each tail ends with its series' open bar."""
    return f"{_tail_schema(rules)}, close_ts timestamp, first_seq bigint"


def is_newly_closed() -> Column:
    """Return a predicate for the bars from :func:`close_bars` that the current batch closed."""
    return is_new() & col("closed_by").isNotNull()


def close_bars(
    ticks: DataFrame,
    tails: DataFrame,
    timeframes: Sequence[Timeframe],
    rules: IndicatorRules,
    cache: Cache,
) -> Series:
    """Update the bars and indicator state from a batch of priced ticks that have ``seq`` and ``high_ts``.

    A bar closes when the first tick of a later bucket arrives; ``closed_by`` is that tick's
    ``seq``. A late tick, whose series has advanced past its bucket, is dropped for that timeframe
    only. Partial bar columns are computed only if they are also in ``tails``.
    """
    base_minutes = gcd(*(timeframe.minutes for timeframe in timeframes))
    watermarked_ticks = ticks.withColumn(
        "high_ts", clock.bucket_start("high_ts", base_minutes)
    )
    bar_ts = col("bar_ts")
    mark_ts = col("mark_ts")
    on_time_partials = (
        explode_timeframes(
            preaggregate_ticks(watermarked_ticks, base_minutes, ["symbol", "high_ts"]),
            timeframes,
        )
        .withColumn("bar_ts", clock.bucket_start("bar_ts", col("bar_minutes")))
        .where(bar_ts == clock.bucket_start("high_ts", col("bar_minutes")))
        .join(get_series_watermarks(tails), list(SERIES_KEY), "left")
        .where(mark_ts.isNull() | (bar_ts >= mark_ts))
    )
    # The open bar's ticks must sort before this batch's, whatever sequence numbers the batch uses.
    is_open = col("recency") == 1
    open_bars = tails.where(is_open).withColumns(
        dict.fromkeys(["open_seq", "close_seq"], lit(-(2**63)))
    )
    bars = merge_partial_bars(stack(on_time_partials, open_bars), BAR_KEY)
    bars = bars.select(*(name for name in bars.columns if name in tails.columns))
    series = append_bars_to_tails(tails.where(~is_open), bars, cache).windowed(
        lambda df, window: df.withColumn("closed_by", lead("first_seq").over(window)),
        ahead=1,
    )
    return resume_state(series, rules)


def crossover_alerts_job(
    ticks: DataFrame,
    folder: str,
    fast: int = 9,
    slow: int = 20,
    timeframe: Timeframe = ONE_MINUTE,
) -> StreamJob:
    """Build a job that appends an alert per fast/slow EMA crossover on a closed bar, from ticks in ``seq`` order."""
    spark = ticks.sparkSession
    rules = IndicatorRules(spans=(fast, slow), period=1)
    tail_store = SymbolStateStore(
        spark, f"{folder}/tails", f"{open_tail_schema(rules)}, side int"
    )
    alert_schema = "symbol string, bar_ts timestamp, direction string, trigger_seq bigint, close double"
    alerts = Table(
        spark,
        f"{folder}/alerts",
        f"{alert_schema}, {double_columns_ddl(rules.emas)}",
        dated_by="bar_ts",
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        side, previous_side = col("side"), col("held")
        with caching() as cache:
            priced_ticks = with_high_watermark(filter_priced_ticks(batch))
            state = (
                close_bars(
                    priced_ticks,
                    tail_store.of_symbols(batch, batch_no),
                    [timeframe],
                    rules,
                    cache,
                )
                .with_columns(
                    side=when(
                        is_new(), compare_to_baseline(*map(col, rules.emas))
                    ).otherwise(side)
                )
                .preceding(held=latest(side))
                .with_columns(side=coalesce(side, previous_side))
                .transform(cache)
            )
            crossovers = state.rows.where(is_newly_closed() & (side != previous_side))
            crossovers = crossovers.withColumns(
                {"direction": direction_label(side), "trigger_seq": col("closed_by")}
            )
            run_concurrently(
                spark,
                lambda: alerts.accumulate(crossovers, batch_no),
                lambda: tail_store.save(get_next_tails(state, rules), batch_no),
            )

    return foreach_batch_job(ticks, folder, process_batch, alerts.read)
