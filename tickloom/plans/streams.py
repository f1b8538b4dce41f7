"""Queries that replay a full captured table through a streaming job, with a stop and restart mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import archive
from tickloom.sources.inputs import load, load_timeframes
from tickloom.streaming import bars, indicators, live, monitors, resume, ticks
from tickloom.streaming.replay import replay


def _load_feed_settings(spark: SparkSession, data_dir: str) -> dict:
    return {
        "instruments": load(spark, data_dir, "instruments"),
        "subscriptions": load(spark, data_dir, "subscriptions"),
        "timeframes": load_timeframes(spark, data_dir),
    }


def live_open_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages and emit a snapshot on each bar's first tick, with indicators from the live buffer."""
    job = partial(live.open_bars_job, **_load_feed_settings(spark, data_dir))
    return replay(load(spark, data_dir, "feed_messages"), "msg_id", job)


def live_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw messages, finished bars of every timeframe with running indicators."""
    job = partial(live.closed_bars_job, **_load_feed_settings(spark, data_dir))
    return replay(load(spark, data_dir, "feed_messages"), "msg_id", job)


def live_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars appended by a live job that resumes from its existing CSV output."""
    csv_folder = archive.restore_archive(load(spark, data_dir, "bar_files"))
    timeframes = load_timeframes(spark, data_dir)
    job = partial(resume.resume_job, csv_folder=csv_folder, timeframes=timeframes)
    return replay(load(spark, data_dir, "ticks"), "seq", job)


def stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit closed 1-minute bars, using a fixed watermark delay for late ticks."""
    return replay(load(spark, data_dir, "ticks"), "ingest_ts", bars.finished_bars_job)


def stream_multi_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain bars for every timeframe, updating each bar as its ticks arrive."""
    job = partial(bars.current_bars_job, timeframes=load_timeframes(spark, data_dir))
    return replay(load(spark, data_dir, "ticks"), "seq", job)


def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each symbol's latest price and daily open, high, low and volume."""
    return replay(load(spark, data_dir, "ticks"), "seq", bars.quote_board_job)


def stream_candle_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored history after an insert-only merge of the fetched candle stream."""
    job = partial(bars.candle_merge_job, stored=load(spark, data_dir, "stored_bars"))
    return replay(load(spark, data_dir, "candles"), "candle_id", job)


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping candle fetches and compute indicators, keeping state across fetches."""
    return replay(
        load(spark, data_dir, "candles"), "candle_id", indicators.candle_indicators_job
    )


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each closed 1-minute bar where EMA 9 crosses EMA 20."""
    return replay(
        load(spark, data_dir, "ticks"), "seq", indicators.crossover_alerts_job
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks redelivered by the feed, which would otherwise inflate volume."""
    return replay(load(spark, data_dir, "ticks"), "ingest_ts", ticks.deduplicate_job)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit ticks that arrive after their bar has closed, so that written bars can be corrected."""
    job = partial(ticks.late_ticks_job, timeframes=load_timeframes(spark, data_dir))
    return replay(load(spark, data_dir, "ticks"), "seq", job)


def stream_tick_buffer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each symbol's buffer of its latest 2,000 ticks."""
    return replay(load(spark, data_dir, "ticks"), "seq", monitors.tick_buffer_job)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two minutes in each exchange's feed during market hours."""
    return replay(
        load(spark, data_dir, "feed_messages"), "ingest_ts", monitors.feed_outages_job
    )
