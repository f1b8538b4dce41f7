"""Queries over candle API requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import decode_responses
from tickloom.jobs.refresh import replay_schedule
from tickloom.operators import responses
from tickloom.operators.history import count_loaded_bars
from tickloom.operators.schedule import plan_requests
from tickloom.sources.inputs import load, load_timeframes
from tickloom.workspace import new_temp_path


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the candle requests for each run, with their lookback ranges."""
    runs = load(spark, data_dir, "fetch_runs")
    instruments = load(spark, data_dir, "instruments")
    return plan_requests(runs, instruments, load_timeframes(spark, data_dir))


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each API response as ok, empty, retryable or error."""
    classified = responses.classify_responses(load(spark, data_dir, "candle_responses"))
    return classified.select("response_id", "outcome", "code", "message", "n_candles")


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome after up to three attempts, to identify the fetches to retry."""
    return responses.resolve_request_outcomes(load(spark, data_dir, "candle_responses"))


def candle_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode usable responses into typed candles and quarantine the other responses."""
    return decode_responses(
        load(spark, data_dir, "candle_responses"),
        new_temp_path(spark, "unusable-responses"),
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetched and new candles per run and series."""
    return count_loaded_bars(
        load(spark, data_dir, "candles"), load(spark, data_dir, "stored_bars")
    )


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all scheduled runs against the ticks and return the resulting bar history."""
    history = replay_schedule(
        load(spark, data_dir, "ticks"),
        load(spark, data_dir, "fetch_runs"),
        load(spark, data_dir, "instruments"),
        new_temp_path(spark, "history"),
        load_timeframes(spark, data_dir),
    )
    return history.read()
