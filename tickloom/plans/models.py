"""Model training and scoring. Forecasting models are evaluated on bars after the training period."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.market import FIFTEEN_MINUTE
from tickloom.models import activity, direction, ranges, regimes
from tickloom.operators.bars import closes, ohlcv
from tickloom.operators.history import last_by, deduplicate_bars
from tickloom.sources.inputs import load
from tickloom.workspace import checkpoint, new_temp_path

TRAINING_CUT = datetime.fromisoformat("2025-02-11 00:00+05:30")


def direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability of a higher next close and the actual outcome for each 3-minute holdout bar."""
    examples = checkpoint(
        direction.build_examples(ohlcv(load(spark, data_dir, "ticks"), minutes=3))
    )
    model = direction.fit(examples, TRAINING_CUT)
    model.save(new_temp_path(spark, "direction-model"))
    holdout = examples.where(
        (col("bar_ts") >= TRAINING_CUT) & col("went_up").isNotNull()
    )
    return direction.score(model, holdout).select("symbol", "bar_ts", "went_up", "p_up")


def range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual, previous and forecast range for each 15-minute holdout candle."""
    candles = load(spark, data_dir, "candles").where(
        col("timeframe") == FIFTEEN_MINUTE.label
    )
    examples = checkpoint(
        ranges.examples(deduplicate_bars(candles, last_by("candle_id")))
    )
    model = ranges.fit(examples, TRAINING_CUT)
    model.save(new_temp_path(spark, "range-model"))
    return ranges.forecast(model, examples.where(col("bar_ts") >= TRAINING_CUT)).drop(
        "inputs", "label"
    )


def activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by their tick distribution over the session's 15-minute buckets."""
    return activity.cluster_profiles(
        activity.build_activity_profiles(load(spark, data_dir, "ticks")), clusters=4
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each 15-minute bar as trending, ranging or turbulent, and include the underlying metrics."""
    metrics = checkpoint(
        regimes.compute_regime_metrics(
            closes(load(spark, data_dir, "ticks"), minutes=15)
        )
    )
    return regimes.RegimeModel.fit(metrics).label(metrics)
