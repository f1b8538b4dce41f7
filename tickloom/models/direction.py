"""Predict the probability that a symbol's next bar closes higher, using logistic regression on its indicators."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lead, lit, tanh, try_divide

from tickloom.functions.numbers import zero_if_null
from tickloom.models.linear import linear_term
from tickloom.operators.indicators import (
    BATCH_RULES,
    indicators_from_state,
    with_indicator_state,
)
from tickloom.operators.series import Series


def _build_features() -> list[Column]:
    """Build the feature columns.

    Price differences are scaled by the close and bounded with tanh so that outliers cannot dominate real moves.
    """
    close = col("close")

    def normalize(price_diff: Column, scale: float) -> Column:
        return zero_if_null(tanh(try_divide(price_diff, scale * F.abs(close))))

    return [
        normalize(col("delta"), 0.002),
        normalize(close - col("open"), 0.002),
        normalize(close - (col("high") + col("low")) / 2, 0.002),
        *(normalize(close - col(ema), 0.004) for ema in BATCH_RULES.emas),
        normalize(close - col("vwap"), 0.01),
        zero_if_null(col(BATCH_RULES.rsi) / 100 - 0.5),
        col("delta").eqNullSafe(0).cast("double"),
        col("travel").eqNullSafe(0).cast("double"),
    ]


def build_examples(bars: DataFrame) -> DataFrame:
    """Return each OHLCV bar's ``inputs`` as of its close, plus ``next_ts`` and ``went_up`` if a next bar exists."""
    series = Series.of(bars, ["symbol"], ["bar_ts"]).windowed(
        lambda df, window: df.withColumns(
            {
                "next_ts": lead("bar_ts").over(window),
                "went_up": lead("close").over(window) > col("close"),
            }
        ),
        ahead=1,
    )
    total_movement = (col("rises") + col("falls")).alias("travel")
    enriched = with_indicator_state(series, BATCH_RULES).rows.select(
        *bars.columns,
        "next_ts",
        "went_up",
        "delta",
        total_movement,
        *indicators_from_state(BATCH_RULES)
    )
    return enriched.select(
        "symbol",
        "bar_ts",
        "next_ts",
        "went_up",
        array(*_build_features()).alias("inputs"),
    )


def fit(examples_df: DataFrame, cut: datetime) -> LogisticRegressionModel:
    """Fit on the examples whose next bar starts before ``cut``.

    One all-zero example per class acts as a prior, so a short history gives probabilities near 0.5.
    """
    history = examples_df.where(col("next_ts") < cut).select(
        "inputs", col("went_up").cast("double").alias("label")
    )
    prior = examples_df.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(_build_features())), "id"
    )
    training = history.union(prior).select(
        array_to_vector("inputs").alias("features"), "label"
    )
    return LogisticRegression(regParam=1e-3, tol=1e-5).fit(training)


def score(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Add the predicted probability ``p_up`` to the output of :func:`build_examples`."""
    return examples_df.withColumn("p_up", 1 / (1 + exp(-linear_term(model))))
