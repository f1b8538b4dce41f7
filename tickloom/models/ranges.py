"""Forecast the range of a symbol's next candle, using linear regression on its previous ranges.

Ranges are skewed, so the forecast targets their median, which minimizes absolute error. A square-root
transform brings the mean close to the median, and iteratively reweighted least squares refines the fit.
Each example is weighted relative to its symbol's baseline range, so the fit works at any scale.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    array_size,
    col,
    collect_list,
    get,
    greatest,
    lag,
    least,
    lit,
    sort_array,
    sqrt,
    try_divide,
)

from tickloom.functions import clock
from tickloom.functions.columns import with_computed
from tickloom.market import MARKET, Market
from tickloom.models.linear import linear_term
from tickloom.operators.series import Series

# Number of preceding candles used for each forecast.
LOOKBACK_BARS = 40

# Ranges above this multiple of the median non-zero lookback range are treated as bad prints and clipped to it.
BAD_PRINT_FACTOR = 16

# Floor on the error that reweighting divides by, as a fraction of the example's baseline square-root range.
_MIN_ERROR = 0.02


def examples(candles: DataFrame, market: Market = MARKET) -> DataFrame:
    """Build ``inputs`` and ``label`` for each valid candle after its symbol's first.

    ``inputs`` use only data available before the candle starts. ``candles`` must have a single
    timeframe and be unique by symbol and ``bar_ts``. The range is defined as high / low - 1.
    """

    def add_lookback(df: DataFrame, window: WindowSpec) -> DataFrame:
        sqrt_ranges = collect_list(sqrt("actual_range")).over(
            window.rowsBetween(-LOOKBACK_BARS, -1)
        )
        return df.withColumns(
            {"previous_range": lag("actual_range").over(window), "roots": sqrt_ranges}
        )

    def clip_outlier(sqrt_range: Column) -> Column:
        return least(sqrt_range, col("median") * BAD_PRINT_FACTOR**0.5)

    def compute_ema(span: int) -> Column:
        initial = clip_outlier(get("roots", 0))
        alpha = 2 / (span + 1)
        return aggregate(
            "roots", initial, lambda acc, x: acc + (clip_outlier(x) - acc) * alpha
        )

    valid_candles = candles.where((col("high") >= col("low")) & (col("low") > 0))
    ranges = valid_candles.select(
        "symbol", "bar_ts", (try_divide("high", "low") - 1).alias("actual_range")
    )
    enriched = (
        Series.of(ranges, ["symbol"], ["bar_ts"])
        .windowed(add_lookback, behind=LOOKBACK_BARS)
        .rows.where(col("previous_range").isNotNull())
        .transform(with_computed, ranked=sort_array(array_remove("roots", 0.0)))
        .transform(
            with_computed,
            median=get("ranked", ((array_size("ranked") - 1) / 2).cast("int")),
        )
        .transform(with_computed, recent=compute_ema(4), usual=compute_ema(20))
    )

    # Ranges are widest near the open and the close, so model time of day with a quadratic.
    elapsed = clock.session_minute("bar_ts", market) / market.session_minutes
    centered_time = greatest(lit(0.0), least(elapsed, lit(1.0))) - 0.5
    last = clip_outlier(sqrt("previous_range"))
    baseline = col("usual")
    inputs = array(
        last,
        col("recent"),
        baseline,
        baseline * centered_time,
        baseline * centered_time * centered_time,
    ).alias("inputs")
    label = clip_outlier(sqrt("actual_range")).alias("label")
    return enriched.select(
        "symbol", "bar_ts", "actual_range", "previous_range", inputs, label
    )


def fit(
    examples_df: DataFrame, cut: datetime, reweight_iterations: int = 2
) -> LinearRegressionModel:
    """Fit on the examples before ``cut``.

    One synthetic example with a small, constant range acts as a prior, so that with a short history
    the model forecasts an average of the previous ranges.
    """
    baseline = col("inputs")[2]
    history = examples_df.where((col("bar_ts") < cut) & (baseline > 0)).select(
        "inputs", "label"
    )
    prior_value = 0.01
    prior = examples_df.sparkSession.range(1, numPartitions=1).select(
        lit([prior_value] * 3 + [0.0] * 2), lit(prior_value)
    )
    training = history.union(prior).withColumn("features", array_to_vector("inputs"))
    scale = greatest(baseline, "label")
    regression = LinearRegression(
        fitIntercept=False, solver="normal", weightCol="weight"
    )
    model = regression.fit(training.withColumn("weight", 1 / (scale * scale)))
    for _ in range(reweight_iterations):
        error = greatest(
            F.abs(linear_term(model) - col("label")), baseline * _MIN_ERROR
        )
        model = regression.fit(training.withColumn("weight", 1 / (baseline * error)))
    return model


def forecast(model: LinearRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Add the predicted range ``forecast`` to the output of :func:`examples`."""
    return examples_df.withColumn(
        "forecast", greatest(linear_term(model), lit(0.0)) ** 2
    )
