"""Classify bars as trending, ranging or turbulent with k-means clustering on recent price movement."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    tanh,
    try_divide,
    when,
)

from tickloom.functions.numbers import zero_if_null
from tickloom.models.clustering import fit_kmeans
from tickloom.operators.ema import with_emas
from tickloom.operators.indicators import BATCH_RULES, with_changes
from tickloom.operators.series import Series, total

TRENDING = "trending"
RANGING = "ranging"
TURBULENT = "turbulent"

# Ratio of the arithmetic mean to the geometric mean of a normal variable's absolute value.
_ARITHMETIC_TO_GEOMETRIC_RATIO = 1.5


def compute_regime_metrics(
    bars: DataFrame, period: int = BATCH_RULES.period
) -> DataFrame:
    """Compute three scale-free metrics over each bar's last ``period`` log returns, null during warm-up.

    ``efficiency`` is the absolute net return divided by the sum of absolute returns, from 0 to 1.
    ``separation`` is the gap between EMA 9 and EMA 20 divided by the mean absolute return.
    ``agitation`` is the mean absolute return relative to the symbol's running baseline. The baseline
    is estimated from a geometric mean, which is robust to bad prints.
    """
    log_close = col("level")
    log_abs_return = log(F.abs("delta"))
    log_prices = Series.of(
        bars.select("symbol", "bar_ts", "close", log("close").alias("level")),
        ["symbol"],
        ["bar_ts"],
    )
    series = with_changes(log_prices, period, close="level").running(
        log_moved=total(log_abs_return),
        moves=total(log_abs_return.isNotNull().cast("int")),
        changes=total(col("delta").isNotNull().cast("int")),
    )
    total_abs_return = col("rises") + col("falls")
    baseline_nonzero_return = _ARITHMETIC_TO_GEOMETRIC_RATIO * exp(
        try_divide("log_moved", "moves")
    )
    baseline_abs_return = baseline_nonzero_return * try_divide("moves", "changes")

    def safe_ratio(numerator: Column, denominator: Column) -> Column:
        return when(
            total_abs_return.isNotNull(),
            zero_if_null(try_divide(numerator, denominator)),
        )

    return with_emas(series, fast=(log_close, 9), slow=(log_close, 20)).rows.select(
        "symbol",
        "bar_ts",
        "close",
        safe_ratio(F.abs(col("rises") - col("falls")), total_abs_return).alias(
            "efficiency"
        ),
        safe_ratio(F.abs(col("fast") - col("slow")), total_abs_return / period).alias(
            "separation"
        ),
        safe_ratio(total_abs_return / period, baseline_abs_return).alias("agitation"),
    )


def _with_features(metrics_df: DataFrame) -> DataFrame:
    """Add a feature vector of comparably scaled metrics. Warm-up bars default to baseline volatility and no trend."""
    relative_volatility = coalesce("agitation", lit(1.0))
    features = array(
        zero_if_null("efficiency"),
        tanh(zero_if_null("separation") / 2),
        log(greatest(lit(0.5), least(relative_volatility, lit(2.5)))),
    )
    return metrics_df.withColumn("features", array_to_vector(features))


@dataclass(frozen=True)
class RegimeModel:
    """K-means regime classifier. Save ``clusters`` to reuse it; it is None if there was no training data."""

    clusters: KMeansModel | None

    @classmethod
    def fit(cls, metrics_df: DataFrame) -> "RegimeModel":
        """Fit three clusters to the output of :func:`compute_regime_metrics`, excluding warm-up rows."""
        training_df = _with_features(metrics_df.where(col("efficiency").isNotNull()))
        return cls(
            fit_kmeans(
                training_df, ["symbol", "bar_ts"], clusters=3, starts=1, tolerance=0.002
            )
        )

    @property
    def names(self) -> list[str]:
        """Regime label per cluster: the most volatile is turbulent, and the most directional of the rest is trending."""
        centroids = dict(enumerate(self.clusters.clusterCenters()))
        names = [RANGING] * len(centroids)
        if len(centroids) > 2:
            names[
                most_volatile := max(centroids, key=lambda index: centroids[index][2])
            ] = TURBULENT
            del centroids[most_volatile]
        if len(centroids) > 1:
            names[max(centroids, key=lambda index: centroids[index][:2].sum())] = (
                TRENDING
            )
        return names

    def label(self, metrics_df: DataFrame) -> DataFrame:
        """Add a ``regime`` column to the output of :func:`compute_regime_metrics`."""
        if self.clusters is None:
            return metrics_df.withColumn("regime", lit(RANGING))
        regime = lit(self.names)[col("prediction")].alias("regime")
        return self.clusters.transform(_with_features(metrics_df)).select(
            *metrics_df.columns, regime
        )
