"""Cluster symbols by their intraday trading activity."""

from math import ceil

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, posexplode, sqrt, when

from tickloom.functions import clock
from tickloom.market import MARKET, Market
from tickloom.models.clustering import fit_kmeans
from tickloom.workspace import checkpoint


def build_activity_profiles(
    ticks: DataFrame, slot_minutes: int = 15, market: Market = MARKET
) -> DataFrame:
    """Return each symbol's in-session tick count and ``profile``, the fraction of those ticks per time slot."""
    slots = range(ceil(market.session_minutes / slot_minutes))
    slot = clock.floor_div(clock.session_minute("ts", market), slot_minutes).alias(
        "slot"
    )
    counts = ticks.where(clock.in_session("ts", market)).groupBy("symbol", slot).count()
    shares = [
        F.sum(when(col("slot") == slot_no, col("count")).otherwise(0)) / F.sum("count")
        for slot_no in slots
    ]
    return counts.groupBy("symbol").agg(
        F.sum("count").alias("n_ticks"), array(*shares).alias("profile")
    )


def cluster_profiles(profiles: DataFrame, clusters: int = 4) -> DataFrame:
    """Return each symbol's ``cluster_no`` and the Euclidean ``distance`` from its profile to the centroid."""
    features_df = checkpoint(profiles).withColumn(
        "features", array_to_vector("profile")
    )
    model = fit_kmeans(features_df, ["symbol"], clusters)
    predictions = (
        features_df.withColumn("prediction", lit(0))
        if model is None
        else model.transform(features_df)
    )
    shares = predictions.select(
        "symbol",
        "n_ticks",
        col("prediction").alias("cluster_no"),
        posexplode("profile").alias("slot", "share"),
    )
    centroids = shares.groupBy("cluster_no", "slot").agg(avg("share").alias("mean"))
    return (
        shares.join(centroids, ["cluster_no", "slot"])
        .groupBy("symbol", "n_ticks", "cluster_no")
        .agg(sqrt(F.sum(F.pow(col("share") - col("mean"), 2))).alias("distance"))
    )
