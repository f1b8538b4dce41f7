"""SparkSession setup for this library. Results do not depend on these settings, so any session works."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs rerun the same plans every micro-batch and exceed the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return local-mode settings that partition even a few megabytes of input across all cores."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Under ``spark-submit``, the cluster's own settings apply."""
    return (
        SparkSession.builder.appName("tickloom")
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
