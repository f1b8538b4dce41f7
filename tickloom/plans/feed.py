"""Queries that parse raw feed messages into ticks and report on the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.ingest import ingest_feed
from tickloom.operators import feed
from tickloom.sources.inputs import load
from tickloom.workspace import new_temp_path


def feed_to_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw messages into a date-partitioned table of typed ticks and return its contents."""
    messages = load(spark, data_dir, "feed_messages")
    instruments = load(spark, data_dir, "instruments")
    return ingest_feed(messages, instruments, new_temp_path(spark, "feed")).read()


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed ticks that match a subscription; the live jobs process only these."""
    ticks = feed.typed_ticks(
        feed.explode_messages(load(spark, data_dir, "feed_messages")),
        load(spark, data_dir, "instruments"),
    )
    return feed.filter_subscribed(ticks, load(spark, data_dir, "subscriptions")).select(
        *feed.TICK_COLUMNS
    )


def tick_unit_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse feed ticks, handling millisecond timestamps and converting prices to the candle price unit."""
    entries = feed.explode_messages(load(spark, data_dir, "feed_messages"))
    ticks = feed.parse_normalized_ticks(entries, load(spark, data_dir, "instruments"))
    return ticks.select("msg_id", "pos", "symbol", "ts", "time_source", "price")


def feed_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, ticks, skipped items and redeliveries per day and payload type."""
    return feed.count_messages(load(spark, data_dir, "feed_messages"))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare instruments, subscriptions and the feed to find tokens with no ticks or no instrument mapping."""
    return feed.compute_token_coverage(
        load(spark, data_dir, "instruments"),
        load(spark, data_dir, "subscriptions"),
        load(spark, data_dir, "feed_messages"),
    )
