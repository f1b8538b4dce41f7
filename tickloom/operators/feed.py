"""Parse raw feed messages into typed ticks.

A payload is a single tick object, an array of tick objects and other values, or a non-tick message.
Tick fields are optional and loosely typed. Malformed input never raises: it yields a null or no tick.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    exists,
    explode,
    lit,
    posexplode_outer,
    rint,
    timestamp_micros,
    when,
)

from tickloom.functions import clock, json_values
from tickloom.functions.columns import with_computed
from tickloom.functions.numbers import parse_number
from tickloom.market import MARKET, Market
from tickloom.operators.joins import join_dimension

# Field names in the feed. Where a field has aliases, the first one that is set takes precedence.
PRICE_FIELDS = ("last_traded_price", "ltp")
TIME_FIELDS = ("exchange_timestamp", "time")
TICK_FIELDS = ("token", "name", *PRICE_FIELDS, "volume", *TIME_FIELDS)

UNKNOWN_SYMBOL = "UNKNOWN"

# Epoch values are interpreted as seconds below the first limit, and as milliseconds between the two.
SECONDS_LIMIT = 1e11
MILLISECONDS_LIMIT = 1e14

CHANNEL_KEY = ("exchange_type", "token")
TICK_COLUMNS = (
    "msg_id",
    "pos",
    *CHANNEL_KEY,
    "symbol",
    "ts",
    "price",
    "volume",
    "ingest_ts",
)


def _filter_tick_objects() -> Column:
    return F.filter("values", json_values.is_object)


def explode_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and explode them into one row per tick, or one row if there are no ticks.

    Each tick has ``pos`` (its index in the message), ``token``, ``name``, ``price``, ``volume`` and ``epoch``.
    Price and volume are 0 when unset and null when malformed. A message without ticks has a null
    ``pos`` and retains its ``payload``; for a tick with a malformed price, ``payload`` is the tick's JSON.
    """
    parsed = json_values.with_values(messages.distinct(), "payload")
    has_ticks = col("_has_ticks")
    entries = (
        with_computed(parsed, _has_ticks=exists("values", json_values.is_object))
        .withColumn("payload", when(~has_ticks, col("payload")))
        .select(
            *messages.columns,
            posexplode_outer(when(has_ticks, col("values"))).alias("pos", "_value"),
        )
        .where(col("pos").isNull() | json_values.is_object(col("_value")))
        .transform(
            with_computed, _tick=json_values.extract_fields(col("_value"), TICK_FIELDS)
        )
    )

    def coalesce_truthy(*fields: str) -> Column:
        return coalesce(
            *(json_values.null_if_falsy(col(f"_tick.{field}")) for field in fields)
        )

    typed = with_computed(
        entries,
        token=json_values.as_identifier(col("_tick.token")),
        name=json_values.as_string(col("_tick.name")),
        price=parse_number(coalesce(coalesce_truthy(*PRICE_FIELDS), lit("0"))),
        volume=parse_number(coalesce(coalesce_truthy("volume"), lit("0"))),
        epoch=parse_number(coalesce_truthy(*TIME_FIELDS)),
    )
    malformed_tick_json = when(
        col("price").isNull(), json_values.as_text(col("_value"))
    )
    return typed.withColumn("payload", coalesce("payload", malformed_tick_json)).drop(
        "_value", "_tick"
    )


def filter_messages_without_ticks(entries: DataFrame) -> DataFrame:
    """Return the messages in the output of :func:`explode_messages` that contain no ticks."""
    return entries.where(col("pos").isNull()).select(
        "msg_id", "ingest_ts", "exchange_type", "payload"
    )


def _resolve_tick_symbols(entries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return ticks with ``symbol`` looked up by token, falling back to ``name``, then ``UNKNOWN_SYMBOL``."""
    ticks = entries.where(col("pos").isNotNull())
    ticks = join_dimension(
        ticks,
        instruments.select("token", "symbol"),
        ["token"],
        "left",
        spread_by="msg_id",
    )
    return ticks.withColumn("symbol", coalesce("symbol", "name", lit(UNKNOWN_SYMBOL)))


def _with_event_time(ticks: DataFrame, accept_milliseconds: bool) -> DataFrame:
    """Add ``ts`` and ``time_source``, falling back to the stored ingestion time so replays are deterministic."""
    epoch = col("epoch")
    in_seconds = (epoch > 0) & (epoch < SECONDS_LIMIT)
    in_milliseconds = (
        (epoch >= SECONDS_LIMIT)
        & (epoch < MILLISECONDS_LIMIT)
        & lit(accept_milliseconds)
    )
    micros = when(in_seconds, epoch * 1e6).when(in_milliseconds, epoch * 1e3)
    source = (
        when(in_seconds, "seconds")
        .when(in_milliseconds, "milliseconds")
        .otherwise("ingest")
    )
    ts = coalesce(timestamp_micros(rint(micros).cast("bigint")), "ingest_ts")
    return ticks.withColumns({"ts": ts, "time_source": source})


def typed_ticks(entries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the ticks from :func:`explode_messages` in raw feed units, accepting epochs in seconds only."""
    return _with_event_time(
        _resolve_tick_symbols(entries, instruments), accept_milliseconds=False
    ).select(*TICK_COLUMNS)


def parse_normalized_ticks(
    entries: DataFrame, instruments: DataFrame, market: Market = MARKET
) -> DataFrame:
    """Like :func:`typed_ticks`, but also accept epoch milliseconds and scale prices to the candles' unit."""
    ticks = _with_event_time(
        _resolve_tick_symbols(entries, instruments), accept_milliseconds=True
    )
    ticks = ticks.withColumn("price", col("price") / market.live_price_scale)
    return ticks.select(*TICK_COLUMNS, "time_source")


def _explode_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Explode each subscription into one row per distinct token."""
    return subscriptions.select(
        "exchange_type", explode(array_distinct("tokens")).alias("token")
    )


def filter_subscribed(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the ticks whose (exchange type, token) pair matches a subscription."""
    return join_dimension(
        ticks,
        _explode_subscriptions(subscriptions).distinct(),
        CHANNEL_KEY,
        "left_semi",
        spread_by="msg_id",
    )


def count_messages(messages: DataFrame, zone: str = MARKET.zone) -> DataFrame:
    """Count messages, redeliveries, ticks and skipped array items per ingestion date and payload kind."""
    deliveries = messages.groupBy("msg_id", "ingest_ts", "payload").agg(
        count("*").alias("deliveries")
    )
    return (
        json_values.with_values(deliveries, "payload")
        .withColumn("n_ticks", array_size(_filter_tick_objects()))
        .groupBy(clock.local_date("ingest_ts", zone).alias("trade_date"), "kind")
        .agg(
            count("*").alias("n_messages"),
            F.sum(col("deliveries") - 1).alias("n_redelivered"),
            F.sum("n_ticks").alias("n_ticks"),
            F.sum(array_size("values") - col("n_ticks")).alias("n_skipped"),
        )
    )


def compute_token_coverage(
    instruments: DataFrame, subscriptions: DataFrame, messages: DataFrame
) -> DataFrame:
    """Report the symbol, subscription count and tick activity of each (exchange type, token) in any input."""
    tick_stats = (
        json_values.with_values(
            messages.where(col("exchange_type").isNotNull()).distinct(), "payload"
        )
        .select(
            "exchange_type", "ingest_ts", explode(_filter_tick_objects()).alias("value")
        )
        .transform(
            with_computed, tick=json_values.extract_fields(col("value"), ["token"])
        )
        .withColumn("token", json_values.as_identifier(col("tick.token")))
        .groupBy(*CHANNEL_KEY)
        .agg(count("*").alias("n_ticks"), F.max("ingest_ts").alias("last_seen"))
    )
    subscription_counts = (
        _explode_subscriptions(subscriptions)
        .groupBy(*CHANNEL_KEY)
        .agg(count("*").alias("n_subscriptions"))
    )
    return (
        instruments.select(*CHANNEL_KEY, "symbol")
        .unionByName(subscription_counts, allowMissingColumns=True)
        .unionByName(tick_stats, allowMissingColumns=True)
        .where(col("token").isNotNull())
        .groupBy(*CHANNEL_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("symbol", "n_subscriptions", "n_ticks", "last_seen")
            )
        )
        .fillna(0, ["n_subscriptions", "n_ticks"])
    )
