"""Ingestion stage of a live job: parse and validate raw messages into ticks for bar aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickloom.functions.numbers import zero_if_null
from tickloom.operators import feed
from tickloom.operators.history import stack
from tickloom.sources.table import Table
from tickloom.workspace import run_concurrently

# Ticks are ordered by batch, then by message ID, so an out-of-order message sorts with the batch it arrived in.
ARRIVAL_ORDER = ("batch_no", "msg_id", "pos")

_QUARANTINE_SCHEMA = "msg_id bigint, pos int, ingest_ts timestamp, exchange_type int, token string, payload string, reason string"


class FeedIngestor:
    """Extracts subscribed ticks with a valid price and writes rejected records to ``<folder>/quarantine``.

    A message is rejected as ``no_tick``, or as ``redelivered`` if an earlier batch had the same ID and
    ingestion time. A tick is rejected as ``junk_price``. Each record retains its raw text in ``payload``.
    """

    def __init__(
        self, folder: str, instruments: DataFrame, subscriptions: DataFrame
    ) -> None:
        spark = instruments.sparkSession
        self._instruments = instruments
        self._subscriptions = subscriptions
        self._highest_id = Table(spark, f"{folder}/last_message", "msg_id bigint")
        self._seen = Table(
            spark,
            f"{folder}/seen",
            "msg_id bigint, ingest_ts timestamp",
            dated_by="ingest_ts",
        )
        self.quarantine = Table(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, dated_by="ingest_ts"
        )

    def examine(self, messages: DataFrame, batch_no: int) -> DataFrame:
        """Explode and validate the messages, setting ``reason`` on each rejected row."""
        reason = when(col("pos").isNull(), "no_tick").when(
            col("price").isNull(), "junk_price"
        )
        seen_keys = self._seen_among(messages, batch_no)
        if seen_keys is None:
            return feed.explode_messages(messages).withColumn("reason", reason)
        unseen, redelivered = (
            messages.join(seen_keys, seen_keys.columns, how)
            for how in ("left_anti", "left_semi")
        )
        return stack(
            feed.explode_messages(unseen).withColumn("reason", reason),
            redelivered.withColumn("reason", lit("redelivered")),
        )

    def admit(self, validated: DataFrame, batch_no: int) -> DataFrame:
        """Return the valid, subscribed ticks with their arrival order columns."""
        ticks = feed.typed_ticks(
            validated.where(col("reason").isNull()), self._instruments
        )
        subscribed = feed.filter_subscribed(ticks, self._subscriptions).withColumn(
            "batch_no", lit(batch_no).cast("bigint")
        )
        return subscribed.select(
            "symbol",
            *ARRIVAL_ORDER,
            "ts",
            "price",
            zero_if_null("volume").alias("volume"),
        )

    def record(self, validated: DataFrame, batch_no: int) -> None:
        """Quarantine the batch's rejected records and save its message keys for deduplication."""
        new_keys = validated.where(~col("reason").eqNullSafe("redelivered")).select(
            "msg_id", "ingest_ts"
        )
        msg_ids = new_keys.select("msg_id").union(
            self._highest_id.read(before=batch_no)
        )
        run_concurrently(
            validated.sparkSession,
            lambda: self.quarantine.accumulate(
                validated.where(col("reason").isNotNull()), batch_no
            ),
            lambda: self._seen.accumulate(new_keys.distinct(), batch_no),
            lambda: self._highest_id.replace(
                msg_ids.agg(F.max("msg_id").alias("msg_id")), batch_no
            ),
        )

    def _seen_among(self, messages: DataFrame, batch_no: int) -> DataFrame | None:
        """Return earlier keys that ``messages`` may duplicate, or None in the usual case that all IDs are higher."""
        max_id_row = self._highest_id.read(before=batch_no).first()
        candidates = messages.where(
            col("msg_id") <= lit(max_id_row and max_id_row.msg_id)
        )
        min_id, max_id = (
            candidates.agg(F.min("msg_id"), F.max("msg_id")).first()
            if max_id_row
            else (None, None)
        )
        if min_id is None:
            return None
        return self._seen.read_around(candidates, before=batch_no).where(
            col("msg_id").between(min_id, max_id)
        )
