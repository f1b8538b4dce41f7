"""Streaming jobs that deduplicate ticks and route late ticks to a separate table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from tickloom.functions import clock
from tickloom.functions.timeframes import explode_timeframes
from tickloom.market import TIMEFRAMES, Timeframe
from tickloom.operators.history import stack
from tickloom.operators.series import Series
from tickloom.operators.ticks import with_high_watermark, filter_priced_ticks
from tickloom.sources.table import Table
from tickloom.streaming.job import StreamJob, foreach_batch_job
from tickloom.workspace import run_concurrently

_TICK_COLUMNS = ("symbol", "ts", "price", "volume")
_TICK_SCHEMA = "symbol string, ts timestamp, price double, volume double"


def deduplicate_job(
    ticks: DataFrame, folder: str, memory_minutes: int = 10
) -> StreamJob:
    """Build a job that appends deduplicated ticks. Input must be ordered by ``ingest_ts``, then ``seq``.

    A tick is a duplicate if one with the same content arrived at most ``memory_minutes`` before it.
    Unlike watermark-based deduplication, every duplicate resets that TTL.
    """
    spark = ticks.sparkSession
    output = Table(
        spark, f"{folder}/ticks", f"seq bigint, {_TICK_SCHEMA}", dated_by="ts"
    )
    state_table = Table(
        spark, f"{folder}/memory", f"{_TICK_SCHEMA}, ingest_ts timestamp"
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        seen_ticks = state_table.read(before=batch_no).withColumns(
            {"seq": lit(0), "is_new": lit(False)}
        )
        all_ticks = stack(batch.withColumn("is_new", lit(True)), seen_ticks)

        def append_deduplicated() -> None:
            order_cols = ["ingest_ts", "is_new", "seq"]
            keyed_ticks = all_ticks.select(
                struct(*_TICK_COLUMNS).alias("content"), *order_cols
            )
            lagged = Series.of(
                keyed_ticks, ["content"], order_cols, stored=True
            ).previous(before=col("ingest_ts"))
            is_duplicate = col("ingest_ts") <= clock.add_minutes(
                "before", memory_minutes
            )
            deduped = lagged.rows.where(
                col("is_new") & ~coalesce(is_duplicate, lit(False))
            )
            output.accumulate(deduped.select("seq", "content.*"), batch_no)

        def save_state() -> None:
            (max_ingest_micros,) = all_ticks.agg(
                F.max(unix_micros("ingest_ts"))
            ).first()
            unexpired = all_ticks.where(
                unix_micros(clock.add_minutes("ingest_ts", memory_minutes))
                >= lit(max_ingest_micros)
            )
            state_table.replace(
                unexpired.groupBy(*_TICK_COLUMNS).agg(
                    F.max("ingest_ts").alias("ingest_ts")
                ),
                batch_no,
            )

        run_concurrently(spark, append_deduplicated, save_state)

    return foreach_batch_job(ticks, folder, process_batch, output.read)


def late_ticks_job(
    ticks: DataFrame, folder: str, timeframes: Sequence[Timeframe] = TIMEFRAMES
) -> StreamJob:
    """Build a job that appends each priced tick that arrives after its series has advanced to a later bar.

    Ticks must arrive in ``seq`` order. ``bar_ts`` is the tick's bar and ``mark_ts`` is the series'
    high watermark: its latest bar when the tick arrived.
    """
    spark = ticks.sparkSession
    schema = "seq bigint, timeframe string, symbol string, bar_ts timestamp, mark_ts timestamp, price double"
    output = Table(spark, f"{folder}/late", schema, dated_by="bar_ts")
    # Each symbol's high watermark is stored as a synthetic tick with the maximum ts and seq so far.
    watermarks = Table(
        spark, f"{folder}/reached", "symbol string, seq bigint, ts timestamp"
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        all_ticks = stack(
            filter_priced_ticks(batch).select("symbol", "seq", "ts", "price"),
            watermarks.read(before=batch_no),
        )
        out_of_order = explode_timeframes(
            with_high_watermark(all_ticks).where(col("ts") < col("high_ts")), timeframes
        )
        late_ticks = out_of_order.withColumns(
            {
                "bar_ts": clock.bucket_start("ts", col("bar_minutes")),
                "mark_ts": clock.bucket_start("high_ts", col("bar_minutes")),
            }
        ).where(col("bar_ts") < col("mark_ts"))
        new_watermarks = all_ticks.groupBy("symbol").agg(
            F.max("seq").alias("seq"), F.max("ts").alias("ts")
        )
        run_concurrently(
            spark,
            lambda: output.accumulate(late_ticks, batch_no),
            lambda: watermarks.replace(new_watermarks, batch_no),
        )

    return foreach_batch_job(ticks, folder, process_batch, output.read)
