"""Resume from the CSV output of an earlier live job without writing duplicate bars."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from tickloom.functions import clock
from tickloom.functions.numbers import zero_if_null
from tickloom.functions.timeframes import explode_timeframes
from tickloom.market import MARKET, TIMEFRAMES, Timeframe
from tickloom.operators.history import filter_after_watermarks, get_series_watermarks
from tickloom.operators.series import Series, running_max
from tickloom.operators.ticks import filter_priced_ticks
from tickloom.schemas import BAR_KEY, BAR_KEY_SCHEMA, SERIES_KEY
from tickloom.sources import bar_csv
from tickloom.sources.table import Table, bar_table
from tickloom.streaming.job import StreamJob, foreach_batch_job
from tickloom.workspace import Cache, caching, run_concurrently


def resume_job(
    ticks: DataFrame,
    folder: str,
    csv_folder: str,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> StreamJob:
    """Build a job that appends the first tick of each bar later than those in the live files in ``csv_folder``.

    Ticks must arrive in ``seq`` order. The files are read only for the first batch and are never
    modified; after that, the job tracks each series' last written bar in its own state table.
    """
    spark = ticks.sparkSession
    output = bar_table(
        spark,
        f"{folder}/bars",
        f"{BAR_KEY_SCHEMA}, seq bigint, price double, volume double",
        zone,
    )
    last_bars = Table(spark, f"{folder}/last_bars", BAR_KEY_SCHEMA)

    def read_previous_bars(batch_no: int) -> DataFrame:
        if batch_no > 0:
            return last_bars.read(before=batch_no)
        return bar_csv.scan_bars(
            spark, csv_folder, bar_csv.LIVE_LAYOUT, timeframes, zone
        )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with caching() as cache:
            watermarks = cache(get_series_watermarks(read_previous_bars(batch_no)))
            new_bars = cache(
                filter_after_watermarks(
                    _get_bucket_opening_ticks(
                        filter_priced_ticks(batch), timeframes, cache
                    ),
                    watermarks,
                )
            )
            new_watermarks = (
                new_bars.select(*BAR_KEY)
                .union(watermarks)
                .groupBy(*SERIES_KEY)
                .agg(F.max("bar_ts").alias("bar_ts"))
            )
            run_concurrently(
                spark,
                lambda: output.accumulate(new_bars, batch_no),
                lambda: last_bars.replace(new_watermarks, batch_no),
            )

    return foreach_batch_job(ticks, folder, process_batch, output.read)


def _get_bucket_opening_ticks(
    ticks: DataFrame, timeframes: Sequence[Timeframe], cache: Cache
) -> DataFrame:
    """Return, per timeframe, the ticks that fall in a later bucket than all preceding ticks of their symbol."""
    base_bucket = clock.bucket_start(
        "ts", gcd(*(timeframe.minutes for timeframe in timeframes))
    )
    first_ticks = ticks.groupBy("symbol", base_bucket.alias("ts")).agg(
        F.min("seq").alias("seq"),
        min_by("price", "seq").alias("price"),
        min_by(zero_if_null("volume"), "seq").alias("volume"),
    )
    arrivals = Series.of(
        cache(first_ticks), ["symbol"], ["seq"], stored=True
    ).preceding(high_ts=running_max(col("ts")))
    return (
        explode_timeframes(arrivals.result(), timeframes)
        .withColumn("bar_ts", clock.bucket_start("ts", col("bar_minutes")))
        .where(col("high_ts").isNull() | (col("bar_ts") > col("high_ts")))
    )
