"""Live jobs that turn raw feed messages into enriched bars and write them to a table, CSV files and a log."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tickloom.market import BUFFER_TICKS, MARKET, TIMEFRAMES, Timeframe
from tickloom.operators.buffer import compute_buffered_snapshots
from tickloom.operators.history import stack
from tickloom.operators.indicators import LIVE_RULES, indicators_from_state
from tickloom.operators.series import Series, running_max, total
from tickloom.schemas import BAR_KEY, OHLCV
from tickloom.streaming.carried import SymbolStateStore
from tickloom.streaming.indicators import (
    close_bars,
    is_newly_closed,
    get_next_tails,
    open_tail_schema,
)
from tickloom.streaming.intake import ARRIVAL_ORDER, FeedIngestor
from tickloom.streaming.job import StreamJob, foreach_batch_job
from tickloom.streaming.sinks import BarSink
from tickloom.workspace import Cache, caching, run_concurrently

_BUFFER_SCHEMA = "symbol string, msg_id bigint, pos int, ts timestamp, price double, volume double, high_ts timestamp"
_TAIL_SCHEMA = f"{open_tail_schema(LIVE_RULES)}, open double, high double, low double, open_ts timestamp"

# Takes a batch's ticks and the previous state; returns the new bars and the state to save.
StateUpdateFn = Callable[[DataFrame, DataFrame, Cache], tuple[DataFrame, DataFrame]]


def open_bars_job(
    messages: DataFrame,
    folder: str,
    instruments: DataFrame,
    subscriptions: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    capacity: int = BUFFER_TICKS,
    zone: str = MARKET.zone,
) -> StreamJob:
    """Build a job that writes each bar on its first tick and never updates it.

    Messages must arrive in ``msg_id`` order. Indicators are computed from the symbol's last ``capacity``
    ticks. A late tick emits no bar, but it is still buffered and so affects later indicators.
    """

    def update_state(
        ticks: DataFrame, buffers: DataFrame, cache: Cache
    ) -> tuple[DataFrame, DataFrame]:
        all_ticks = stack(
            ticks.withColumn("is_new", lit(True)),
            buffers.withColumn("is_new", lit(False)),
        )
        series = (
            Series.of(all_ticks, ["symbol"], ARRIVAL_ORDER, stored=True)
            .preceding(high_ts=running_max(greatest("ts", "high_ts")))
            .running(seq=total(lit(1)))
            .transform(cache)
        )
        return compute_buffered_snapshots(
            series.rows, timeframes, capacity, LIVE_RULES
        ), series.last(capacity).where("is_new")

    def trim_to_capacity(ticks: DataFrame) -> DataFrame:
        return (
            Series.whole(ticks, ["symbol"], ARRIVAL_ORDER)
            .last(capacity)
            .drop("recency")
        )

    spark = messages.sparkSession
    ingestor = FeedIngestor(folder, instruments, subscriptions)
    sink = BarSink(spark, folder, timeframes, zone)
    buffer_store = SymbolStateStore(
        spark, f"{folder}/buffers", _BUFFER_SCHEMA, trim_to_capacity
    )
    return _feed_job(messages, folder, ingestor, update_state, buffer_store, sink)


def closed_bars_job(
    messages: DataFrame,
    folder: str,
    instruments: DataFrame,
    subscriptions: DataFrame,
    timeframes: Sequence[Timeframe] = TIMEFRAMES,
    zone: str = MARKET.zone,
) -> StreamJob:
    """Build a job that writes each bar when a tick from a later bucket closes it.

    Messages must arrive in ``msg_id`` order. Indicators are computed over all closed bars of a series.
    """

    def update_state(
        ticks: DataFrame, tails: DataFrame, cache: Cache
    ) -> tuple[DataFrame, DataFrame]:
        arrivals = Series.of(ticks, ["symbol"], ARRIVAL_ORDER, stored=True)
        sequenced_ticks = arrivals.running(
            seq=total(lit(1)), high_ts=running_max(col("ts"))
        ).result()
        state = close_bars(
            sequenced_ticks, tails, timeframes, LIVE_RULES, cache
        ).transform(cache)
        closed_bars = state.rows.where(is_newly_closed()).select(
            *BAR_KEY, *OHLCV, *indicators_from_state(LIVE_RULES)
        )
        return closed_bars, get_next_tails(state, LIVE_RULES)

    spark = messages.sparkSession
    ingestor = FeedIngestor(folder, instruments, subscriptions)
    sink = BarSink(spark, folder, timeframes, zone)
    return _feed_job(
        messages,
        folder,
        ingestor,
        update_state,
        SymbolStateStore(spark, f"{folder}/tails", _TAIL_SCHEMA),
        sink,
    )


def _feed_job(
    messages: DataFrame,
    folder: str,
    ingestor: FeedIngestor,
    update_state: StateUpdateFn,
    store: SymbolStateStore,
    sink: BarSink,
) -> StreamJob:
    spark = messages.sparkSession

    def build_bars(ticks: DataFrame, batch_no: int, cache: Cache) -> None:
        bars, new_state = update_state(ticks, store.of_symbols(ticks, batch_no), cache)
        run_concurrently(
            spark,
            lambda: sink.append(bars, batch_no),
            lambda: store.save(new_state, batch_no),
        )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        with caching() as cache:
            validated = cache(ingestor.examine(batch, batch_no))
            run_concurrently(
                spark,
                lambda: ingestor.record(validated, batch_no),
                lambda: build_bars(
                    ingestor.admit(validated, batch_no), batch_no, cache
                ),
            )

    return foreach_batch_job(messages, folder, process_batch, sink.read)
