"""Jobs that build and maintain bar history tables.

``fetched`` candles are ordered by ``candle_id`` and ``stored`` rows by ``row_id``. Incremental
jobs read and overwrite only the timeframe and date partitions affected by their input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.functions import clock
from tickloom.market import FIFTEEN_MINUTE, MARKET, Timeframe
from tickloom.operators.bars import ohlcv
from tickloom.operators.history import (
    preferred_value,
    first_by,
    deduplicate_stored_bars,
    last_by,
    deduplicate_bars,
    stack,
)
from tickloom.operators.indicators import (
    BATCH_RULES,
    IndicatorRules,
    indicators_from_state,
    with_indicators,
    with_indicator_state,
)
from tickloom.operators.series import Series
from tickloom.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    BAR_KEY_SCHEMA,
    ENRICHED_BAR_SCHEMA,
    OHLCV,
    SERIES_KEY,
    double_columns_ddl,
)
from tickloom.sources.table import Table, bar_table
from tickloom.workspace import broadcast_if_small, checkpoint

_RUNNING_TOTALS = ("bar_no", "turnover", "traded")

# Initial lookback from a change when searching for the series' anchor bar; covers a weekend plus a holiday.
_ANCHOR_DAYS = 4


def _overwrite_table(bars: DataFrame, folder: str, zone: str) -> Table:
    table = bar_table(bars.sparkSession, folder, bars.schema, zone)
    table.replace(bars)
    return table


def build_from_ticks(
    ticks: DataFrame,
    folder: str,
    timeframe: Timeframe = FIFTEEN_MINUTE,
    rules: IndicatorRules = BATCH_RULES,
    zone: str = MARKET.zone,
) -> Table:
    """Build bars and indicators from these ticks only, and merge them into the table in ``folder``.

    Existing bars take precedence, so late-arriving ticks cannot modify them and the job is idempotent.
    """
    bars = with_indicators(ohlcv(ticks, timeframe.minutes), ["symbol"], rules=rules)
    bars = bars.withColumn("timeframe", lit(timeframe.label)).select(
        *BAR_KEY, *OHLCV, *rules.names
    )
    table = bar_table(ticks.sparkSession, folder, bars.schema, zone)
    table.append_missing(bars, BAR_KEY)
    return table


def rebuild(
    stored: DataFrame,
    fetched: DataFrame,
    folder: str,
    rules: IndicatorRules = BATCH_RULES,
    zone: str = MARKET.zone,
) -> Table:
    """Overwrite the history with the latest version of each bar, recomputing indicators for each series."""
    latest_bars = deduplicate_bars(
        stack(stored, fetched), last_by("candle_id"), first_by("row_id")
    )
    return _overwrite_table(with_indicators(latest_bars, rules=rules), folder, zone)


def deduplicate(stored: DataFrame, folder: str, zone: str = MARKET.zone) -> Table:
    """Overwrite the history, keeping the first row for each bar key."""
    return _overwrite_table(deduplicate_stored_bars(stored), folder, zone)


def get_merge_table(spark: SparkSession, folder: str, zone: str = MARKET.zone) -> Table:
    """Return the target table for :func:`merge`. ``run_id`` identifies the run that inserted each bar."""
    return bar_table(
        spark,
        folder,
        f"{BAR_KEY_SCHEMA}, run_id bigint, {double_columns_ddl(OHLCV)}",
        zone,
    )


def init_merged_history(history: Table, stored: DataFrame) -> None:
    """Create the history, if it does not exist, from the first stored row per bar key with a null ``run_id``."""
    if not history.exists():
        history.replace(
            deduplicate_bars(stored, first_by("row_id")).withColumn("run_id", lit(None))
        )


def merge(history: Table, fetched: DataFrame) -> None:
    """Insert the first version of each bar missing from the history. Existing bars are never updated."""
    history.append_missing(
        deduplicate_bars(fetched, first_by("candle_id"), values=["run_id", *OHLCV]),
        BAR_KEY,
    )


def _detect_changes(
    existing: DataFrame, fetched: DataFrame, preserved_cols: list[str]
) -> DataFrame:
    """Return each bar's latest values, its existing ``preserved_cols`` and its ``change`` type (null if unchanged)."""
    old_row = first_by("is_old")
    new_row = last_by("candle_id")
    old_values, new_values = (
        struct(*(preferred_value(name, row).alias(name) for name in OHLCV))
        for row in (old_row, new_row)
    )
    is_updated = (count("candle_id") > 0) & (old_values != new_values)
    return (
        stack(
            existing.withColumn("is_old", lit(True)),
            fetched.select("candle_id", *BAR_KEY, *OHLCV),
        )
        .groupBy(*BAR_KEY)
        .agg(
            *(preferred_value(name, new_row, old_row).alias(name) for name in OHLCV),
            *(preferred_value(name, old_row).alias(name) for name in preserved_cols),
            when(count("is_old") == 0, "inserted")
            .when(is_updated, "updated")
            .alias("change"),
        )
    )


def get_upsert_table(
    spark: SparkSession, folder: str, zone: str = MARKET.zone
) -> Table:
    """Return the target table for :func:`upsert`. ``action`` records each bar's latest change type."""
    return bar_table(spark, folder, f"{BAR_SCHEMA}, action string", zone)


def upsert(history: Table, fetched: DataFrame) -> None:
    """Upsert each bar's latest version as ``inserted`` or ``updated``. Unchanged bars keep their ``action``."""
    compared = _detect_changes(history.read_around(fetched), fetched, ["action"])
    history.replace_partitions(
        compared.withColumn("action", coalesce("change", "action"))
    )


def get_enriched_table(
    spark: SparkSession, folder: str, zone: str = MARKET.zone
) -> Table:
    """Return the target table for :func:`update_indicators`, which stores enriched bars and running totals."""
    return bar_table(
        spark,
        folder,
        f"{ENRICHED_BAR_SCHEMA}, bar_no bigint, turnover double, traded double",
        zone,
    )


def _select_enriched_rows(state: Series, *extra_cols: str) -> DataFrame:
    return state.rows.select(
        *BAR_KEY,
        *OHLCV,
        *indicators_from_state(BATCH_RULES),
        *_RUNNING_TOTALS,
        *extra_cols,
    )


def init_enriched_history(history: Table, bars: DataFrame) -> None:
    """Overwrite the history with ``bars`` and their indicators. ``bars`` must have one row per key."""
    history.replace(
        _select_enriched_rows(
            with_indicator_state(Series.of(bars, SERIES_KEY, ["bar_ts"]), BATCH_RULES)
        )
    )


def update_indicators(history: Table, fetched: DataFrame) -> DataFrame:
    """Upsert candles into an enriched history and recompute each series from its earliest change.

    Recomputation resumes from the running totals stored a few bars before that change rather than from
    the start of the series. Returns the changed series with that change's bar timestamp as ``dirty_from``.
    """
    compared = _detect_changes(history.read_around(fetched), fetched, [])
    changed = checkpoint(compared.where(col("change").isNotNull()).drop("change"))
    dirty_series = broadcast_if_small(
        changed.groupBy(*SERIES_KEY).agg(F.min("bar_ts").alias("dirty_from"))
    )
    stored, anchors = _read_from_anchors(history, dirty_series)

    bar_ts = col("bar_ts")
    anchor_ts = col("anchor_ts")
    to_recompute = checkpoint(
        stack(stored, changed.join(dirty_series, list(SERIES_KEY)))
        .join(anchors, list(SERIES_KEY), "left")
        .where(anchor_ts.isNull() | (bar_ts >= anchor_ts))
        # A changed bar has no running totals yet, so its null bar_no sorts before the stored row it replaces.
        .withColumn(
            "_version",
            row_number().over(Window.partitionBy(*BAR_KEY).orderBy("bar_no")),
        )
        .where(col("_version") == 1)
    )
    state = with_indicator_state(
        Series.of(to_recompute, SERIES_KEY, ["bar_ts"], stored=True),
        BATCH_RULES,
        bar_ts == anchor_ts,
    )
    recomputed = _select_enriched_rows(state, "dirty_from").where(
        bar_ts >= col("dirty_from")
    )

    unchanged = history.read_around(to_recompute).join(
        dirty_series, list(SERIES_KEY), "left"
    )
    unchanged = unchanged.where(
        col("dirty_from").isNull() | (bar_ts < col("dirty_from"))
    )
    history.replace_partitions(unchanged.unionByName(recomputed))
    return dirty_series


def _read_from_anchors(
    history: Table, dirty_series: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the dirty series' stored bars, going back at least to their anchors, along with those anchors.

    Reads only the date partitions from shortly before the earliest change onward. Older partitions are
    scanned only for series with no anchor in that range, such as new or long-inactive series.
    """
    start_date = dirty_series.agg(
        date_sub(clock.local_date(F.min("dirty_from"), history.zone), _ANCHOR_DAYS)
    ).first()[0]
    is_recent = col("trade_date") >= lit(start_date)
    stored = checkpoint(
        history.scan()
        .where(is_recent)
        .drop("trade_date")
        .join(dirty_series, list(SERIES_KEY))
    )
    anchors = broadcast_if_small(_find_anchors(stored))
    unanchored = dirty_series.join(anchors, list(SERIES_KEY), "left_anti")
    older_bars = history.scan().where(~is_recent).drop("trade_date")
    if unanchored.isEmpty() or older_bars.isEmpty():
        return stored, anchors
    stored = stored.unionByName(
        checkpoint(older_bars.join(broadcast_if_small(unanchored), list(SERIES_KEY)))
    )
    return stored, broadcast_if_small(_find_anchors(stored))


def _find_anchors(stored: DataFrame) -> DataFrame:
    """Find each series' anchor: the latest bar with a non-null close at least one RSI period before ``dirty_from``.

    A series with no such bar gets a null ``anchor_ts`` if its first bar is in ``stored``, and is omitted otherwise.
    """
    clean_bar_no = when(col("bar_ts") < col("dirty_from"), col("bar_no"))
    cutoffs = stored.groupBy(*SERIES_KEY).agg(
        (F.max(clean_bar_no) + 1 - BATCH_RULES.period).alias("latest_no")
    )
    is_eligible = col("close").isNotNull() & (clean_bar_no <= col("latest_no"))
    candidates = stored.join(broadcast_if_small(cutoffs), list(SERIES_KEY)).where(
        is_eligible | (col("bar_no") == 1)
    )
    return candidates.groupBy(*SERIES_KEY).agg(
        F.max(when(is_eligible, col("bar_ts"))).alias("anchor_ts")
    )
