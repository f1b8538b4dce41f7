"""Skew-tolerant window operations over ordered series of any length.

``Window.partitionBy("symbol")`` sends all of a symbol's rows to one task, and one symbol may account
for a third of the data. :class:`Series` splits long series into consecutive chunks (also called
pieces), evaluates windows per chunk, and passes each chunk the few partial aggregates or overlap
rows it needs from its neighbours. Results do not depend on the split points. When no series is
long, the plan is a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    reverse,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tickloom.functions.columns import with_computed
from tickloom.workspace import checkpoint, estimate_source_bytes

PIECE = "_piece"
PIECE_ROWS_SETTING = "spark.tickloom.pieceRows"
DEFAULT_PIECE_ROWS = 250_000

# Maximum number of split points across all series; beyond that, chunks grow instead. A series has
# one more chunk than split points, so a table with one row per chunk has under twice this many rows.
MAX_CUTS = 65_536
_LANDMARKS_PER_PIECE = 8

# Assumed row size. Skew detection is skipped for sources estimated to be smaller than one chunk.
_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be merged with the partial result of preceding rows."""

    value: Column
    over_frame: Callable[[Column], Column]
    over_piece: Callable[[Column, Column], Column]
    continued: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Build a running sum of the non-null values."""
    return RunningAggregate(
        value,
        over_frame=F.sum,
        over_piece=lambda column, _: F.sum(column),
        continued=lambda acc, current: coalesce(acc + current, acc, current),
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of the non-null values."""
    return RunningAggregate(
        value,
        over_frame=F.max,
        over_piece=lambda column, _: F.max(column),
        continued=greatest,
    )


def latest(value: Column) -> RunningAggregate:
    """Build a running aggregate that forward-fills the most recent non-null value."""
    return RunningAggregate(
        value,
        over_frame=lambda column: F.last(column, ignorenulls=True),
        over_piece=lambda column, sort_key: max_by(
            column, when(column.isNotNull(), sort_key)
        ),
        continued=lambda acc, current: coalesce(current, acc),
    )


@dataclass(frozen=True)
class Series:
    """Rows partitioned into one series per ``keys``, each ordered ascending by ``order``.

    Key and order columns must be non-null, and together they must uniquely identify a row. If any
    series is split, ``rows`` has the extra column ``_piece``, a chunk ID that is unique across all
    series and null for unsplit series.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: pa.Table | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        stored: bool = False,
    ) -> Series:
        """Detect long series in one scan of the key and order columns, and split them into chunks.

        Split series are read more than once, so their rows are checkpointed unless ``stored``
        indicates that they come directly from a table or a cache.
        """
        keys, order = tuple(keys), tuple(order)
        series = cls(rows, keys, order, _find_split_points(rows, keys, order))
        return replace(series, rows=series.placed(rows, stored))

    @classmethod
    def whole(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Wrap series that are known to be short, skipping skew detection."""
        return cls(rows, tuple(keys), tuple(order), cuts=None)

    def cut_alike(self, rows: DataFrame, **extra_keys: Sequence[str]) -> Series:
        """Build series from other rows, reusing the same split points.

        ``extra_keys`` maps each additional low-cardinality key column to its possible values.
        """
        split_points = self.cuts
        for key, values in extra_keys.items() if self.is_cut else ():
            copies = [
                split_points.append_column(key, pa.repeat(value, len(split_points)))
                for value in dict.fromkeys(values)
            ]
            split_points = _with_chunk_offsets(
                pa.concat_tables(copies).drop_columns("_first_piece")
            )
        series = Series(rows, (*self.keys, *extra_keys), self.order, split_points)
        return replace(series, rows=series.placed(rows))

    def placed(self, rows: DataFrame, stored: bool = False) -> DataFrame:
        """Assign chunk IDs to any rows that have this series' key and order columns."""
        if not self.is_cut:
            return rows
        split_points = broadcast(rows.sparkSession.createDataFrame(self.cuts))
        max_split_points = max(len(points) for points in self.cuts["_cuts"])
        chunked = _assign_chunk_ids(
            rows.join(split_points, list(self.keys), "left"),
            self.order,
            max_split_points,
        )
        chunked = chunked.select(*rows.columns, PIECE)
        return chunked if stored else checkpoint(chunked)

    @property
    def is_cut(self) -> bool:
        """Whether any series was long enough to be split."""
        return self.cuts is not None

    @property
    def piece_keys(self) -> list[str]:
        """The window partition columns: the series keys, plus the chunk ID if any series is split."""
        return [*self.keys, PIECE] if self.is_cut else list(self.keys)

    @property
    def window(self) -> WindowSpec:
        """The ordered window over one chunk."""
        return Window.partitionBy(*self.piece_keys).orderBy(*self.order)

    @property
    def cut_rows(self) -> DataFrame:
        """The rows of the series that were split."""
        return self.rows.where(col(PIECE).isNotNull())

    def result(self) -> DataFrame:
        """Return the rows as a DataFrame without the chunk ID column."""
        return self.rows.drop(PIECE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply a row-wise transformation that preserves the key, order and chunk ID columns."""
        return replace(self, rows=func(self.rows))

    def with_columns(self, **columns: Column) -> Series:
        """Add or replace columns that depend only on the current row."""
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Series:
        """Filter rows by ``condition``; later steps see only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def drop(self, *names: str) -> Series:
        """Drop columns that later steps do not need."""
        return replace(self, rows=self.rows.drop(*names))

    def running(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates over each series from its first row up to and including the current one."""
        return self._accumulate(aggregates, last_row=Window.currentRow)

    def preceding(self, **aggregates: RunningAggregate) -> Series:
        """Add aggregates over all rows before the current one; null on a series' first row."""
        return self._accumulate(aggregates, last_row=-1)

    def windowed(
        self,
        func: Callable[[DataFrame, WindowSpec], DataFrame],
        *,
        behind: int = 0,
        ahead: int = 0,
    ) -> Series:
        """Apply window functions that read at most ``behind`` preceding and ``ahead`` following rows.

        ``func`` takes the rows and their ordered window, and returns the rows with added columns.
        Each chunk is padded with that many overlap rows from its neighbours, which are removed afterwards.
        """
        if not self.is_cut:
            return replace(self, rows=func(self.rows, self.window))
        rows = self.rows.withColumn("_borrowed", lit(False))
        for count, from_preceding in ((behind, True), (ahead, False)):
            if count:
                overlap_rows = checkpoint(
                    self._neighbouring_rows(count, from_preceding)
                )
                rows = rows.unionByName(overlap_rows.withColumn("_borrowed", lit(True)))
        return replace(
            self,
            rows=func(rows, self.window).where(~col("_borrowed")).drop("_borrowed"),
        )

    def previous(self, **columns: Column) -> Series:
        """Add ``columns`` lagged by one row; null on a series' first row."""
        return self.windowed(
            lambda rows, window: rows.withColumns(
                {name: lag(column).over(window) for name, column in columns.items()}
            ),
            behind=1,
        )

    def last(self, count: int) -> DataFrame:
        """Return each series' last ``count`` rows, ranked by ``recency`` (1 is the latest).

        Chunks that lie entirely before those rows are pruned ahead of the shuffle.
        """
        rows = self.rows
        if self.is_cut:
            newest_chunk_first = Window.partitionBy(*self.keys).orderBy(desc(PIECE))
            rows_after = F.sum("count").over(newest_chunk_first) - col("count")
            chunk_sizes = self.cut_rows.groupBy(*self.piece_keys).count()
            rows = self._join_pieces(
                rows, chunk_sizes.select(*self.piece_keys, rows_after.alias("_after"))
            )
            rows = rows.where(coalesce("_after", lit(0)) < count).drop("_after", PIECE)
        newest_first = Window.partitionBy(*self.keys).orderBy(*map(desc, self.order))
        return rows.withColumn("recency", row_number().over(newest_first)).where(
            col("recency") <= count
        )

    def _join_pieces(self, rows: DataFrame, per_chunk: DataFrame) -> DataFrame:
        """Left-join a table with one row per chunk, which ``MAX_CUTS`` keeps small enough to broadcast."""
        return rows.join(
            broadcast(checkpoint(per_chunk.drop(*self.keys))), PIECE, "left"
        )

    def _accumulate(
        self, aggregates: dict[str, RunningAggregate], last_row: int
    ) -> Series:
        frame = self.window.rowsBetween(Window.unboundedPreceding, last_row)
        rows = self.rows.withColumns(
            {
                name: agg.over_frame(agg.value).over(frame)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_cut:
            return replace(self, rows=rows)

        sort_key = struct(*self.order)
        per_chunk = self.cut_rows.groupBy(*self.piece_keys).agg(
            *(
                agg.over_piece(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        preceding_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(PIECE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggregates = struct(
            *(
                agg.over_frame(col(name)).over(preceding_chunks).alias(name)
                for name, agg in aggregates.items()
            )
        )
        rows = self._join_pieces(
            rows,
            per_chunk.select(*self.piece_keys, prefix_aggregates.alias("_earlier")),
        )
        merged_aggregates = {
            name: agg.continued(col("_earlier")[name], col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, rows=rows.withColumns(merged_aggregates).drop("_earlier"))

    def _neighbouring_rows(self, count: int, from_preceding: bool) -> DataFrame:
        """Return copies of the ``count`` rows preceding or following each chunk, tagged with that chunk's ID."""
        chunk_order, row_order = (asc, desc) if from_preceding else (desc, asc)
        value_columns = [
            name for name in self.rows.columns if name not in self.piece_keys
        ]
        nearest_first = Window.partitionBy(*self.piece_keys).orderBy(
            *map(row_order, self.order)
        )
        ranked_row = struct("_distance", struct(*value_columns).alias("row"))
        boundary_rows = (
            self.cut_rows.withColumn("_distance", row_number().over(nearest_first))
            .where(col("_distance") <= count)
            .groupBy(*self.piece_keys)
            .agg(sort_array(collect_list(ranked_row), asc=False)["row"].alias("_edge"))
        )
        # A chunk can have fewer than ``count`` rows, so the overlap may span up to ``count`` chunks.
        source_chunks = (
            Window.partitionBy(*self.keys)
            .orderBy(chunk_order(PIECE))
            .rowsBetween(-count, -1)
        )
        overlap_rows = F.slice(
            reverse(flatten(collect_list("_edge").over(source_chunks))), 1, count
        )
        return boundary_rows.withColumn("_edge", overlap_rows).select(
            *self.piece_keys, inline("_edge")
        )


def _sample_positions(positions: DataFrame, share: float, max_rows: int) -> DataFrame:
    """Uniformly sample about a fraction ``share`` of the rows, up to ``max_rows``, regardless of skew.

    The rows with the lowest hashes are selected. The hash uses only the key and order columns, so
    Spark pushes the filter below any aggregation that produced them.
    """
    row_hash = xxhash64(*positions.columns)

    def sample_by_hash(rows: DataFrame, share: float) -> DataFrame:
        return rows.where(row_hash <= min(int(2**64 * share), 2**64 - 1) - 2**63)

    samples = sample_by_hash(positions, share)
    # The exact limit runs in a single task, so downsample first if the source could far exceed it.
    if estimate_source_bytes(positions) * share > max_rows:
        samples = checkpoint(samples)
        samples = sample_by_hash(
            samples, share * 2 * max_rows / max(1, samples.count())
        )
    return samples.orderBy(row_hash).limit(max_rows)


def get_rows_per_chunk(spark: SparkSession) -> int:
    """Return the target chunk size: the approximate number of rows of one key that a task processes."""
    rows_per_chunk = int(spark.conf.get(PIECE_ROWS_SETTING, str(DEFAULT_PIECE_ROWS)))
    if rows_per_chunk < 1:
        raise ValueError(
            f"{PIECE_ROWS_SETTING} must be at least 1, got {rows_per_chunk}"
        )
    return rows_per_chunk


def _find_split_points(
    rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]
) -> pa.Table | None:
    """Return each long series' first chunk ID and sorted split points, taken from every nth sampled row."""
    rows_per_chunk = get_rows_per_chunk(rows.sparkSession)
    if estimate_source_bytes(rows) < rows_per_chunk * _BYTES_PER_ROW:
        return None
    samples_per_chunk = min(_LANDMARKS_PER_PIECE, rows_per_chunk)
    samples = _sample_positions(
        rows.select(*keys, *order),
        samples_per_chunk / rows_per_chunk,
        MAX_CUTS * samples_per_chunk,
    )
    sample_rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    split_points = (
        samples.withColumn("_passed", sample_rank - 1)
        .where((col("_passed") > 0) & (col("_passed") % samples_per_chunk == 0))
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order))).alias("_cuts"))
        # Splitting a series into only two chunks is not worth the extra passes.
        .where(array_size("_cuts") > 1)
        .toArrow()
    )
    return _with_chunk_offsets(split_points) if len(split_points) else None


def _with_chunk_offsets(cuts: pa.Table) -> pa.Table:
    chunk_counts = np.array([len(points) + 1 for points in cuts["_cuts"]], np.int32)
    return cuts.append_column(
        "_first_piece", pa.array(np.cumsum(chunk_counts, dtype=np.int32) - chunk_counts)
    )


def _assign_chunk_ids(
    rows: DataFrame, order: tuple[str, ...], max_split_points: int
) -> DataFrame:
    """Assign chunk IDs by counting the ``_cuts`` at or before each row with a codegen-friendly binary search."""
    chunk_index = col("_passed")
    rows = rows.withColumn("_passed", lit(0))
    for power in reversed(range(max_split_points.bit_length())):
        candidate_index = chunk_index + 2**power
        is_at_or_after_split = try_element_at("_cuts", candidate_index) <= struct(
            *order
        )
        rows = rows.withColumn(
            "_passed",
            when(is_at_or_after_split, candidate_index).otherwise(chunk_index),
        )
    return with_computed(rows, **{PIECE: col("_first_piece") + chunk_index})
