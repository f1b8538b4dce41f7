"""Pairwise Pearson correlation of symbols' returns over their shared timestamps.

Exact results require evaluating every pair, but not materialising each pair as a row. Symbols are
hashed into blocks, and Spark co-locates each pair of blocks as a *tile*. A task splits the blocks into
strips and evaluates one pair of strips, a *subtile*, at a time, streaming their returns week by week
from a temporary file through a few matrix products. Only one subtile's pairs are held in memory, so
the block count is independent of the history length. Each task emits only each symbol's top peers, or
one edge per symbol, and Spark merges the per-tile results.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations_with_replacement, product
from math import ceil, sqrt
from tempfile import TemporaryFile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    unix_micros,
    xxhash64,
)

from tickloom.functions import clock
from tickloom.functions.batches import iter_consecutive_groups
from tickloom.functions.moments import Moments
from tickloom.operators.components import (
    find_connected_components,
    find_local_components,
)
from tickloom.operators.market_stats import MIN_SHARED_RETURNS
from tickloom.workspace import broadcast_if_small, checkpoint

# Round correlations to this many decimals for ranking and comparison, so floating-point error does not break ties.
DECIMALS = 6

# Approximate maximum block size; a task holds one week of returns for two blocks in memory.
_SYMBOLS_PER_BLOCK = 2048

# Side length of a subtile, whose moments take 3 MB. Smaller blocks are not split for parallelism.
_SYMBOLS_PER_STRIP = 256

_SLICE_MINUTES = 7 * clock.MINUTES_PER_DAY

# One time slice of a strip's returns in sparse (COO) format: rows index symbols and columns index timestamps.
_CELL_SCHEMA = pa.schema(
    {"row": pa.int32(), "column": pa.int32(), "log_return": pa.float64()}
)


def find_top_correlated_peers(
    returns: DataFrame,
    places: int = 5,
    min_shared: int = MIN_SHARED_RETURNS,
    blocks: int | None = None,
) -> DataFrame:
    """Return the ``places`` most correlated peers of each symbol, breaking ties by name."""
    schema = (
        "symbol string, peer string, n_shared bigint, correlation double, score double"
    )
    candidates = _map_tiles(
        returns,
        lambda tile: _top_peers_in_tile(tile, places),
        schema,
        min_shared,
        blocks,
    )
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("score"), "peer")
    )
    top_peers = candidates.withColumn("place", rank).where(col("place") <= places)
    return top_peers.select("symbol", "place", "peer", "n_shared", "correlation")


def find_correlation_groups(
    returns: DataFrame,
    symbols: DataFrame,
    threshold: float = 0.6,
    min_shared: int = MIN_SHARED_RETURNS,
    blocks: int | None = None,
) -> DataFrame:
    """Group ``symbols`` into connected components, linking pairs with a correlation of at least ``threshold``."""
    schema = "node string, root string"
    edges = _map_tiles(
        returns,
        lambda tile: _component_edges_in_tile(tile, threshold),
        schema,
        min_shared,
        blocks,
    )
    roots = find_connected_components(edges).withColumnsRenamed(
        {"node": "symbol", "root": "group_symbol"}
    )
    group_sizes = roots.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        symbols.join(roots, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .join(group_sizes, "group_symbol", "left")
        .select(
            "symbol", "group_symbol", coalesce("group_size", lit(1)).alias("group_size")
        )
    )


def choose_block_count(n_symbols: int, n_cores: int) -> int:
    """Choose enough blocks to fit a tile in a task and keep all cores busy. Returns are replicated once per block."""
    return ceil(
        max(
            1,
            n_symbols / _SYMBOLS_PER_BLOCK,
            min(n_symbols / _SYMBOLS_PER_STRIP, sqrt(2 * n_cores)),
        )
    )


class _Patch(NamedTuple):
    """A subtile: two strips of tile symbol indices, with each pair's shared timestamp count and correlation (or NaN)."""

    own: np.ndarray
    others: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray

    def from_each_side(self) -> list["_Patch"]:
        """Return this subtile and, unless it is on the diagonal, its transpose."""
        transposed = _Patch(self.others, self.own, self.shared.T, self.correlation.T)
        return [self] if np.array_equal(self.own, self.others) else [self, transposed]


class _Tile(NamedTuple):
    """Two blocks' symbols sorted by name, and their subtiles, which pair each strip with the others in that order."""

    symbols: pa.Array
    patches: Iterator[_Patch]

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch], min_shared: int) -> "_Tile":
        """Build a tile from rows sorted by ``slice``. The first slice is a header that only lists the symbols."""
        slices = (
            pa.Table.from_batches(group).combine_chunks()
            for _, group in iter_consecutive_groups(batches, ["slice"])
        )
        tile_symbols = next(slices).sort_by("symbol")
        return cls(
            tile_symbols["symbol"].combine_chunks(),
            _iter_subtiles(tile_symbols, slices, min_shared),
        )


def _split_into_strips(
    tile_symbols: pa.Table,
) -> tuple[list[np.ndarray], Iterator[tuple[int, int]]]:
    """Return a tile's strips as indices into ``tile_symbols``, and the pair of strip indices for each subtile."""
    blocks = tile_symbols["block"].to_numpy()
    partner_block = tile_symbols["partner"][0].as_py()
    left_strips, right_strips = (
        [
            indices[start : start + _SYMBOLS_PER_STRIP]
            for start in range(0, len(indices), _SYMBOLS_PER_STRIP)
        ]
        for indices in (
            np.flatnonzero(blocks == blocks[0]),
            np.flatnonzero(blocks == partner_block),
        )
    )
    if blocks[0] == partner_block:
        return left_strips, combinations_with_replacement(range(len(left_strips)), 2)
    return left_strips + right_strips, product(
        range(len(left_strips)),
        range(len(left_strips), len(left_strips) + len(right_strips)),
    )


def _iter_subtiles(
    tile_symbols: pa.Table, slices: Iterator[pa.Table], min_shared: int
) -> Iterator[_Patch]:
    """Yield each subtile, computed over the full history. ``slices`` is single-pass, so it is spilled to disk."""
    strips, strip_pairs = _split_into_strips(tile_symbols)
    with TemporaryFile() as spill_file:
        slice_widths = []
        with pa.ipc.new_file(spill_file, _CELL_SCHEMA) as writer:
            for slice_returns in slices:
                times = pc.unique(
                    pc.struct_field(pc.list_flatten(slice_returns["points"]), "time")
                ).sort()
                slice_widths.append(len(times))
                for strip in strips:
                    writer.write_batch(
                        _to_matrix_cells(
                            slice_returns, tile_symbols["symbol"].take(strip), times
                        )
                    )
        reader = pa.ipc.open_file(spill_file)

        def read_matrices(strip_idx: int) -> Iterator[np.ndarray]:
            for slice_idx, width in enumerate(slice_widths):
                rows, columns, values = map(
                    np.asarray,
                    reader.get_batch(slice_idx * len(strips) + strip_idx).columns,
                )
                matrix = np.full((len(strips[strip_idx]), width), np.nan)
                matrix[rows, columns] = values
                yield matrix

        for left, right in strip_pairs:
            moments = reduce(
                Moments.merged,
                map(Moments.of, read_matrices(left), read_matrices(right)),
            )
            correlation = moments.correlation(min_shared)
            if left == right:
                np.fill_diagonal(correlation, np.nan)
            yield _Patch(strips[left], strips[right], moments.shared, correlation)


def _to_matrix_cells(
    slice_returns: pa.Table, symbols: pa.ChunkedArray, times: pa.Array
) -> pa.RecordBatch:
    """Convert one slice's returns for ``symbols`` to the cells of a sparse ``symbols`` by ``times`` matrix."""
    point_lists = (
        slice_returns["points"]
        .take(pc.index_in(symbols, slice_returns["symbol"]))
        .combine_chunks()
    )
    points = point_lists.flatten()
    cells = [
        point_lists.value_parent_indices(),
        pc.index_in(points.field("time"), times),
        points.field("log_return"),
    ]
    return pa.record_batch(cells, schema=_CELL_SCHEMA)


def _top_peers_in_tile(tile: _Tile, places: int) -> Iterator[pa.RecordBatch]:
    """Yield each symbol's top peers. The running top peers precede each subtile's candidates, so ties break by name."""
    top_peers = np.full((3, len(tile.symbols), max(places, 0)), np.nan)
    for subtile in (
        view for original in tile.patches for view in original.from_each_side()
    ):
        new_candidates = np.broadcast_arrays(
            subtile.correlation, subtile.shared, subtile.others
        )
        candidates = np.concatenate([top_peers[:, subtile.own], new_candidates], axis=2)
        score = np.fmax(np.round(candidates[0], DECIMALS), -np.inf)
        rows = np.arange(len(subtile.own))
        for rank in range(places):
            best_idx = score.argmax(axis=1)
            top_peers[:, subtile.own, rank] = np.where(
                score[rows, best_idx] >= -1, candidates[:, rows, best_idx], np.nan
            )
            score[rows, best_idx] = -np.inf
    rows, columns = np.nonzero(~np.isnan(top_peers[0]))
    correlation, n_shared, peers = top_peers[:, rows, columns]
    yield pa.record_batch(
        {
            "symbol": tile.symbols.take(rows),
            "peer": tile.symbols.take(peers.astype(np.int64)),
            "n_shared": n_shared.astype(np.int64),
            "correlation": correlation,
            "score": np.round(correlation, DECIMALS),
        }
    )


def _component_edges_in_tile(tile: _Tile, threshold: float) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root symbol to the minimum symbol in its component within the tile."""
    root = nodes = np.arange(len(tile.symbols))
    for subtile in tile.patches:
        rows, columns = np.nonzero(np.round(subtile.correlation, DECIMALS) >= threshold)
        root = find_local_components(
            len(nodes), root[subtile.own[rows]], root[subtile.others[columns]]
        )[root]
    yield pa.record_batch(
        {"node": tile.symbols, "root": tile.symbols.take(root)}
    ).filter(root != nodes)


def _map_tiles(
    returns: DataFrame,
    evaluate_tile: Callable[[_Tile], Iterator[pa.RecordBatch]],
    schema: str,
    min_shared: int,
    blocks: int | None,
) -> DataFrame:
    """Apply ``evaluate_tile`` to every tile, excluding symbols with too few returns to have a correlation."""
    point = struct(unix_micros("bar_ts").alias("time"), "log_return")
    week = unix_micros(clock.bucket_start("bar_ts", _SLICE_MINUTES)).alias("slice")
    weekly_returns = checkpoint(
        returns.groupBy("symbol", week).agg(collect_list(point).alias("points"))
    )
    return_counts = weekly_returns.groupBy("symbol").agg(
        F.sum(array_size("points")).alias("length")
    )
    eligible_symbols = broadcast_if_small(
        return_counts.where(col("length") >= min_shared).select("symbol")
    )
    n_cores = weekly_returns.sparkSession.sparkContext.defaultParallelism
    blocks = blocks or choose_block_count(eligible_symbols.count(), n_cores)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tile_batches in iter_consecutive_groups(batches, ["tile"]):
            yield from evaluate_tile(_Tile.of(tile_batches, min_shared))

    return (
        weekly_returns.join(eligible_symbols, "symbol", "left_semi")
        .unionByName(
            eligible_symbols.withColumn("slice", lit(-(2**63))),
            allowMissingColumns=True,
        )
        .withColumn("block", pmod(xxhash64("symbol"), lit(blocks)))
        .withColumn("partner", explode(sequence(lit(0), lit(blocks - 1))))
        .withColumn(
            "tile", least("block", "partner") * blocks + greatest("block", "partner")
        )
        .repartition(min(blocks * blocks, 4 * n_cores), "tile")
        .sortWithinPartitions("tile", "slice")
        .mapInArrow(evaluate_partition, schema)
    )
