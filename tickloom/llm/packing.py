"""Pack documents into fixed-length training windows that each mix the sources in their target proportions.

Each source is treated as a queue of tokens. Deficit round-robin interleaves the queues into one stream,
one window of tokens per round, and the stream is split into windows. Only the last window is padded.

Texts are tokenised once and materialised as a table in the shared folder. Each document's queue offset
is derived from per-task token counts alone, so documents are split within their partition. If every
source has a turn in every round, no tokens are shuffled until :func:`assemble_windows`. Otherwise the
number of sources is unbounded, and turns are shuffled by round to compute their stream positions.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    crc32,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    substring,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.corpus import select_texts
from tickloom.llm.round_robin import (
    RoundRobin,
    Turns,
    expand_ranges,
    split_into_min_length_turns,
)
from tickloom.llm.vocabulary import CachingEncoder, broadcast_encoder
from tickloom.llm.words import slice_batches, get_raw_bytes
from tickloom.workspace import materialize_as_parquet, broadcast_if_small, checkpoint

WINDOW = 2048
END_OF_DOCUMENT = 1

# A source allotted fewer tokens per window accumulates its deficit up to this size, to avoid fragmenting its documents.
MIN_QUANTUM = 16

# Token ids are stored contiguously as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_TOKEN_SCHEMA = "doc_id bigint, source string, queue binary, shard int, place bigint, doc_tokens bigint, ids binary"
_TURN_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, queue binary, waits boolean, "
    "round bigint, place bigint, start bigint, length bigint, ids binary"
)
_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, "
    "start bigint, length bigint, sequence_id bigint, offset bigint, ids binary"
)


def pack(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    window: int = WINDOW,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Pack documents into windows, returning one row per document piece with its token ``ids`` and position.

    ``start`` and ``length`` locate a piece within its document's ``doc_tokens`` ids, which end with
    ``end_id``; ``sequence_id`` and ``offset`` locate it within a window. Each input row is packed as a
    separate document, including empty and duplicate rows. A null source is treated as "". Within a
    source, documents follow the input partition order.

    ``weights`` are the target proportions by source and default to the corpus proportions. Once a source
    is exhausted its share is redistributed to the others. Sources without a weight are packed last.
    """
    if window < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("the window must be positive, and no weight negative")
    queued_docs = select_texts(
        docs, "source", coalesce("source", lit("")).cast("binary").alias("queue")
    )
    tokens = materialize_as_parquet(
        _tokenise_docs(
            queued_docs, broadcast_encoder(docs.sparkSession, tokenizer_path), end_id
        ),
        "tokens",
    )

    shards = checkpoint(
        tokens.groupBy("queue", "shard").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queues = _build_queues(shards, weights, window)
    shard_offset = _exclusive_prefix_sum(
        "tokens", Window.partitionBy("queue").orderBy("shard")
    )
    shards = shards.select("queue", "shard", shard_offset.alias("ahead"))

    def apply_shard_offsets(shard_offsets: DataFrame) -> DataFrame:
        joined = tokens.join(broadcast_if_small(shard_offsets), ["queue", "shard"])
        return joined.withColumn("place", col("ahead") + col("place"))

    if not queues.where(col("quantum") < MIN_QUANTUM).isEmpty():
        docs_with_quanta = apply_shard_offsets(shards.join(queues, "queue"))
        turns = docs_with_quanta.mapInArrow(
            lambda batches: map(_split_into_turns, slice_batches(batches, "ids")),
            _TURN_SCHEMA,
        )
        return _split_at_window_boundaries(_assign_positions(turns), window)

    # Safe to collect: with no small quanta, there are at most window / MIN_QUANTUM weighted queues, and as many unweighted.
    queue_rows = sorted(queues.select("queue", "total", "weight").collect())
    queue_names = [bytes(row.queue) for row in queue_rows]
    schedule = RoundRobin.of(
        [row.total for row in queue_rows], [row.weight for row in queue_rows], window
    )
    return apply_shard_offsets(shards).mapInArrow(
        lambda batches: (
            _split_into_pieces(batch, queue_names, schedule, window)
            for batch in slice_batches(batches, "ids")
        ),
        _PIECE_SCHEMA,
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids, so a data loader can verify what it reads."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def assemble_windows(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Aggregate pieces into one row per window, with its ``ids``, ``n_tokens`` and piece start ``offsets``.

    A partial window is zero-padded unless its length is a power of two.
    """
    n_tokens = F.sum("length")
    n_bytes = (
        when(bit_count(n_tokens) == 1, n_tokens).otherwise(window).cast("int")
        * TOKEN_ID_DTYPE.itemsize
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(
            expr("listagg(ids) WITHIN GROUP (ORDER BY offset)"), n_bytes, lit(b"\0")
        ).alias("ids"),
        n_tokens.alias("n_tokens"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _build_queues(
    shards: DataFrame, weights: Mapping[str, float] | None, window: int
) -> DataFrame:
    """Compute each queue's token ``total``, ``weight``, ``quantum``, ``stagger`` and ``waits`` (scheduled last) flag."""
    queues = shards.groupBy("queue").agg(F.sum("tokens").alias("total"))
    if weights is None:
        queues = queues.withColumn("weight", col("total"))
    else:
        queue_weights = [
            (name.encode(), float(weight)) for name, weight in weights.items()
        ]
        queue_weights = shards.sparkSession.createDataFrame(
            queue_weights, "queue binary, weight double"
        )
        queues = queues.join(queue_weights, "queue", "left").fillna(0.0, ["weight"])
    is_deferred = col("weight") == 0
    total_weight, deferred_tokens = queues.agg(
        F.sum("weight"), F.sum(when(is_deferred, col("total")))
    ).first()
    share = when(is_deferred, col("total") / deferred_tokens).otherwise(
        try_divide("weight", lit(total_weight))
    )
    stagger = pmod(xxhash64("queue"), lit(2**32)) / 2**32
    return queues.withColumns(
        {"waits": is_deferred, "quantum": window * share, "stagger": stagger}
    )


def _exclusive_prefix_sum(column: str, window_spec: WindowSpec) -> Column:
    return F.sum(column).over(window_spec) - col(column)


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = (bounds * TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    )


def _tokenise_docs(
    queued_docs: DataFrame, get_encoder: Callable[[], CachingEncoder], end_id: int
) -> DataFrame:
    """Tokenise each document, recording its partition id as ``shard`` and its queue offset within that shard as ``place``."""

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue_lengths = {}
        for batch in slice_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            ids = np.insert(ids.astype(TOKEN_ID_DTYPE, copy=False), bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            doc_offsets = []
            for queue, length in zip(
                batch["queue"].to_pylist(), np.diff(bounds).tolist()
            ):
                doc_offsets.append(queue_lengths.get(queue, 0))
                queue_lengths[queue] = doc_offsets[-1] + length
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "source", "queue")},
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "place": doc_offsets,
                    "doc_tokens": np.diff(bounds),
                    "ids": _to_binary_array(ids, bounds),
                }
            )

    return queued_docs.mapInArrow(tokenise, _TOKEN_SCHEMA)


def _split_into_pieces(
    docs: pa.RecordBatch, queue_names: list[bytes], schedule: RoundRobin, window: int
) -> pa.RecordBatch:
    """Split documents at turn and window boundaries. The pieces reuse the token id buffer."""
    queues = pc.index_in(
        docs["queue"], pa.array(queue_names, docs["queue"].type)
    ).to_numpy()
    doc_offsets, lengths = (docs[name].to_numpy() for name in ("place", "doc_tokens"))
    turns_by_queue = []
    for queue in np.unique(queues):
        rows = np.flatnonzero(queues == queue)
        turns = schedule.turns(
            queue, doc_offsets[rows], doc_offsets[rows] + lengths[rows]
        )
        turns_by_queue.append(turns._replace(span=rows[turns.span]))
    columns = np.concatenate(turns_by_queue, axis=1)
    turns = Turns(*columns[:, np.argsort(columns[0], kind="stable")])

    turn_idx, sequence_id = expand_ranges(
        turns.position // window, (turns.position + turns.length - 1) // window
    )
    piece_start = np.maximum(turns.position[turn_idx], sequence_id * window)
    length = (
        np.minimum(
            (turns.position + turns.length)[turn_idx], (sequence_id + 1) * window
        )
        - piece_start
    )
    doc_idx = turns.span[turn_idx]
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": piece_start
            + (turns.start - turns.position)[turn_idx]
            - doc_offsets[doc_idx],
            "length": length,
            "sequence_id": sequence_id,
            "offset": piece_start - sequence_id * window,
            "ids": _to_binary_array(
                get_raw_bytes(docs["ids"])[0], np.append(0, np.cumsum(length))
            ),
        }
    )


def _split_into_turns(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Split documents at their queue's turn boundaries and assign each part its scheduling round."""
    columns = ("place", "doc_tokens", "total", "quantum", "stagger")
    doc_offsets, lengths, totals, quanta, staggers = (
        docs[name].to_numpy() for name in columns
    )
    doc_idx, turn_offset, length, rounds = split_into_min_length_turns(
        doc_offsets, doc_offsets + lengths, totals, quanta, staggers, MIN_QUANTUM
    )
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens", "queue", "waits")
            },
            # A tiny weight can overflow an integer round number, so use the double's bit pattern, which sorts the same.
            "round": rounds.view(np.int64),
            "place": turn_offset,
            "start": turn_offset - doc_offsets[doc_idx],
            "length": length,
            "ids": _to_binary_array(
                get_raw_bytes(docs["ids"])[0], np.append(0, np.cumsum(length))
            ),
        }
    )


def _assign_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's stream ``position`` using prefix sums over range partitions, then rounds, then turns."""
    round_key = ["waits", "round"]
    rounds = turns.groupBy(round_key).agg(F.sum("length").alias("tokens"))
    rounds = checkpoint(
        rounds.repartitionByRange(*round_key).withColumn("part", spark_partition_id())
    )
    partitions = rounds.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    partitions = partitions.select(
        "part", _exclusive_prefix_sum("tokens", Window.orderBy("part")).alias("before")
    )
    round_offset = col("before") + _exclusive_prefix_sum(
        "tokens", Window.partitionBy("part").orderBy(round_key)
    )
    rounds = rounds.join(broadcast(partitions), "part").select(
        *round_key, round_offset.alias("before")
    )
    position = col("before") + _exclusive_prefix_sum(
        "length", Window.partitionBy(round_key).orderBy("queue", "place")
    )
    return turns.join(broadcast_if_small(rounds), round_key).withColumn(
        "position", position
    )


def _split_at_window_boundaries(turns: DataFrame, window: int) -> DataFrame:
    """Split positioned turns into one piece per window they overlap."""
    sequence_ids = expr(
        f"sequence(position DIV {window}, (position + length - 1) DIV {window})"
    )
    position = col("position")
    window_start = col("sequence_id") * window
    piece_start = greatest(position, window_start)
    length = least(position + col("length"), window_start + window) - piece_start
    return turns.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        "source",
        "doc_tokens",
        (col("start") + piece_start - position).alias("start"),
        length.alias("length"),
        "sequence_id",
        (piece_start - window_start).alias("offset"),
        substring(
            "ids",
            (piece_start - position) * TOKEN_ID_DTYPE.itemsize + 1,
            length * TOKEN_ID_DTYPE.itemsize,
        ).alias("ids"),
    )
