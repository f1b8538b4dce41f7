"""Exact deduplication using a minimal perfect hash over the digests seen so far.

The *index* is a DataFrame with one row per shard, sharded by digest prefix. Each slot stores the
full digest, the id of the document to keep and the number of copies. The index can be saved as
Parquet, so later batches can be deduplicated incrementally without rereading the earlier texts.

Texts are duplicates if they are identical after ASCII lowercasing. The largest ``doc_id`` is kept.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    conv,
    count,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    shiftright,
    substring,
    translate,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StructType

from tickloom.llm.corpus import join_lookup, text_key, select_texts
from tickloom.llm.perfect_hash import PerfectHash
from tickloom.llm.words import get_raw_bytes
from tickloom.operators.series import get_rows_per_chunk
from tickloom.workspace import materialize_as_parquet, checkpoint

# Upper bound on the average number of slots per shard. Shards are split in two as the index grows.
SHARD_SLOTS = 2048

_SLOT_SCHEMA = pa.schema(
    {"digest": pa.binary(), "keep_id": pa.int64(), "copies": pa.int64()}
)
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "prefix_bits": pa.int32(),
        "level_sizes": pa.list_(pa.int32()),
        "level_bits": pa.binary(),
        **{field.name: pa.list_(field.type) for field in _SLOT_SCHEMA},
    }
)


def deduplicate(
    docs: DataFrame, history: DataFrame | None = None, shard_slots: int = SHARD_SLOTS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_key`` for every row.

    ``history`` is the index of earlier batches; their documents are counted and may be the ones kept.
    If omitted, the lower half of the id range is indexed first and used as history for the upper half.

    Identical rows each count towards ``group_size`` and get the same result. A row with a null id is
    kept only if every id in its group is null.
    """
    # Add a row id so that even fully identical rows can be distributed across tasks.
    digests = checkpoint(
        compute_digests(docs).withColumn("row", monotonically_increasing_id())
    )
    new_digests = digests
    if history is None:
        id_midpoint = digests.agg(F.min("doc_id") / 2 + F.max("doc_id") / 2).first()[0]
        is_older = coalesce(col("doc_id") <= lit(id_midpoint), lit(False))
        history = upsert_index(digests.where(is_older), None, shard_slots)
        new_digests = digests.where(~is_older)
    return look_up_digests(
        digests, upsert_index(new_digests, history, shard_slots)
    ).select(
        "doc_id",
        "keep_id",
        col("copies").alias("group_size"),
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        "text_key",
    )


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the SHA-256 ``digest`` of the normalised text."""
    normalised = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return select_texts(docs).select(
        "doc_id", text_key(), unhex(sha2(normalised, 256)).alias("digest")
    )


def upsert_index(
    digests: DataFrame, index: DataFrame | None = None, shard_slots: int = SHARD_SLOTS
) -> DataFrame:
    """Upsert a batch of digests into the index, updating the slots of known digests and inserting the rest.

    Copies are pre-aggregated map-side, so even a heavily duplicated text reaches its shard as one row.
    """
    if index is None:
        index = digests.sparkSession.createDataFrame(_INDEX_SCHEMA.empty_table())
    n_indexed, old_prefix_bits = index.agg(
        F.sum(array_size("copies")), F.max("prefix_bits")
    ).first()
    prefix_bits = max(
        old_prefix_bits or 0,
        (((n_indexed or 0) + digests.count()) // shard_slots).bit_length(),
    )

    def split_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for slots in (
            _read_slots(batch[row : row + 1])
            for batch in batches
            for row in range(len(batch))
        ):
            shard_ids = _extract_keys(slots).view(">u4")[:, 0].astype(np.int64) >> (
                32 - prefix_bits
            )
            for shard_id in np.unique(shard_ids):
                yield from _build_shard(
                    shard_id, prefix_bits, slots.filter(shard_ids == shard_id)
                ).to_batches()

    def upsert_shard(
        key: tuple[pa.Scalar], incoming: pa.Table, shard: pa.Table
    ) -> pa.Table:
        incoming, slots, slot_indices = (
            incoming.select(_SLOT_SCHEMA.names).cast(_SLOT_SCHEMA),
            _read_slots(shard),
            _find_slots(incoming, shard),
        )
        matched = incoming.filter(slot_indices >= 0)
        existing = slots.take(slot_indices[slot_indices >= 0])
        keep_ids = pc.max_element_wise(existing["keep_id"], matched["keep_id"])
        updated = pa.table(
            [
                existing["digest"],
                keep_ids,
                pc.add(existing["copies"], matched["copies"]),
            ],
            _SLOT_SCHEMA,
        )
        unchanged = slots.filter(~np.isin(np.arange(len(slots)), slot_indices))
        return _build_shard(
            key[0].as_py(),
            prefix_bits,
            pa.concat_tables([unchanged, updated, incoming.filter(slot_indices < 0)]),
        )

    schema = from_arrow_schema(_INDEX_SCHEMA)
    if n_indexed and prefix_bits > old_prefix_bits:
        index = index.mapInArrow(split_shards, schema)
    distinct = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("copies")
    )
    sharded = distinct.withColumn("shard", _digest_shard_id(prefix_bits)).groupBy(
        "shard"
    )
    return checkpoint(
        sharded.cogroup(index.groupBy("shard")).applyInArrow(upsert_shard, schema)
    )


def look_up_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``keep_id`` and ``copies`` from each row's slot, or nulls if its digest is not in the index.

    Rows of a skewed shard are salted across several tasks, and the shard is replicated to each of them.
    """
    prefix_bits = index.agg(F.max("prefix_bits")).first()[0] or 0
    columns = digests.columns
    sharded = digests.withColumn("shard", _digest_shard_id(prefix_bits))
    required_parts = ceil(count("*") / get_rows_per_chunk(digests.sparkSession)).alias(
        "parts"
    )
    skewed_shards = materialize_as_parquet(
        sharded.groupBy("shard").agg(required_parts).where(col("parts") > 1), "crowded"
    )
    n_parts = coalesce("parts", lit(1))
    probe_side, index_side = (
        join_lookup(side, skewed_shards, "shard", stored=True)
        for side in (sharded, index)
    )
    probe_side = probe_side.withColumn("part", pmod(xxhash64(*columns), n_parts))
    index_side = index_side.withColumn("part", explode(sequence(lit(0), n_parts - 1)))

    def probe_shard(probe_rows: pa.Table, shard: pa.Table) -> pa.Table:
        slot_indices = _find_slots(probe_rows, shard)
        matches = _read_slots(shard).take(pa.array(slot_indices, mask=slot_indices < 0))
        projected = probe_rows.select(columns)
        return projected.append_column("keep_id", matches["keep_id"]).append_column(
            "copies", matches["copies"]
        )

    schema = (
        StructType([*digests.schema])
        .add("keep_id", LongType())
        .add("copies", LongType())
    )
    probe_side, index_side = (
        side.drop("parts").groupBy("shard", "part") for side in (probe_side, index_side)
    )
    return probe_side.cogroup(index_side).applyInArrow(probe_shard, schema)


def _digest_shard_id(prefix_bits: int) -> Column:
    return shiftright(
        conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("bigint"), 32 - prefix_bits
    )


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return (
        get_raw_bytes(rows["digest"].combine_chunks())[0].view(np.uint64).reshape(-1, 4)
    )


def _read_slots(shard: pa.Table | pa.RecordBatch) -> pa.Table:
    return (
        pa.table([shard[name][0].values for name in _SLOT_SCHEMA.names], _SLOT_SCHEMA)
        if len(shard)
        else _SLOT_SCHEMA.empty_table()
    )


def _find_slots(rows: pa.Table, shard: pa.Table) -> np.ndarray:
    """Return each row's slot index, or -1 if no stored digest matches on all 32 bytes."""
    if not (len(shard) and len(rows)):
        return np.full(len(rows), -1)
    keys = _extract_keys(rows)
    slot_indices = PerfectHash(
        shard["level_sizes"][0].as_py(), shard["level_bits"][0].as_py()
    ).slots(keys)
    return np.where(
        (_extract_keys(_read_slots(shard))[slot_indices] == keys).all(axis=1),
        slot_indices,
        -1,
    )


def _build_shard(shard_id: int, prefix_bits: int, entries: pa.Table) -> pa.Table:
    keys = _extract_keys(entries)
    perfect_hash = PerfectHash.over(keys)
    slots = entries.take(np.argsort(perfect_hash.slots(keys)))
    list_columns = [
        pa.ListArray.from_arrays([0, len(slots)], column.combine_chunks())
        for column in slots.columns
    ]
    return pa.table(
        [
            [shard_id],
            [prefix_bits],
            [perfect_hash.level_sizes],
            [perfect_hash.level_bits],
            *list_columns,
        ],
        _INDEX_SCHEMA,
    )
