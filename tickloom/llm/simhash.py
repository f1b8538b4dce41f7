"""Near-duplicate detection: connected components of documents with similar SimHash fingerprints.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs
in at most one bit. Each segment is indexed once per bit with that bit as a wildcard, so an equi-join
finds all such pairs and then verifies their distance. The join key, or signature, is a ``mask`` of
the bits that must match, together with their values.
"""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    lpad,
    pmod,
    xxhash64,
)

from tickloom.llm.corpus import join_lookup, text_key, select_texts
from tickloom.llm.words import as_bytes
from tickloom.operators.components import (
    find_connected_components,
    find_local_components,
)
from tickloom.operators.series import get_rows_per_chunk
from tickloom.workspace import materialize_as_parquet, broadcast_if_small, checkpoint

FINGERPRINT_BITS = 64
SEED = 42

# Maximum number of fingerprints compared under one signature. Larger buckets are split.
BUCKET_LIMIT = 512


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id``, ``kept`` and ``text_key`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    without words have fingerprint zero and are matched like any other. Duplicate rows get the same
    result. A null id is kept only if every id in its component is null.
    """
    fingerprints_df = materialize_as_parquet(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    nodes = materialize_as_parquet(fingerprints_df.select("node").distinct(), "nodes")
    roots = find_connected_components(
        _contract_edges(_build_edges(nodes, max_distance, BUCKET_LIMIT))
    )
    with_roots = checkpoint(
        join_lookup(fingerprints_df, roots, "node", stored=True).withColumn(
            "root", coalesce("root", "node")
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("rows")
    )
    component_id = coalesce("component_id", "doc_id")
    return join_lookup(
        with_roots, components.where(col("rows") > 1).drop("rows"), "root"
    ).select(
        "doc_id",
        lower(lpad(F.hex("node"), FINGERPRINT_BITS // 4, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "text_key",
    )


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, ``text_key`` and the SimHash fingerprint as the signed integer ``node``.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates. A text shorter than a shingle is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")

    def compute_simhash(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    @arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_simhash, as_bytes(texts)), pa.int64())

    return select_texts(docs).select(
        "doc_id", text_key(), simhash_udf("text").alias("node")
    )


def find_close_pairs(
    nodes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return all pairs of the distinct ``node`` values within ``max_distance`` bits, with ``node`` > ``root``."""
    return _build_edges(nodes, max_distance, bucket_limit).distinct()


def _build_edges(nodes: DataFrame, max_distance: int, bucket_limit: int) -> DataFrame:
    """Return the pairs within ``max_distance``, with duplicates where a pair matches on several signatures.

    Fingerprints that share a signature either differ in its wildcard bit or match on the whole segment.
    Rows with that bit clear are therefore joined to rows with it set, and only a segment's first
    variant needs a self-join.
    """
    if not 0 <= max_distance <= 8 or bucket_limit < 2 ** (max_distance + 1):
        raise ValueError(
            "the distance must be 0 to 8 bits, and the bucket limit at least 2 ** (distance + 1)"
        )
    segments = [
        part.tolist()
        for part in np.array_split(np.arange(FINGERPRINT_BITS), max_distance // 2 + 1)
    ]
    entries = _compute_signatures(
        nodes.select("node", inline(_build_mask_variants(segments)))
    )
    hot_keys = _find_hot_signatures(nodes, segments, bucket_limit)
    finalized_dfs = []
    while masks := hot_keys.agg(collect_set("mask")).first()[0]:
        hot_keys = broadcast_if_small(hot_keys, stored=True)
        regular_df, skewed_df = (
            entries.join(hot_keys, ["value", "mask"], how)
            for how in ("left_anti", "left_semi")
        )
        finalized_dfs.append(regular_df)
        entries = materialize_as_parquet(
            _split_buckets(skewed_df, masks, max_distance), "signatures"
        )
        hot_keys = _find_oversized_buckets(entries, bucket_limit)
    entries = reduce(DataFrame.unionByName, finalized_dfs, entries)

    wildcard_bit = col("node").bitwiseAND(col("wildcard"))
    zeros = entries.where(wildcard_bit == 0).select(
        col("node").alias("zero"), col("mask").alias("zero_mask")
    )
    ones = entries.where(wildcard_bit == col("wildcard")).select(
        col("node").alias("one"), "mask"
    )
    zero, one = col("zero"), col("one")
    join_conditions = [
        zero.bitwiseAND(col("zero_mask")) == one.bitwiseAND(col("mask")),
        col("zero_mask") == col("mask"),
    ]
    within_distance = bit_count(zero.bitwiseXOR(one)).between(1, max_distance)
    pairs = zeros.join(ones.hint("merge"), [*join_conditions, within_distance])
    return pairs.select(
        greatest(zero, one).alias("node"), least(zero, one).alias("root")
    )


def _to_bitmask(bits: list[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)


def _build_mask_variants(segments: list[list[int]]) -> Column:
    """Build one mask per bit of each segment, with that bit cleared.

    Each segment's first variant has a ``wildcard`` of 0, which puts it on both sides of the join.
    """
    variants = (
        f"named_struct('segment', {_to_bitmask(bits)}L, 'mask', {_to_bitmask(bits) ^ _to_bitmask([bit])}L, "
        f"'wildcard', {0 if bit == bits[0] else _to_bitmask([bit])}L)"
        for bits in segments
        for bit in bits
    )
    return expr(f"array({', '.join(variants)})")


def _compute_signatures(entries: DataFrame) -> DataFrame:
    return entries.select(
        col("node").bitwiseAND(col("mask")).alias("value"), "mask", "wildcard", "node"
    )


def _find_hot_signatures(
    nodes: DataFrame, segments: list[list[int]], limit: int
) -> DataFrame:
    """Find all signatures whose buckets could exceed ``limit``.

    A signature covers two values of a segment, so counting segment values is sufficient.
    """
    exploded = nodes.select(
        "node",
        explode(array_distinct(_build_mask_variants(segments)["segment"])).alias(
            "whole"
        ),
    )
    sizes = exploded.groupBy(
        "whole", col("node").bitwiseAND(col("whole")).alias("node")
    ).count()
    variants = sizes.where(col("count") > limit // 2).select(
        "*", inline(_build_mask_variants(segments))
    )
    return materialize_as_parquet(
        _compute_signatures(variants.where("segment = whole")).select("value", "mask"),
        "crowded",
    )


def _find_oversized_buckets(entries: DataFrame, limit: int) -> DataFrame:
    """Find signatures whose buckets exceed ``limit``.

    Signatures with too few free bits for that many fingerprints are skipped, so splitting terminates.
    """
    can_exceed_limit = FINGERPRINT_BITS - bit_count("mask") >= limit.bit_length()
    sizes = entries.where(can_exceed_limit).groupBy("value", "mask").count()
    return materialize_as_parquet(
        sizes.where(col("count") > limit).drop("count"), "crowded"
    )


def _split_buckets(
    entries: DataFrame, masks: list[int], max_distance: int
) -> DataFrame:
    """Split buckets by extending their masks with each of k + 1 groups of the free bits.

    No pair is lost, because a pair within distance k matches on at least one group. The group with
    the wildcard bit is skipped, since the two sides of the join always differ in that bit.
    """

    def extend_mask(mask: int) -> list[int]:
        free_bits = [bit for bit in range(FINGERPRINT_BITS) if not mask >> bit & 1]
        return [
            mask | _to_bitmask(free_bits[group :: max_distance + 1])
            for group in range(max_distance + 1)
        ]

    # The possible masks depend only on the distance, so this table stays small for any input.
    splits = entries.sparkSession.createDataFrame(
        pa.table({"mask": masks, "narrower": list(map(extend_mask, masks))})
    )
    exploded = entries.join(broadcast(splits), "mask").withColumn(
        "mask", explode("narrower")
    )
    return _compute_signatures(
        exploded.where(col("mask").bitwiseAND(col("wildcard")) == 0)
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract bounded-size partitions of the edges into star graphs, preserving connectivity."""

    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            np.concatenate([partition["node"], partition["root"]]), return_inverse=True
        )
        return pa.table(
            {
                "node": nodes,
                "root": nodes[
                    find_local_components(len(nodes), *np.split(endpoints, 2))
                ],
            }
        )

    edges = materialize_as_parquet(edges, "links")
    num_partitions = edges.count() // get_rows_per_chunk(edges.sparkSession) + 1
    partitioned = edges.withColumn("share", pmod(xxhash64("root"), lit(num_partitions)))
    return partitioned.groupBy("share").applyInArrow(
        contract_partition, "node bigint, root bigint"
    )
