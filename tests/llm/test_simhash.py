"""Tests for SimHash fingerprints, close pairs and connected components against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.rows import make_df, values
from tickloom.llm.simhash import find_close_pairs, find_near_duplicates


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def brute_force_near_duplicates(rows: list[tuple]) -> Counter:
    fingerprints = [fingerprint(row[1]) for row in rows]
    components = [{index} for index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], f"{simhash:016x}", root, row[0] == root)
        for row, simhash, root in zip(rows, fingerprints, component_ids)
    )


def test_matches_brute_force_on_edge_cases_duplicates_and_chained_edits(session):
    words, versions = prose(50, 1500).split(), []
    for edit in range(30):
        words[40 * edit] = f"edit{edit}"
        versions.append(" ".join(words))
    assert (fingerprint(versions[0]) ^ fingerprint(versions[-1])).bit_count() > 2
    rows = make_edge_case_rows() + make_document_rows(
        [*versions, *[prose(51), prose(51).upper()] * 15], 100
    )
    result = find_near_duplicates(documents(session, rows))
    assert Counter(
        values(result, "doc_id", "fingerprint", "component_id", "kept")
    ) == brute_force_near_duplicates(rows)


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 512), (1, 512), (2, 512), (2, 8), (3, 16), (5, 512)],
)
def test_finds_all_close_pairs_even_in_oversized_buckets(spark, distance, bucket_limit):
    rng, nodes = random.Random(distance), set()
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for bits in (range(64), range(56, 64), [0, 31, 32, 63]):
            nodes |= {
                centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
                for _ in range(40)
            }
    signed_nodes = sorted(node - (node >> 63 << 64) for node in nodes)
    expected = [
        pair
        for pair in combinations(signed_nodes, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]
    pairs = find_close_pairs(
        make_df(spark, "node bigint", zip(signed_nodes)), distance, bucket_limit
    )
    assert sorted(values(pairs, "root", "node")) == expected


def test_splitting_dense_fingerprint_cluster_preserves_all_pairs(spark):
    bit_masks = [1 << bit for bit in (0, 1, 2, 3, 32, 33, 34, 35, 36)]
    nodes = sorted(
        sum(flipped) for count in range(4) for flipped in combinations(bit_masks, count)
    )
    expected = [
        (low, high)
        for low, high in combinations(nodes, 2)
        if (low ^ high).bit_count() <= 2
    ]
    pairs = find_close_pairs(
        make_df(spark, "node bigint", zip(nodes)), max_distance=2, bucket_limit=8
    )
    assert sorted(values(pairs, "root", "node")) == expected


def test_handles_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
