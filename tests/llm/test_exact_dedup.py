"""Test exact deduplication against a brute-force reference that groups by normalised text."""

import hashlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from tests.llm.support import documents, make_edge_case_rows, make_document_rows
from tests.support.compare import assert_same_rows
from tests.support.faults import inject_task_failure
from tests.support.rows import values
from tickloom.llm import queries, queries_sql
from tickloom.llm.exact_dedup import (
    upsert_index,
    deduplicate,
    compute_digests,
    look_up_digests,
)
from tickloom.llm.perfect_hash import PerfectHash

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def brute_force_dedup(rows: list[tuple]) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[hashlib.sha256((text or "").encode().lower()).hexdigest()].append(doc_id)
    keep_ids = {
        digest: max(set(ids) - {None}, default=None) for digest, ids in groups.items()
    }
    return Counter(
        (doc_id, keep_ids[digest], len(ids), doc_id == keep_ids[digest], digest)
        for digest, ids in groups.items()
        for doc_id in ids
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size, 4), np.uint64)
    perfect_hash = PerfectHash.over(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert sum(perfect_hash.level_sizes) <= 3.5 * size + 16


def test_single_bit_keys_do_not_collide():
    keys = np.packbits(np.eye(256, dtype=bool), axis=1).view(np.uint64)
    assert sorted(PerfectHash.over(keys).slots(keys)) == list(range(256))


def test_matches_brute_force_on_edge_cases_and_skewed_input(session):
    texts = (
        ["Same Text", "sAME tEXT"] * 25
        + ["Ä", "ä", "same text "]
        + [f"t{n % 50}" for n in range(70)]
    )
    rows = (
        make_edge_case_rows()
        + make_document_rows(texts, 100)
        + [(None, "one", None, None, None), (-(2**63), "T1", None, None, None)]
    )
    assert Counter(
        values(deduplicate(documents(session, rows), shard_slots=8), *RESULT_COLUMNS)
    ) == brute_force_dedup(rows)


def test_stored_index_finds_duplicates_in_larger_incremental_batch(spark, tmp_path):
    old_rows, new_rows = make_document_rows(
        ["kept before", "replaced", "alone"], 10
    ), make_document_rows(map(str, [*range(60), 7]), 20)
    new_rows += [
        (1, "KEPT before", None, None, None),
        (99, "Replaced", None, None, None),
    ]
    upsert_index(
        compute_digests(documents(spark, old_rows)), shard_slots=4
    ).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))

    actual = Counter(
        values(
            deduplicate(documents(spark, new_rows), index_df, shard_slots=4),
            *RESULT_COLUMNS,
        )
    )
    assert actual == Counter(
        row
        for row in brute_force_dedup(old_rows + new_rows)
        if row[0] not in (10, 11, 12)
    )
    matched_df = look_up_digests(
        compute_digests(documents(spark, new_rows)), index_df
    ).dropna()
    assert values(matched_df, "doc_id", "keep_id", by="doc_id") == [(1, 10), (99, 11)]


def test_task_retries_do_not_double_count_duplicates(spark):
    rows = make_document_rows("abcabca")
    assert Counter(
        values(
            deduplicate(inject_task_failure(documents(spark, rows))), *RESULT_COLUMNS
        )
    ) == brute_force_dedup(rows)


def test_handles_empty_input(spark):
    assert values(deduplicate(documents(spark, [])), *RESULT_COLUMNS) == []


def test_query_matches_reference_sql(spark, sample_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(str(sample_tables / "sf0.01/documents.parquet")).create_view(
            "documents"
        )
        expected = conn.sql(queries_sql.EXACT_DUPLICATES).to_arrow_table()
    assert_same_rows(
        queries.exact_duplicates(spark, str(sample_tables / "sf0.01")), expected
    )
