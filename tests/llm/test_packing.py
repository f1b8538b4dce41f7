"""Test packing with exact round trips, and token order against a deficit round-robin simulation."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.support import documents, make_edge_case_rows, prose, make_document_rows
from tests.support.faults import inject_task_failure
from tests.support.rows import to_pandas, values
from tickloom.llm.packing import (
    TOKEN_ID_DTYPE,
    MIN_QUANTUM,
    WINDOW,
    assemble_windows,
    pack,
    with_checksums,
)
from tickloom.llm.round_robin import CREDITS_PER_TOKEN, RoundRobin
from tickloom.llm.vocabulary import CachingEncoder, read_tokenizer_json

EDGE_CASE_FRAGMENTS = [
    *"abT s'.,1 \n\té\u00a0\u2003\u3000\x85\x1c\x7f中\U0001f600",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.fixture(scope="module")
def encoder():
    return CachingEncoder(read_tokenizer_json())


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def simulate_round_robin(
    totals: list[int], weights: list[float], window: int
) -> list[tuple[int, int]]:
    """Return ``(queue, token index)`` pairs in the order that standard deficit round-robin emits them."""
    queues = range(len(totals))
    sent = [0] * len(totals)
    deficits = [0] * len(totals)
    output = []
    while active_queues := [queue for queue in queues if sent[queue] < totals[queue]]:
        shares = weights if any(weights[queue] for queue in active_queues) else totals
        for queue in (queue for queue in active_queues if shares[queue]):
            share = shares[queue] / sum(shares[other] for other in active_queues)
            deficits[queue] += max(
                CREDITS_PER_TOKEN, round(window * CREDITS_PER_TOKEN * share)
            )
            while deficits[queue] >= CREDITS_PER_TOKEN and sent[queue] < totals[queue]:
                output.append((queue, sent[queue]))
                sent[queue] += 1
                deficits[queue] -= CREDITS_PER_TOKEN
    return output


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    ids, bounds = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [ids[start:end].tolist() for start, end in pairwise(bounds)] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, encoder, monkeypatch):
    monkeypatch.setattr("tickloom.llm.vocabulary.MEMO_BYTES", 5_000)
    for text in map(prose, range(20)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


def test_normalising_tokenizer_encodes_full_texts():
    strip_tokenizer = Tokenizer.from_str(read_tokenizer_json())
    strip_tokenizer.normalizer = normalizers.Strip()
    assert CachingEncoder(strip_tokenizer.to_str()).encode(pa.array([" a b "]))[
        0
    ].tolist() == encode_text(strip_tokenizer, " a b ")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 40)), min_size=1, max_size=5),
    st.integers(1, 24),
)
def test_closed_form_schedule_matches_simulation(queues, window):
    totals, weights = map(list, zip(*queues))
    schedule = RoundRobin.of(totals, weights, window)
    output = [None] * sum(totals)
    for queue, total in enumerate(totals):
        bounds = np.unique([0, total // 3, total])
        _, starts, lengths, positions = schedule.turns(queue, bounds[:-1], bounds[1:])
        assert (lengths > 0).all()
        for start, length, position in zip(starts, lengths, positions):
            output[position : position + length] = [
                (queue, token) for token in range(start, start + length)
            ]
    assert output == simulate_round_robin(totals, weights, window)


@pytest.mark.parametrize("weights", [None, {"site0": 2, "site1": 1, "site2": 1}])
def test_packs_every_edge_case_token_exactly_once_into_full_windows(
    session, tokenizer, weights
):
    chunks = pack(documents(session, make_edge_case_rows()), weights, window=256)
    windows = {
        sequence_id: np.frombuffer(ids, TOKEN_ID_DTYPE)
        for sequence_id, ids in values(
            assemble_windows(chunks, 256), "sequence_id", "ids"
        )
    }
    packed_tokens, used_positions = Counter(), []
    for doc_id, start, length, checksum, doc_tokens, sequence_id, offset, *_ in values(
        with_checksums(chunks)
    ):
        ids = windows[sequence_id][offset : offset + length]
        assert 0 < length == len(ids) and zlib.crc32(ids) == checksum
        packed_tokens.update(
            (doc_id, doc_tokens, position, token)
            for position, token in enumerate(ids.tolist(), start)
        )
        used_positions += range(
            256 * sequence_id + offset, 256 * sequence_id + offset + length
        )
    expected = [
        (row[0], [*encode_text(tokenizer, row[1]), 1]) for row in make_edge_case_rows()
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *pair) for doc_id, ids in expected for pair in enumerate(ids)
    )
    assert sorted(used_positions) == list(range(len(used_positions)))
    assert {len(ids) for ids in windows.values()} == {256}


@pytest.mark.parametrize("weights", [None, {"big": 1, "mid": 2.5, "small": 1.5}])
def test_windows_match_target_proportions_despite_task_failures(spark, weights):
    sources = ["big", "big", "big", "mid", "mid", "small"]
    docs = documents(
        spark, [(seed, prose(seed), "en", sources[seed % 6], 0) for seed in range(120)]
    )
    chunks = to_pandas(pack(inject_task_failure(docs), weights, window=128))
    token_counts = chunks.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    shares = (
        np.array(list(weights.values())) if weights else token_counts.sum().to_numpy()
    )
    targets = 128 * shares / shares.sum()
    steady_state_counts = token_counts[: int((token_counts.sum() / targets).min()) - 1]
    assert len(steady_state_counts) > 50
    assert ((steady_state_counts - targets).abs() <= 3).all(axis=None)
    assert ((steady_state_counts - targets).cumsum().abs() <= 3).all(axis=None)


@pytest.mark.parametrize("hot_rows", [0, 100])
def test_rare_sources_keep_proportions_in_full_quanta_despite_task_failures(
    spark, hot_rows
):
    sources = [f"site{i}" for i in range(200)] + ["hot"] * hot_rows
    docs = documents(
        spark,
        [(seed, prose(seed), "en", source, 0) for seed, source in enumerate(sources)],
    )
    chunks = to_pandas(pack(inject_task_failure(docs))).sort_values(
        ["sequence_id", "offset"]
    )
    token_counts = chunks.pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    targets = WINDOW * token_counts.sum() / chunks.length.sum()
    assert ((token_counts[:-1] - targets).cumsum().abs() <= MIN_QUANTUM + targets).all(
        axis=None
    )
    ends_at_boundary = (chunks.start + chunks.length == chunks.doc_tokens) | (
        chunks.offset + chunks.length == WINDOW
    )
    assert (
        chunks[
            ~ends_at_boundary & (chunks.offset > 0) & (chunks.source != "hot")
        ].length
        == MIN_QUANTUM
    ).all()
    assert chunks.groupby("doc_id").start.is_monotonic_increasing.all()


def test_sources_with_few_long_documents_keep_proportions_in_every_window(spark):
    rows = [(seed, prose(seed, 30), "en", "web", 0) for seed in range(198)]
    rows += [(seed, prose(seed, 2000), "en", f"books{seed}", 0) for seed in (198, 199)]
    token_counts = to_pandas(pack(documents(spark, rows))).pivot_table(
        "length", "sequence_id", "source", "sum", fill_value=0
    )
    assert (
        (
            token_counts[:-1] - WINDOW * token_counts.sum() / token_counts.sum().sum()
        ).abs()
        <= 3
    ).all(axis=None)


def test_unweighted_sources_are_packed_last(spark):
    docs = documents(
        spark, [(seed, prose(seed, 20), "en", f"site{seed}", 0) for seed in range(200)]
    )
    assert values(pack(docs, {"site7": 1}), "doc_id", by="sequence_id offset")[0] == 7
    ordered_ids = values(
        pack(docs, {"site7": 1, "site9": 1e-30}), "doc_id", by="sequence_id offset"
    )
    assert ordered_ids[: ordered_ids.count(9) + 1] == [7] + [9] * ordered_ids.count(9)


def test_workers_do_not_reuse_stale_tokenizer_across_jobs(spark, tokenizer, tmp_path):
    lowercase_tokenizer = Tokenizer.from_str(read_tokenizer_json())
    lowercase_tokenizer.normalizer = normalizers.Lowercase()
    lowercase_tokenizer.save(str(tmp_path / "lowering.json"))
    docs = documents(spark, make_document_rows(["Mixed Case"]))
    for path, expected_tokenizer in (
        (None, tokenizer),
        (str(tmp_path / "lowering.json"), lowercase_tokenizer),
    ):
        (ids,) = values(pack(docs, tokenizer_path=path), "ids")
        assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [
            *encode_text(expected_tokenizer, "Mixed Case"),
            1,
        ]


@pytest.mark.parametrize(("n_docs", "lengths"), [(8, [8]), (11, [8, 8]), (12, [8, 4])])
def test_last_window_is_padded_unless_length_is_power_of_two(spark, n_docs, lengths):
    chunks = pack(documents(spark, make_document_rows([""] * n_docs)), window=8)
    windows = [
        np.frombuffer(ids, TOKEN_ID_DTYPE)
        for ids in values(assemble_windows(chunks, 8), "ids", by="sequence_id")
    ]
    assert list(map(len, windows)) == lengths
    assert np.concatenate(windows).tolist() == [1] * n_docs + [0] * (
        sum(lengths) - n_docs
    )


def test_handles_empty_input(spark):
    assert assemble_windows(pack(documents(spark, []))).isEmpty()
