"""Split conversations into training windows of whole turns that fit a token budget.

Each window contains the active system turn, a few turns of history from earlier windows, and as
many new turns as fit. The loss mask covers only the text of new assistant turns, so each assistant
turn is a training target exactly once.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    left,
    lit,
    make_valid_utf8,
    min_by,
    sequence,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm import chat_template
from tickloom.llm.corpus import clean_text
from tickloom.llm.vocabulary import CachingEncoder, read_tokenizer_json
from tickloom.operators.series import Series, latest, total

SYSTEM, ASSISTANT = "system", "assistant"

_BATCH_SIZE = 512

# Split points for long conversations are broadcast to all tasks, so they store only a text prefix of this length.
_OPENING_CHARACTERS = 32

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "n_repeated": pa.int64(),
        "n_tokens": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "n_windows": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_WINDOW_OR_SUMMARY_SCHEMA = _WINDOW_SCHEMA.append(
    pa.field("summary", pa.struct(_SUMMARY_SCHEMA))
)


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits. A new window starts every ``block_turns`` turns, so a conversation can be split across tasks."""

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    block_turns: int = 256

    def __post_init__(self) -> None:
        if self.tokens < 1 or not 0 <= self.history_turns < self.block_turns:
            raise ValueError(
                "a budget needs tokens, and fewer turns of history than a block has"
            )


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per window with its ``text``, ``n_tokens`` and ``loss_spans`` (code point offsets).

    The first ``n_repeated`` turns of the text are the system turn and history; the next is turn
    ``first_turn`` (zero-based) of ``conv_id``. Turns are never truncated: a turn that does not fit
    with the system turn gets its own window, whose ``n_tokens`` exceeds the budget.
    ``n_windows`` is the conversation's window count, or null if it has ``block_turns`` or more turns.

    Every input row is a turn, including duplicates. Rows are ordered by ``turn`` (nulls last), role
    and text. A null role is treated as empty, and rows with a null ``conv_id`` form one conversation.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def to_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for blocks in _iter_batches(_rows(batches)):
            encoder = encoder or CachingEncoder(tokenizer_json)
            rendered = [
                [
                    chat_template.render(turn["role"], turn["text"])
                    for turn in block["turns"]
                ]
                for block in blocks
            ]
            _, offsets = encoder.encode(
                pa.array(map("".join, chain.from_iterable(rendered)), pa.large_string())
            )
            token_counts = iter(np.diff(offsets).tolist())
            windows = (
                _build_windows(
                    block, parts, list(islice(token_counts, len(parts))), budget
                )
                for block, parts in zip(blocks, rendered)
            )
            yield pa.RecordBatch.from_pylist(
                list(chain.from_iterable(windows)), _WINDOW_SCHEMA
            )

    return _build_blocks(turns, budget).mapInArrow(
        to_windows, from_arrow_schema(_WINDOW_SCHEMA)
    )


def summarise_conversations(windows: DataFrame) -> DataFrame:
    """Return per-conversation counts and SHA-256 checksums of the windows, to verify that no data was lost.

    ``turns_sha256`` covers each new turn's role and text, each followed by a newline.
    ``loss_sha256`` covers the unescaped text under the loss mask.

    If all ``n_windows`` windows of a conversation are contiguous in a partition, they are summarised
    map-side and their text is not shuffled. Otherwise they are shuffled to a single task, because
    hashing is order-dependent. That task streams the windows instead of holding them in memory.
    """

    def summarise_before_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_batches(_summarise_complete(_rows(batches))):
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_OR_SUMMARY_SCHEMA)

    def summarise_after_shuffle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _iter_batches(_summarise_remaining(_rows(batches))):
            yield pa.RecordBatch.from_pylist(rows, _SUMMARY_SCHEMA)

    partial_df = windows.select(*_WINDOW_SCHEMA.names).mapInArrow(
        summarise_before_shuffle, from_arrow_schema(_WINDOW_OR_SUMMARY_SCHEMA)
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(
        summarise_after_shuffle, from_arrow_schema(_SUMMARY_SCHEMA)
    )


def choose_spans(
    roles: Sequence[str], token_counts: Sequence[int], start: int, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the indices of the repeated and new turns of each window, beginning at turn ``start``.

    Uses binary search over prefix sums of ``token_counts``. The first new turn takes priority over history.
    """
    prefix_sums = [0, *accumulate(token_counts)]
    while start < len(token_counts):
        system_turns = [turn for turn in range(start) if roles[turn] == SYSTEM][-1:]
        available_tokens = budget.tokens - sum(
            token_counts[turn] for turn in system_turns
        )
        earliest = max(
            0, start - budget.history_turns, *(turn + 1 for turn in system_turns)
        )
        history_start = bisect_left(
            prefix_sums,
            prefix_sums[start]
            - min(budget.history_tokens, available_tokens - token_counts[start]),
            earliest,
            start,
        )
        stop = max(
            start + 1,
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
            - 1,
        )
        yield [*system_turns, *range(history_start, start)], range(start, stop)
        start = stop


def _build_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Return one row per block, with the preceding system turn and history followed by its ``n_new`` turns in order."""
    df = turns.select(
        struct("conv_id").alias("conversation"),
        coalesce("turn", lit(2**63 - 1)).alias("turn"),
        coalesce(make_valid_utf8("role"), lit("")).alias("role"),
        clean_text().alias("text"),
    ).withColumn("opening", left("text", lit(_OPENING_CHARACTERS)))
    series = Series.of(df, ["conversation"], ["turn", "role", "opening"], stored=True)
    series = replace(series, order=("turn", "role", "text"))
    system_text = latest(when(col("role") == SYSTEM, col("text")))
    numbered = (
        series.preceding(position=total(lit(1)), system=system_text)
        .result()
        .fillna(0, ["position"])
    )

    own_block = floor(col("position") / budget.block_turns)
    last_block = floor((col("position") + budget.history_turns) / budget.block_turns)
    exploded = numbered.withColumn("block", explode(sequence(own_block, last_block)))
    blocks = exploded.groupBy("conversation", "block").agg(
        count_if(col("block") == own_block).alias("n_new"),
        min_by("system", "position").alias("system"),
        sort_array(collect_list(struct("position", "role", "text"))).alias("turns"),
    )
    system_turn = struct(
        lit(-1).alias("position"),
        lit(SYSTEM).alias("role"),
        col("system").alias("text"),
    )
    with_system = when(col("system").isNull(), col("turns")).otherwise(
        concat(array(system_turn), "turns")
    )
    return blocks.where(col("n_new") > 0).select(
        "conversation.conv_id", "n_new", with_system.alias("turns")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from batch[start : start + _BATCH_SIZE].to_pylist()


def _iter_batches(rows: Iterator[dict]) -> Iterator[list[dict]]:
    while batch := list(islice(rows, _BATCH_SIZE)):
        yield batch


def _build_windows(
    block: dict,
    rendered_turns: list[tuple[str, str, str]],
    token_counts: list[int],
    budget: WindowBudget,
) -> Iterator[dict]:
    roles = [turn["role"] for turn in block["turns"]]
    start = len(roles) - block["n_new"]
    spans = list(choose_spans(roles, token_counts, start, budget))
    is_only_block = (
        block["turns"][start]["position"] == 0 and block["n_new"] < budget.block_turns
    )
    for repeated, new in spans:
        window_turns = [*repeated, *new]
        parts = [part for turn in window_turns for part in rendered_turns[turn]]
        end_offsets = list(accumulate(map(len, parts)))
        text_spans = zip(window_turns, end_offsets[0::3], end_offsets[1::3])
        yield {
            "conv_id": block["conv_id"],
            "first_turn": block["turns"][new.start]["position"],
            "n_repeated": len(repeated),
            "n_tokens": sum(token_counts[turn] for turn in window_turns),
            "text": "".join(parts),
            "loss_spans": [
                (start, end)
                for turn, start, end in text_spans
                if turn in new and roles[turn] == ASSISTANT
            ],
            "n_windows": len(spans) if is_only_block else None,
        }


def _summarise_complete(windows: Iterator[dict]) -> Iterator[dict]:
    """Replace contiguous windows that form a complete conversation with its ``summary``, buffering at most one block."""
    for (conv_id, n_windows), group in groupby(
        windows, itemgetter("conv_id", "n_windows")
    ):
        if (
            n_windows
            and len(group := sorted(group, key=itemgetter("first_turn"))) == n_windows
        ):
            yield {"conv_id": conv_id, "summary": _build_summary(conv_id, group)}
        else:
            yield from group


def _summarise_remaining(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, summary), windows in groupby(rows, itemgetter("conv_id", "summary")):
        yield summary or _build_summary(conv_id, windows)


def _build_summary(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        for role, text in chat_template.parse(window["text"])[window["n_repeated"] :]:
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in window["loss_spans"]:
            target = chat_template.unescape(window["text"][span["start"] : span["end"]])
            loss_hash.update(target.encode())
            counts["loss_chars"] += len(target)
        counts["formatted_chars"] += len(window["text"])
        counts["n_windows"] += 1
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
