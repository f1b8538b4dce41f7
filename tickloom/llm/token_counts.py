"""Linear-time token counting for greedy longest-match WordPiece tokenisation.

See Song et al., "Fast WordPiece Tokenization" (2021). The vocabulary is a trie with one root for
word-initial pieces and one for continuation pieces. When a node has no edge for the next byte, its
failure link gives the node to resume from, and its pop count gives the number of completed pieces.
Each byte is read only once, and the pieces are never materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.corpus import select_texts
from tickloom.llm.vocabulary import WordPieces
from tickloom.llm.words import Words, as_bytes, slice_batches

_START, _REST = 0, 1


class PieceAutomaton:
    """A vocabulary trie with failure links. Edges are keyed by ``node << 8 | byte``."""

    def __init__(self, pieces: WordPieces) -> None:
        self._edges: dict[int, int] = {}
        self._failure: list[int | None] = [None, None]
        self._pops = [0, 0]
        terminals = {(_START, piece) for piece in pieces.starting} | {
            (_REST, piece) for piece in pieces.continuing
        }
        prefixes = {
            (end, root, piece[:end])
            for root, piece in terminals
            for end in range(1, len(piece) + 1)
        }
        nodes = {(_START, b""): _START, (_REST, b""): _REST}
        # Build breadth-first: a failure link always points to a shorter prefix, whose link is already computed.
        for _, root, prefix in sorted(prefixes):
            parent = nodes[root, prefix[:-1]]
            byte = prefix[-1]
            nodes[root, prefix] = self._edges[parent << 8 | byte] = len(self._pops)
            failure, pops = (
                (_REST, 1)
                if (root, prefix) in terminals
                else self._fall_back(parent, byte)
            )
            self._failure.append(failure)
            self._pops.append(pops)

    def count(self, word: bytes) -> int:
        """Return the number of pieces in ``word``, or 0 if it cannot be tokenised with this vocabulary."""
        edges, node, num_pieces = self._edges, _START, 0
        for byte in word:
            next_node = edges.get(node << 8 | byte)
            if next_node is None:
                next_node, pops = self._fall_back(node, byte)
                if next_node is None:
                    return 0
                num_pieces += pops
            node = next_node
        while node is not None and node != _REST:
            node, num_pieces = self._failure[node], num_pieces + self._pops[node]
        return 0 if node is None else num_pieces

    def _fall_back(self, node: int, byte: int) -> tuple[int | None, int]:
        """Follow failure links until ``byte`` matches. Return the next node and pop count, or ``(None, 0)``."""
        pops = 0
        while self._failure[node] is not None:
            node, pops = self._failure[node], pops + self._pops[node]
            if next_node := self._edges.get(node << 8 | byte):
                return next_node, pops
        return None, 0


def count_tokens(docs: DataFrame, pieces: WordPieces) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised
    counts as a single unknown token. Rows are counted independently, regardless of their ids.
    """
    automaton = PieceAutomaton(pieces)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = Words.of(batch["text"])
            piece_counts = np.fromiter(
                map(automaton.count, as_bytes(words.distinct)), np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.per_text(),
                    "n_tokens": words.per_text(np.maximum(piece_counts, 1)),
                    "n_unknown": words.per_text(piece_counts == 0),
                }
            )

    return select_texts(docs).mapInArrow(
        count_partition,
        "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint",
    )
