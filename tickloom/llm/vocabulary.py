"""Utilities for loading tokenizer files and encoding texts as token ids."""

import json
import os
import string
from collections.abc import Callable
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from tickloom.llm.words import get_raw_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# An encoder clears its fragment cache once it exceeds this size.
MEMO_BYTES = 32 * 2**20
_FRAGMENTS_PER_RUN = 128


def read_tokenizer_json(path: str | None = None) -> str:
    """Read a tokenizer file on the driver. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class WordPieces(NamedTuple):
    """The word-initial and continuation pieces of a vocabulary, as UTF-8 bytes."""

    starting: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def read(cls, path: str | None = None) -> "WordPieces":
        """Load a WordPiece or byte-level vocabulary. Byte-level pieces with a leading space are word-initial."""
        definition = json.loads(read_tokenizer_json(path))
        model = definition["model"]
        special_tokens = {token["content"] for token in definition["added_tokens"]}
        tokens = [token for token in model["vocab"] if token not in special_tokens]
        if model["type"] == "WordPiece":
            prefix, pieces = model["continuing_subword_prefix"].encode(), {
                token.encode() for token in tokens
            }
            prefixed = {
                piece
                for piece in pieces
                if piece.startswith(prefix) and piece != prefix
            }
            return cls(
                frozenset(pieces - prefixed),
                frozenset(piece.removeprefix(prefix) for piece in prefixed),
            )
        if (definition["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("word pieces need a word-piece or a byte-level tokenizer")
        # Byte-level files store visible bytes as their Latin-1 characters and remap the rest to U+0100 onwards.
        remapped_bytes = (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        )
        to_latin1 = dict(enumerate(remapped_bytes, start=256))
        pieces = {token.translate(to_latin1).encode("latin-1") for token in tokens}
        space_prefixed = {
            piece for piece in pieces if piece.startswith(b" ") and len(piece) > 1
        }
        single_byte = {piece for piece in pieces if len(piece) == 1}
        return cls(
            frozenset(piece[1:] for piece in space_prefixed) | single_byte,
            frozenset(pieces - space_prefixed),
        )


class CachingEncoder:
    """A tokenizer wrapper that caches encoded fragments. Ids match the tokenizer's, with no special tokens added.

    A plain byte-level tokenizer never merges an ASCII letter with a following ASCII non-letter, nor
    anything with a following space that precedes a visible character. Texts are split into fragments
    at those boundaries. Other tokenizer types encode whole texts without caching.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(self._tokenizer)
        self._forget()

        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self._tokenizer.get_vocab()
        sizes = [
            len(token.encode() if token in added_tokens else token)
            for token in vocabulary
        ]
        self._token_bytes = np.bincount(list(vocabulary.values()), sizes).astype(
            np.int32
        )
        byte = np.arange(256)
        self._is_letter = np.isin(byte, list(string.ascii_letters.encode()))
        self._ends_letters = (
            (byte < 0x80)
            & ~self._is_letter
            & ~np.isin(byte, list("".join(added_tokens).encode()))
        )
        # All non-ASCII whitespace starts with one of these four UTF-8 lead bytes.
        self._is_visible = (byte > 0x20) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning the concatenated token ids and the offsets of each text."""
        data, offsets = get_raw_bytes(texts)
        if not (self._can_cut and len(data)):
            ids_per_text = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False).ids
                for text in texts
            )
            ids = pa.array(ids_per_text, self._ids.type)
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = _to_string_array(data, boundaries).dictionary_encode()
        ids = self._recalled(fragments.dictionary).take(fragments.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, offsets)
        ].astype(np.int64)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets where splitting preserves the token ids. Both ends are false."""
        text = data.tobytes()
        tables = (self._is_letter, self._ends_letters, self._is_visible)
        is_letter, ends_letters, is_visible = (
            np.frombuffer(text.translate(table), bool) for table in tables
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ends_letters[1:]
        is_boundary[0] = False
        return is_boundary

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _recalled(self, fragments: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct fragments, encoding only the cache misses."""
        if self._fragments.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        # This argument order builds the hash table on the small input rather than on the cache.
        hits = pc.index_in(self._fragments, fragments)
        cache_idx = np.full(len(fragments), -1)
        cache_idx[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        if len(misses := fragments.filter(cache_idx < 0)):
            cache_idx[cache_idx < 0] = len(self._fragments) + np.arange(len(misses))
            ids = pa.concat_arrays([self._ids, self._encoded(misses)])
            self._fragments, self._ids = (
                pa.concat_arrays([self._fragments, misses]),
                ids,
            )
        return self._ids.take(cache_idx)

    def _encoded(self, fragments: pa.Array) -> pa.ListArray:
        """Encode fragments in runs, concatenating them only at safe split boundaries.

        Tokens cover their text byte for byte, so their cumulative lengths give each fragment's id offsets.
        """
        data, offsets = get_raw_bytes(fragments)
        is_joined = self._safe_cuts(data)[offsets]
        is_joined[:-1] &= np.diff(offsets) > 1
        is_joined[::_FRAGMENTS_PER_RUN] = False
        runs = _to_string_array(data, offsets[~is_joined]).to_numpy(
            zero_copy_only=False
        )
        encoded = (
            self._tokenizer.encode_batch_fast([run], add_special_tokens=False)[0].ids
            for run in runs
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return pa.ListArray.from_arrays(
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, side="right"),
            ids,
        )


def broadcast_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], CachingEncoder]:
    """Broadcast a tokenizer file and return a function that lazily creates one encoder per Python worker.

    A worker retains broadcast values between tasks, so its tasks share the parsed tokenizer and the
    fragment cache. Token ids never depend on that state, and a new worker starts with an empty cache.
    """
    broadcast = spark.sparkContext.broadcast({"definition": read_tokenizer_json(path)})

    def get_encoder() -> CachingEncoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        return worker_state["encoder"]

    return get_encoder


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        and isinstance(model, tokenizers.models.BPE)
        and pre_tokenizer.use_regex
        and tokenizer.normalizer is None
        and not (
            pre_tokenizer.add_prefix_space
            or model.continuing_subword_prefix
            or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word or " " in token.content
            for token in added_tokens
        )
    )
