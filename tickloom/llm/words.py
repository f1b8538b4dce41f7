"""Vectorized text utilities. Words are dictionary-encoded so that each distinct word is processed once."""

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Per-word arrays use roughly 20 times as much memory.
SLICE_BYTES = 3 * 2**20

# Character classes by UTF-8 lead byte, which indicates the script for non-ASCII characters.
CHARACTER_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~\xc2\xe2",
    "space": b" \t\x0b\x0c",
    "line break": b"\n\r",
    "control": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "accented Latin": bytes(range(0xC3, 0xCE)),
    "Greek and Cyrillic": bytes(range(0xCE, 0xD5)),
    "West Asian": bytes(range(0xD5, 0xE0)),
    "South Asian": b"\xe0\xe1",
    "East Asian": bytes(range(0xE3, 0xEE)),
    "emoji and rare": bytes(range(0xEE, 0xF5)),
}

# Lookup table with one row per byte value and one column per class. Continuation bytes have no class.
CLASS_OF_BYTE = np.array(
    [[byte in members for members in CHARACTER_CLASSES.values()] for byte in range(256)]
)


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``column`` each. Rows are never split."""
    for batch in batches:
        for start, stop in iter_slice_bounds(batch[column]):
            yield batch[start:stop]


def iter_slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield consecutive ``(start, stop)`` row ranges of about ``SLICE_BYTES`` each."""
    slice_no = (
        np.cumsum(pc.binary_length(values).to_numpy(), dtype=np.int64) // SLICE_BYTES
    )
    yield from pairwise([*np.unique(slice_no, return_index=True)[1], len(values)])
    # Workers are reused across tasks and would otherwise retain Arrow's unused memory while idle.
    pa.default_memory_pool().release_unused()


def get_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and the offsets of each string."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert strings to Python bytes, whose ``split`` and ``lower`` methods are ASCII-only."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


class Words(NamedTuple):
    """Dictionary-encoded words in text order, each with its index into ``distinct`` and its text's index."""

    distinct: pa.Array
    codes: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        text_no = np.repeat(
            np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
        )
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        return cls(encoded.dictionary, codes[is_word], text_no[is_word], len(texts))

    def plain_forms(self) -> pa.Array:
        """Return the distinct words lowercased and stripped of surrounding sentence punctuation."""
        punctuation = (
            CHARACTER_CLASSES["punctuation"] + CHARACTER_CLASSES["exclamation"]
        )
        return pc.ascii_trim(pc.utf8_lower(self.distinct), punctuation.decode())

    def per_text(self, values: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or its sum of ``values`` (one integer per distinct word) if given."""
        weights = None if values is None else values[self.codes]
        return np.bincount(self.text_no, weights, self.n_texts).astype(np.int64)
