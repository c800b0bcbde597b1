"""Represent a batch of texts as a flat sequence of units, either bytes or words.

Units are indexed across the whole batch, and ``offsets`` holds the index of each text's first unit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm.arrays import (
    GOLDEN_RATIO_64,
    ByteBuffer,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    unpack,
)

_SPACE = 0x20
_NOT_WHITESPACE = np.array([not bytes([code]).isspace() for code in range(256)])
_NOT_ASCII_SEPARATOR = np.array(
    [code > 0x7F or bytes([code]).isalnum() for code in range(256)]
)
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


class Bytes:
    """A batch of texts as UTF-8 bytes."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        data, self.offsets = unpack(texts)
        self.buffer = ByteBuffer(data)

    def values(self, start: int, end: int) -> np.ndarray:
        """Return a numeric value for each unit in the range. Equal units have equal values."""
        return self.buffer.bytes[start:end]

    def cut(self, starts: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the text of each range of units."""
        return self.buffer.views(starts, starts + counts)


class Words:
    """A batch of texts as words, split on ASCII whitespace by default."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        word_bytes: np.ndarray = _NOT_WHITESPACE,
    ) -> None:
        data, text_offsets = unpack(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        in_word = np.frombuffer(data.tobytes().translate(word_bytes.tobytes()), bool)
        after_word = np.zeros(len(data), bool)
        np.greater(in_word[:-1], in_word[1:], out=after_word[1:])
        ends = np.flatnonzero(after_word)
        normalized = data.copy()
        normalized[ends] = _SPACE
        self.buffer = ByteBuffer(normalized[in_word | after_word])
        self.offsets = np.searchsorted(ends, text_offsets)
        self._starts = np.append(0, np.flatnonzero(self.buffer.bytes == _SPACE) + 1)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Words:
        """Split texts into lowercase runs of Unicode letters, marks and digits."""
        return cls(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
            _NOT_ASCII_SEPARATOR,
        )

    def values(self, start: int, end: int) -> np.ndarray:
        """Return a 64-bit hash of each word in the range."""
        word_offsets = self._starts[start : end + 1]
        starts = word_offsets[:-1]
        lengths = np.diff(word_offsets) - 1
        hashes = (
            self.buffer.read(starts, lengths)
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * expand_ranges(1, n_tail_chunks)
        tail_chunks = (
            self.buffer.read(starts[indices] + offsets, lengths[indices] - offsets)
            + offsets.astype(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_chunks), lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)

    def cut(self, starts: np.ndarray, counts: np.ndarray | int) -> pa.Array:
        """Return the words of each range, joined by single spaces. Ranges must be non-empty."""
        return self.buffer.views(
            self._starts[starts], self._starts[starts + counts] - 1
        )


def get_text_indices(units: Bytes | Words, unit_indices: np.ndarray) -> np.ndarray:
    """Return the row index of the text that contains each unit."""
    return np.searchsorted(units.offsets, unit_indices, "right") - 1
