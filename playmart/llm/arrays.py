"""NumPy and Arrow helpers for work inside a task, on all rows of a batch at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The 64-bit golden ratio and the multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_INLINE_VIEW_BYTES = 12
_ROW_BYTES = 16


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive ranges of these lengths begin, followed by the end of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All integers of the given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_range_indices(lengths: np.ndarray) -> np.ndarray:
    """The number of its range, for each integer that :func:`expand` returns."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row, and each row that differs from the one before in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal rows."""
    starts = np.flatnonzero(mark_group_starts(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices of the rows, each of which weighs less than the limit without its last row."""
    starts, lengths = runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist(), strict=True)
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive values. Its high bits are the well-mixed ones."""
    hashes = values.astype(np.uint64) * _MIX_MULTIPLIERS[0]
    for shift in _get_doubling_shifts(width):
        hashes = hashes[:-shift] * pow(GOLDEN_RATIO_64, shift, 1 << 64) + hashes[shift:]
    return hashes


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    for shift in _get_doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _get_doubling_shifts(width: int) -> list[int]:
    """Shifts that grow a window from one value to ``width``, when each joins it with its shifted self."""
    return [
        min(1 << step, width - (1 << step)) for step in range((width - 1).bit_length())
    ]


def unpack(
    cells: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The contents of text or binary cells as one array, and the offsets of the cells in it. Null is empty."""
    cells = cells.combine_chunks() if isinstance(cells, pa.ChunkedArray) else cells
    cells = cells.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Binary cells that hold the values between consecutive offsets: the inverse of :func:`unpack`."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def byte_lengths(cells: pa.Array) -> np.ndarray:
    return pc.binary_length(cells).fill_null(0).to_numpy()


class ByteBuffer:
    """Bytes that can be read eight at a time from any position."""

    def __init__(self, data: np.ndarray) -> None:
        self._padded = np.concatenate([data, np.zeros(16, np.uint8)])
        self.bytes = self._padded[: len(data)]
        self.octets = np.ndarray(len(data) + 8, "<u8", self._padded, strides=(1,))

    def read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Up to eight bytes from each start, as a little-endian integer."""
        return self.octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")

    def views(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Byte ranges as an Arrow binary-view array. Nothing is copied, however much they overlap."""
        lengths = ends - starts
        layout = np.empty((len(starts), 2), "<u8")
        layout[:, 0] = lengths.astype(np.uint64) | self.read(starts, lengths) << 32
        layout[:, 1] = starts.astype(np.uint64) << 32
        inline = np.flatnonzero(lengths <= _INLINE_VIEW_BYTES)
        layout[inline, 1] = self.read(starts[inline] + 4, lengths[inline] - 4)
        buffers = [None, pa.py_buffer(layout.ravel()), pa.py_buffer(self._padded)]
        return pa.Array.from_buffers(pa.binary_view(), len(starts), buffers)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text or binary ``column`` holds about ``limit`` bytes."""
    held, weight = [], 0
    for batch in batches:
        weights = byte_lengths(batch[column]) + _ROW_BYTES
        for rows in split_by_weight(weights, limit):
            held.append(batch[rows])
            weight += weights[rows].sum()
            if 2 * weight >= limit:
                yield pa.concat_batches(held)
                held, weight = [], 0
    if held:
        yield pa.concat_batches(held)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rows that are sorted by an integer key, in batches that split no group. Groups must be of bounded size."""
    held = []
    for batch in batches:
        batch = pa.concat_batches([*held, batch])
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        held = [batch[last_group:]]
        if last_group:
            yield batch[:last_group]
    yield from held
