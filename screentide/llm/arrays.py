"""Small numpy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier that spreads bits well: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of one text after the other. Null is empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the `len(texts) + 1` bounds between them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of `data` between neighbouring byte `bounds`, without copying them."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths begin when laid in a row, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """So many consecutive numbers from each start, all in a row."""
    bounds = lengths_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def slice_batch(
    batch: pa.RecordBatch, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, so that `column` holds about `size` bytes or list items at most."""
    measure = (
        pc.list_value_length
        if pa.types.is_list(batch[column].type)
        else pc.binary_length
    )
    before = lengths_to_offsets(measure(batch[column]).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise([*find_run_starts(before // size), len(batch)]):
        yield batch[start:end]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The places at which a value differs from the one before, the first place included."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view of the 64-bit words that start at byte 0, 1, 2 and so on."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


def scramble(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A quick hash of rows of 64-bit columns. Its high bits are the well-mixed ones."""
    hashes = first.view(np.uint64) * _GOLDEN_RATIO_64
    for column in others:
        hashes ^= hashes >> np.uint64(32)
        hashes += column.view(np.uint64)
        hashes *= _GOLDEN_RATIO_64
    return hashes


def find_first_occurrences(*columns: np.ndarray) -> np.ndarray:
    """For each row of 64-bit columns, the number of the first row that is exactly equal to it.

    Sorting hashes with the row number in their low bits is several times faster than sorting
    rows. The few rows that merely share a hash with an earlier one are sorted again.
    """
    firsts = np.arange(len(columns[0]))
    row_mask = np.uint64((1 << len(firsts).bit_length()) - 1)
    hashes = scramble(*columns) & ~row_mask
    waiting = hashes | firsts.view(np.uint64)
    while len(waiting):
        waiting.sort()
        rows = (waiting & row_mask).view(np.int64)
        starts = find_run_starts(waiting & ~row_mask)
        leaders = np.repeat(rows[starts], np.diff(starts, append=len(rows)))
        later = np.flatnonzero(rows != leaders)
        rows, leaders = rows[later], leaders[later]
        equal = np.logical_and.reduce(
            [column[rows] == column[leaders] for column in columns]
        )
        firsts[rows[equal]] = leaders[equal]
        waiting = waiting[later[~equal]]
    return firsts


def duplicate_mask(firsts: np.ndarray) -> np.ndarray:
    """Which rows are equal to some other row, given the result of `first_equal`."""
    repeated = firsts != np.arange(len(firsts))
    repeated[firsts[repeated]] = True
    return repeated
