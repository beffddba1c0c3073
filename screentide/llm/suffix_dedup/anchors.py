"""Anchors (minimisers) for processing adjacent substrings as a single run.

A string's anchor is the minimum hash over its window of k-grams. Equal strings have equal anchors,
and the number of consecutive strings that share an anchor is about half the window size.
"""

from typing import NamedTuple

import numpy as np

from screentide.llm.arrays import (
    lengths_to_offsets,
    find_run_starts,
    scramble,
    sliding_uint64_view,
)
from screentide.llm.suffix_dedup.blocks import OFFSET_BITS, POOL_BITS, Block

# Anchors are split into parts that are shuffled sequentially. Each frees disk space for the next.
PARTS = 2

# A locator packs a run's start offset within its pool and the number of strings in the run.
_COUNT_BITS = 6
MAX_STRINGS_PER_RUN = (1 << _COUNT_BITS) - 1
LOCATOR_BITS = POOL_BITS + OFFSET_BITS + _COUNT_BITS
LOCATOR_DTYPE = np.dtype("<u4")

# Bytes per batch, chosen so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 15


class Runs(NamedTuple):
    """Runs of adjacent substrings in a block that share an anchor."""

    anchors: np.ndarray
    starts: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> "Runs":
        """Filter the runs by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Runs(*(column[indices] for column in self))

    def in_part(self, part: int) -> "Runs":
        """Return the runs whose anchors hash to `part`, one of the `PARTS`."""
        return self.where((scramble(self.anchors) >> 56) * PARTS >> 8 == part)

    def cut(self, max_count: np.ndarray | int) -> "Runs":
        """Split runs into chunks of at most `max_count` strings, a scalar or per-run limit."""
        max_count = np.broadcast_to(max_count, len(self.counts))
        chunks_per_run = -(-self.counts // max_count)
        run_indices = np.repeat(np.arange(len(chunks_per_run)), chunks_per_run)
        max_count = max_count[run_indices]
        offsets = (
            np.arange(len(run_indices))
            - lengths_to_offsets(chunks_per_run)[run_indices]
        ) * max_count
        counts = np.minimum(self.counts[run_indices] - offsets, max_count)
        return Runs(
            self.anchors[run_indices], self.starts[run_indices] + offsets, counts
        )

    def marks(self, pool_offset: int) -> np.ndarray:
        """Encode each run as a locator, given the block's start offset within its pool."""
        return (pool_offset + self.starts << _COUNT_BITS | self.counts).astype(
            LOCATOR_DTYPE
        )


def decode_locators(locators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode locators into pool offsets and string counts."""
    locators = locators.astype(np.int64)
    return locators >> _COUNT_BITS, locators & MAX_STRINGS_PER_RUN


def assign_buckets(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Hash anchors uniformly into `buckets`, using different bits from those that select a part."""
    return (scramble(anchors) >> 24).astype(np.uint32) % buckets


def _compute_minimisers(data: np.ndarray, length: int, window_size: int) -> np.ndarray:
    """Compute the anchor of the `length`-byte substring at each offset."""
    hashes = sliding_uint64_view(data).copy()
    width = 8
    while step := min(width, length - window_size + 1 - width):
        hashes = scramble(hashes[:-step], hashes[step:])
        width = width + step
    width = 1
    while step := min(width, window_size - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def find_anchor_runs(block: Block, length: int, window_size: int) -> Runs:
    """Group all `length`-byte substrings of the block's passages into runs by anchor."""
    data = block.data
    is_valid_start = block.has_room(length)
    is_boundary = np.zeros(block.size, bool)
    is_boundary[find_run_starts(is_valid_start)] = True
    anchors, starts = [], []
    for start in range(0, block.size - length + 1, _HASH_BATCH_SIZE):
        text = data[start : start + _HASH_BATCH_SIZE + length - 1]
        hashes = _compute_minimisers(text, length, min(window_size, length - 7))
        is_run_start = is_boundary[start : start + len(hashes)]
        is_run_start[0] |= not anchors or hashes[0] != anchors[-1][-1]
        is_run_start[1:] |= hashes[1:] != hashes[:-1]
        if len(offsets := np.flatnonzero(is_run_start)):
            anchors.append(hashes[offsets])
            starts.append(start + offsets)
    starts = np.concatenate(starts)
    counts = np.diff(starts, append=block.size - length + 1)
    return Runs(np.concatenate(anchors), starts, counts).where(is_valid_start[starts])
