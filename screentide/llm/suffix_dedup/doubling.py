"""Distributed prefix doubling with discarding.

The rank of a suffix at a given length is the first position at which its prefix of that length
occurs. In each pass, Spark sorts (rank, rank at an offset, position) tuples, and the smallest
position for each rank pair becomes the rank at nearly twice the length. Unique suffixes are
discarded (Dementiev et al., "Better external memory suffix array construction", 2008).

Ranking by first position instead of lexicographic order avoids most of the sorting. If a pair's
ranks differ by exactly the offset, the longer prefix first occurs where its first half does, so
the rank is unchanged. This holds throughout a duplicated passage, so only its boundary pairs are
sorted. For the same reason, ranks are stored as lags (position minus rank), which form long runs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screentide.llm.arrays import (
    find_first_occurrences,
    duplicate_mask,
    find_run_starts,
)
from screentide.llm.suffix_dedup.blocks import (
    DISCARDED,
    OFFSET_BITS,
    RANKED_BLOCK_SCHEMA,
    Block,
    iter_blocks,
    decompress_columns,
    build_ranked_row,
)
from screentide.llm.suffix_dedup.prefixes import rank_prefixes
from screentide.llm.tasks import Batches, map_batches
from screentide.workspace import Store

# The first pass combines 64-bit words of text, which act as their own ranks. It uses two words, or
# four if the repeat length allows: chance two-word matches grow with the corpus and fragment runs.
INITIAL_PREFIX_LENGTH = 16

_RANK_PAIR_SCHEMA = "left_rank long, right_rank long, position long"
_REPEAT_SCHEMA = (
    "text_key binary, owner long, offset long, first_seen long, strings long"
)


class _Pairs(NamedTuple):
    """Unresolved rank pairs and their offsets within a block."""

    places: np.ndarray
    left: np.ndarray
    right: np.ndarray

    def where(self, mask: np.ndarray) -> "_Pairs":
        """Filter the pairs by a boolean mask."""
        indices = np.flatnonzero(mask)
        return _Pairs(*(column[indices] for column in self))

    def distinct(self) -> "_Pairs":
        """Keep the first occurrence of each pair, so it is shuffled only once per block."""
        return self.where(
            find_first_occurrences(self.left, self.right) == np.arange(len(self.places))
        )

    def rank(
        self, lags: np.ndarray, shared_offsets: np.ndarray, shared_lags: np.ndarray
    ) -> None:
        """Update `lags` in place, given the offsets and lags of pairs shared with other blocks."""
        first_indices = find_first_occurrences(self.left, self.right)
        lags[self.places] = np.where(duplicate_mask(first_indices), 0, DISCARDED)
        lags[shared_offsets] = shared_lags
        duplicate_indices = np.flatnonzero(
            first_indices != np.arange(len(first_indices))
        )
        offsets = self.places[duplicate_indices]
        first_offsets = self.places[first_indices[duplicate_indices]]
        lags[offsets] = lags[first_offsets] + offsets - first_offsets


def _decode_runs(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, length and lag of each run in a ranked block."""
    starts, lags = decompress_columns(block.row["lags"][0].as_py(), 2)
    return starts, np.diff(starts, append=block.size), lags


def _find_unresolved_pairs(block: Block, offset: int) -> tuple[np.ndarray, _Pairs]:
    """Return the lags kept or discarded without sorting, and the rank pairs that need sorting."""
    _, counts, run_lags = _decode_runs(block)
    lags = np.repeat(run_lags, counts)
    right_lags = np.append(lags[offset:], np.full(offset, DISCARDED))
    lags[right_lags == DISCARDED] = DISCARDED
    indices = np.flatnonzero((lags != right_lags) & (lags != DISCARDED))
    positions = block.first_position + indices
    return lags, _Pairs(
        indices, positions - lags[indices], positions + offset - right_lags[indices]
    )


def _refine_ranks(ranked: DataFrame, offset: int) -> DataFrame:
    """Rerank the remaining suffixes using prefixes that are `offset` bytes longer."""

    def emit_pairs(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            block_offsets, left, right = _find_unresolved_pairs(block, offset)[
                1
            ].distinct()
            positions = block.first_position + block_offsets
            yield pa.record_batch(
                {"left_rank": left, "right_rank": right, "position": positions}
            )

    def update_ranks(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(row)
        lags, pairs = _find_unresolved_pairs(block, offset)
        pairs.rank(lags, responses["place"].to_numpy(), responses["lag"].to_numpy())
        return build_ranked_row(block, lags)

    pair_window = "OVER (PARTITION BY left_rank, right_rank)"
    reranked = (
        map_batches(ranked, emit_pairs, _RANK_PAIR_SCHEMA)
        .selectExpr(
            "*",
            f"min(position) {pair_window} AS rank",
            f"count(*) {pair_window} AS ties",
        )
        .where("ties > 1")
        .selectExpr(
            f"shiftright(position, {OFFSET_BITS}) AS block",
            f"position & {(1 << OFFSET_BITS) - 1} AS place",
            "position - rank AS lag",
        )
    )
    by_block = ranked.groupBy("block").cogroup(reranked.groupBy("block"))
    return by_block.applyInArrow(update_ranks, RANKED_BLOCK_SCHEMA)


def _emit_repeats(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        starts, counts, lags = _decode_runs(block)
        locations, passage_offsets = block.locate(starts)
        owners = block.passages.field("owner").to_numpy()
        # Only the block's first owner can start in another block. The rest are resolved locally.
        owner_starts = block.bounds[
            np.searchsorted(owners, locations["owner"].to_numpy())
        ]
        seen_earlier = (lags > passage_offsets) & (starts - lags < owner_starts)
        group_starts = find_run_starts(
            np.where(seen_earlier & (owner_starts > 0), -1, starts)
        )
        runs = pa.record_batch(
            {**locations, "first_seen": block.first_position + starts - lags}
        )
        runs = runs.take(group_starts).append_column(
            "strings", pa.array(np.add.reduceat(counts, group_starts))
        )
        yield runs.filter(seen_earlier[group_starts])


def repeated_strings(
    blocks: DataFrame, length: int, bucket_records: int, store: Store
) -> DataFrame:
    """Find `length`-byte substrings that may also occur under a smaller owner id.

    Blocks must be in ascending owner order. Each row describes a run of `strings` consecutive
    substrings starting at `offset` in a text. `first_seen` is the earliest position of the run's
    first substring. If that position belongs to a smaller owner, every substring in the run occurs
    under a smaller owner. Otherwise, none does.
    """
    prefix_length = min(length // INITIAL_PREFIX_LENGTH, 2) * INITIAL_PREFIX_LENGTH
    ranked = store(rank_prefixes(blocks, prefix_length, bucket_records, store))
    while prefix_length < length and not ranked.isEmpty():
        # The halves overlap by at least one byte, so a pair never crosses a passage boundary.
        offset = min(prefix_length - 1, length - prefix_length)
        ranked = store(_refine_ranks(ranked, offset))
        prefix_length = prefix_length + offset
    return map_batches(ranked, _emit_repeats, _REPEAT_SCHEMA)
