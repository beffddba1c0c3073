"""Initial ranks for prefix doubling, based on the first few 64-bit words of each suffix.

Adjacent prefixes overlap in all but one byte, and prefixes with the same anchor share a bucket.
They are therefore shuffled as one span of text and only expanded into records in the bucket, where
their bytes are compared. Anchors determine partitioning only, never equality.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from screentide.functions.expressions import named
from screentide.llm.arrays import (
    find_first_occurrences,
    duplicate_mask,
    scramble,
    spread,
)
from screentide.llm.suffix_dedup.anchors import (
    LOCATOR_DTYPE,
    PARTS,
    Runs,
    find_anchor_runs,
    assign_buckets,
    decode_locators,
)
from screentide.llm.suffix_dedup.blocks import (
    RESPONSE_SCHEMA,
    DISCARDED,
    OFFSET_BITS,
    RANKED_BLOCK_SCHEMA,
    Block,
    RecordMatcher,
    split_responses_by_block,
    iter_blocks,
    build_pooled_packets,
    build_ranked_row,
    decode_responses,
    unpack_packets,
    build_packets,
    total_bytes,
)
from screentide.llm.tasks import Batches, map_batches
from screentide.operators.combining import union_by_name
from screentide.workspace import Store

# Detect hot anchors by sampling every 16th run of every 8th block.
_BLOCK_STEP, _RUN_STEP = 8, 16
_MAX_HOT_ANCHORS = 1 << 16

_LAG_RUN_DTYPE = np.dtype([("place", "<u4"), ("count", "<u4"), ("lag", "<i8")])


def _minimiser_window_size(length: int) -> int:
    """Return the window size, which also caps the prefixes in a span (1.5 * `length` bytes)."""
    return length // 2 + 1


def _record_dtype(size: int, locator_field: str) -> np.dtype:
    return np.dtype([("words", "<u8", (size // 8,)), (locator_field, LOCATOR_DTYPE)])


def _gather_bytes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Copy `size` bytes from each start offset."""
    return np.ndarray(len(data) - size + 1, f"V{size}", data, strides=(1,))[starts]


def _find_hot_anchors(
    blocks: DataFrame, length: int, bucket_records: int
) -> np.ndarray:
    """Sample for anchors whose prefixes would fill over half a bucket. Does not affect ranks."""

    def sample_anchors(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            runs = find_anchor_runs(block, length, _minimiser_window_size(length)).cut(
                _minimiser_window_size(length)
            )
            anchors, _, counts = (column[::_RUN_STEP] for column in runs)
            yield pa.record_batch(
                {"anchor": anchors.view(np.int64), "prefixes": counts}
            )

    sampled_blocks = blocks.where(f"block % {_BLOCK_STEP} = 0")
    hot_anchors = (
        map_batches(sampled_blocks, sample_anchors, "anchor long, prefixes long")
        .groupBy("anchor")
        .agg(*named(prefixes=f"sum(prefixes) * {_BLOCK_STEP * _RUN_STEP}"))
        .where(f"prefixes > {bucket_records // 2}")
        .orderBy("prefixes", "anchor", ascending=False)
    )
    return np.array(
        [row.anchor for row in hot_anchors.take(_MAX_HOT_ANCHORS)], np.int64
    ).view(np.uint64)


def _extract_spans(
    block: Block, length: int, crowded: np.ndarray, part: int | None = None
) -> tuple[Runs, np.ndarray, np.ndarray]:
    """Return a block's spans, their zero-padded words and each span's first-occurrence index.

    A prefix with a hot anchor (one in `crowded`) gets its own span, anchored by its full hash.
    """
    max_prefixes = _minimiser_window_size(length)
    span_bytes = length * 3 // 2
    runs = find_anchor_runs(block, length, max_prefixes)
    runs = runs if part is None else runs.in_part(part)

    def is_hot(anchors: np.ndarray) -> np.ndarray:
        return pc.is_in(anchors, pa.array(crowded)).to_numpy(zero_copy_only=False)

    runs = runs.cut(np.where(is_hot(runs.anchors), 1, max_prefixes))
    texts = _gather_bytes(
        np.pad(block.data, (0, max_prefixes)), runs.starts, span_bytes
    )
    masks = np.tri(max_prefixes + 1, span_bytes, length - 2, np.uint8) * 255
    words = texts.view("<u8").reshape(-1, span_bytes // 8) & masks.view("<u8").take(
        runs.counts, axis=0
    )
    hot_mask = is_hot(runs.anchors)
    runs.anchors[hot_mask] = scramble(*words[hot_mask].T)
    return runs, words, find_first_occurrences(runs.counts, *words.T)


def _route_spans(
    block: Block,
    first_place: int,
    length: int,
    crowded: np.ndarray,
    part: int,
    buckets: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate spans and assign them to buckets, so each is shuffled only once per block."""
    runs, words, first_indices = _extract_spans(block, length, crowded, part)
    is_first = first_indices == np.arange(len(first_indices))
    runs = runs.where(is_first)
    records = np.empty(len(runs.starts), _record_dtype(length * 3 // 2, "mark"))
    records["words"], records["mark"] = words.compress(is_first, axis=0), runs.marks(
        first_place
    )
    return assign_buckets(runs.anchors, buckets), records


def _unpack_prefixes(
    pools: np.ndarray, stretches: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans into a pool id and a record for each prefix."""
    dtype = _record_dtype(length, "place")
    pool_offsets, counts = decode_locators(stretches["mark"])
    record_offsets = np.arange(len(stretches)) * stretches.itemsize
    starts = spread(record_offsets, counts)
    prefixes = _gather_bytes(stretches.view(np.uint8), starts, dtype.itemsize).view(
        dtype
    )
    prefixes["place"] = starts + np.repeat(pool_offsets - record_offsets, counts)
    return np.repeat(pools, counts), prefixes


def _words(prefixes: np.ndarray) -> tuple[np.ndarray, ...]:
    return tuple(prefixes["words"].T.copy())


def _find_merged_run_starts(
    starts: np.ndarray, ends: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Return the first index of each group of contiguous runs with the same lag."""
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = (starts[1:] != ends[:-1]) | (lags[1:] != lags[:-1])
    return np.flatnonzero(is_group_start)


def _rank_bucket(
    pools: np.ndarray, prefixes: np.ndarray, firsts: np.ndarray
) -> pa.RecordBatch:
    """Build reply packets with the run-length encoded lags of a bucket's duplicated prefixes."""
    positions = (pools << OFFSET_BITS) + prefixes["place"]
    dup_indices = np.flatnonzero(duplicate_mask(firsts))
    dup_positions = positions[dup_indices]
    lags = dup_positions - positions[firsts[dup_indices]]
    run_starts = _find_merged_run_starts(dup_positions, dup_positions + 1, lags)
    columns = [
        prefixes["place"][dup_indices[run_starts]],
        np.diff(run_starts, append=len(dup_indices)),
        lags[run_starts],
    ]
    return build_packets(
        0, pools[dup_indices[run_starts]], np.rec.fromarrays(columns, _LAG_RUN_DTYPE)
    )


def _gather_lags(packets: pa.Table) -> pa.Table:
    records = unpack_packets(packets, _LAG_RUN_DTYPE)[1]
    records = records.take(np.argsort(records["place"].copy()))
    starts, counts, lags = (
        records[name].astype(np.int64) for name in _LAG_RUN_DTYPE.names
    )
    group_starts = _find_merged_run_starts(starts, starts + counts, lags)
    ends = starts[group_starts] + np.add.reduceat(counts, group_starts)
    return split_responses_by_block(
        packets, starts[group_starts], ends, lags[group_starts]
    )


def _apply_ranks(
    row: pa.Table, responses: pa.Table, length: int, crowded: np.ndarray
) -> pa.Table:
    """Apply the returned lags and propagate them to local duplicates that were not shuffled."""
    block = Block(row)
    runs, _, first_indices = _extract_spans(block, length, crowded)
    lags = np.full(block.size, DISCARDED)
    is_duplicate = duplicate_mask(first_indices)
    counts = runs.counts[is_duplicate]
    offsets, first_offsets = (
        spread(runs.starts[rows], counts)
        for rows in (is_duplicate, first_indices[is_duplicate])
    )
    lags[first_offsets] = 0
    starts, ends, shared_lags = decode_responses(responses, 3)
    lags[spread(starts, ends - starts)] = np.repeat(shared_lags, ends - starts)
    lags[offsets] = lags[first_offsets] + offsets - first_offsets
    return build_ranked_row(block, lags)


def rank_prefixes(
    blocks: DataFrame, length: int, bucket_records: int, store: Store
) -> DataFrame:
    """Rank the suffixes of stored blocks by their first `length` bytes.

    `length` must be a multiple of 16. The result has the schema `RANKED_BLOCK_SCHEMA`.
    """
    buckets = total_bytes(blocks) // (PARTS * bucket_records) + 1
    hot_anchors = (
        _find_hot_anchors(blocks, length, bucket_records)
        if buckets > 1
        else np.uint64([])
    )
    span_dtype = _record_dtype(length * 3 // 2, "mark")
    matcher = RecordMatcher(
        span_dtype, _words, _rank_bucket, partial(_unpack_prefixes, length=length)
    )
    spans_per_bucket = 2 * bucket_records // (_minimiser_window_size(length) + 1)

    def compute_shared_lags(part: int) -> DataFrame:
        route_block = partial(
            _route_spans, length=length, crowded=hot_anchors, part=part, buckets=buckets
        )
        lags = matcher.replies(
            build_pooled_packets(blocks, route_block), spans_per_bucket
        )
        return lags.groupBy("destination").applyInArrow(_gather_lags, RESPONSE_SCHEMA)

    all_responses = union_by_name(
        store(compute_shared_lags(part)) for part in range(PARTS)
    )
    by_block = blocks.groupBy("block").cogroup(all_responses.groupBy("block"))
    return by_block.applyInArrow(
        lambda row, responses: _apply_ranks(row, responses, length, hot_anchors),
        RANKED_BLOCK_SCHEMA,
    )
