"""Filter out text that cannot contain duplicates before suffix sorting.

Each minimum-length string is represented by its anchor (minimiser): the smallest hash among its
shorter substrings. Equal strings have equal anchors, so a string whose anchor occurs only once is
unique. About ten adjacent strings share an anchor, which makes this ten times cheaper than ranking
them. Hash collisions only add false-positive candidates and do not affect what is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from screentide.llm.arrays import find_first_occurrences, duplicate_mask, scramble
from screentide.llm.suffix_dedup.anchors import (
    LOCATOR_DTYPE,
    LOCATOR_BITS,
    MAX_STRINGS_PER_RUN,
    PARTS,
    find_anchor_runs,
    assign_buckets,
    decode_locators,
)
from screentide.llm.suffix_dedup.blocks import (
    RESPONSE_SCHEMA,
    PASSAGE_SCHEMA,
    Block,
    RecordMatcher,
    split_responses_by_block,
    build_pooled_packets,
    decode_responses,
    unpack_packets,
    build_packets,
    total_bytes,
)
from screentide.operators.combining import union_by_name
from screentide.workspace import Store

# Substrings per minimiser window. About half this many consecutive strings share an anchor.
_MINIMISER_WINDOW_SIZE = 19

# An anchor record packs the hash into the high bits and its strings' locator into the low bits.
_ANCHOR_DTYPE = np.dtype("<u8")


def _route_anchors(
    block: Block, first_place: int, length: int, part: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash-partition a block's distinct anchors into buckets.

    Anchors duplicated within the block are also sent to a bucket keyed by block number and matched
    there. This limits skew: an anchor's hash bucket receives it at most once per block.
    """
    runs = (
        find_anchor_runs(block, length, _MINIMISER_WINDOW_SIZE)
        .in_part(part)
        .cut(MAX_STRINGS_PER_RUN)
    )
    anchors = runs.anchors
    records = scramble(anchors, anchors) >> LOCATOR_BITS << LOCATOR_BITS | runs.marks(
        first_place
    )
    first_indices = find_first_occurrences(anchors)
    is_first = first_indices == np.arange(len(first_indices))
    is_duplicate = duplicate_mask(first_indices)
    bucket_keys = np.append(
        anchors[is_first], np.full(is_duplicate.sum(), block.number, _ANCHOR_DTYPE)
    )
    return assign_buckets(bucket_keys, buckets), np.append(
        records[is_first], records[is_duplicate]
    )


def _emit_duplicate_locators(
    pools: np.ndarray, records: np.ndarray, firsts: np.ndarray
) -> pa.RecordBatch:
    """Build response packets with the locators of anchors that occur more than once in a bucket."""
    is_duplicate = duplicate_mask(firsts)
    locators = (records[is_duplicate] & (1 << LOCATOR_BITS) - 1).astype(LOCATOR_DTYPE)
    return build_packets(0, pools[is_duplicate], locators)


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping intervals and return the result in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    overlap_indices = np.flatnonzero(starts[1:] < ends[:-1])
    return np.delete(starts, overlap_indices + 1), np.delete(ends, overlap_indices)


def _gather_candidate_spans(packets: pa.Table, length: int) -> pa.Table:
    starts, counts = decode_locators(unpack_packets(packets, LOCATOR_DTYPE)[1])
    return split_responses_by_block(
        packets, *_merge_intervals(starts, starts + counts + length - 1)
    )


def _extract_candidate_passages(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Extract the passages that cover a block's candidate duplicate strings."""
    block = Block(row)
    starts, ends = _merge_intervals(*decode_responses(answers, 2))
    data = block.data.tobytes()
    contents = [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return pa.table(
        {**block.locate(starts)[0], "content": pa.array(contents, pa.binary())}
    )


def suspect_passages(
    blocks: DataFrame, length: int, bucket_records: int, store: Store
) -> DataFrame:
    """Return passages (`PASSAGE_SCHEMA`) covering all copies of duplicates in the stored blocks."""
    num_buckets = (
        total_bytes(blocks)
        // ((_MINIMISER_WINDOW_SIZE + 1) // 2 * PARTS * bucket_records)
        + 1
    )
    matcher = RecordMatcher(
        _ANCHOR_DTYPE,
        lambda records: (records >> LOCATOR_BITS,),
        _emit_duplicate_locators,
    )

    def find_candidate_spans(part: int) -> DataFrame:
        route = partial(_route_anchors, length=length, part=part, buckets=num_buckets)
        locators = matcher.replies(build_pooled_packets(blocks, route), bucket_records)
        by_pool = locators.groupBy("destination")
        return by_pool.applyInArrow(
            lambda packets: _gather_candidate_spans(packets, length), RESPONSE_SCHEMA
        )

    responses = union_by_name(
        store(find_candidate_spans(part)) for part in range(PARTS)
    )
    by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return by_block.applyInArrow(_extract_candidate_passages, PASSAGE_SCHEMA)
