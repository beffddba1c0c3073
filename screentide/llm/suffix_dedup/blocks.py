"""Size-bounded blocks of text passages, and the packets shuffled between them.

Each block is a single row, so a task can process all its bytes as arrays. Every byte has a
`position` that is unique across the corpus and increases in packing order.

Nearly every byte produces a record, and a Spark row would be several times the record's size.
Records with the same sender and destination are therefore batched into one row, a packet. Both
sender and destination counts grow with the corpus, so consecutive blocks send packets and receive
responses as a pool, identified by the number of its first block.
"""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screentide.llm.arrays import (
    lengths_to_offsets,
    split_bytes,
    find_first_occurrences,
    flatten_texts,
    find_run_starts,
    slice_batch,
)
from screentide.llm.tasks import SLICE_BYTES, Batches, map_batches

# A position packs the partition id, the block's index in it and the byte's offset in the block.
OFFSET_BITS = 21
_BLOCK_BITS = 20
MAX_BLOCK_BYTES = 1 << OFFSET_BITS

# A pool is flushed after 32 blocks, or once its records reach `_POOL_BYTES`.
POOL_BITS = 5
_POOL_BYTES = 16 << 20

# Sentinel lag for a suffix whose prefix is unique or extends past the end of its passage.
DISCARDED = -1

# A passage is a span of the text with hash `text_key`. `owner` is that text's smallest document id.
PASSAGE_SCHEMA = "text_key binary, owner long, offset long, content binary"
PASSAGE_LIST_SCHEMA = (
    "passages array<struct<text_key: binary, owner: long, offset: long, length: long>>"
)
PACKET_SCHEMA = "destination long, sender long, records binary"
RESPONSE_SCHEMA = "block long, stretches binary"
RANKED_BLOCK_SCHEMA = f"block long, {PASSAGE_LIST_SCHEMA}, lags binary"


class Block:
    """Wrapper for a block row with the columns `block`, `passages` and optionally `data`."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self.row = row
        self.number: int = row["block"][0].as_py()
        self.first_position = self.number << OFFSET_BITS
        self.passages: pa.StructArray = row["passages"][0].values
        self.bounds = lengths_to_offsets(self.passages.field("length").to_numpy())
        self.size = int(self.bounds[-1])

    @cached_property
    def data(self) -> np.ndarray:
        """The concatenated passage bytes, which are compressed for storage and shuffles."""
        return np.frombuffer(
            zstandard.decompress(self.row["data"][0].as_buffer()), np.uint8
        )

    def has_room(self, length: int) -> np.ndarray:
        """Return a mask of the offsets where a `length`-byte substring fits within its passage.

        Assumes every passage is at least `length` bytes long.
        """
        is_valid_start = np.ones(self.size, bool)
        is_valid_start[self.bounds[1:, None] - np.arange(1, length)] = False
        return is_valid_start

    def locate(
        self, block_offsets: np.ndarray
    ) -> tuple[dict[str, pa.Array], np.ndarray]:
        """Return each byte's `text_key`, `owner` and text `offset`, and its passage offset."""
        indices = np.searchsorted(self.bounds, block_offsets, side="right") - 1
        passages = self.passages.take(indices)
        passage_offsets = block_offsets - self.bounds[indices]
        keys = {name: passages.field(name) for name in ("text_key", "owner")}
        return {
            **keys,
            "offset": pa.array(passages.field("offset").to_numpy() + passage_offsets),
        }, passage_offsets


def iter_blocks(batches: Batches) -> Iterator[Block]:
    """Iterate over the blocks in a partition."""
    return (
        Block(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    )


def _pieces(
    batches: Batches, max_bytes: int, overlap: int
) -> Iterator[tuple[dict, bytes]]:
    for sub_batch in (
        sub_batch
        for batch in batches
        for sub_batch in slice_batch(batch, "content", SLICE_BYTES)
    ):
        for passage in sub_batch.to_pylist():
            content = passage.pop("content")
            for start in range(0, len(content) - overlap, max_bytes - overlap):
                chunk = content[start : start + max_bytes]
                yield {
                    **passage,
                    "offset": passage["offset"] + start,
                    "length": len(chunk),
                }, chunk


def _batch_by_size(
    chunks: Iterator[tuple[dict, bytes]], max_bytes: int
) -> Iterator[list[tuple[dict, bytes]]]:
    buffer, remaining_bytes = [], max_bytes
    for passage, chunk in chunks:
        if len(chunk) > remaining_bytes:
            yield buffer
            buffer, remaining_bytes = [], max_bytes
        buffer.append((passage, chunk))
        remaining_bytes -= len(chunk)
    if buffer:
        yield buffer


def pack_blocks(passages: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Pack passages (`PASSAGE_SCHEMA`) of at least `length` bytes into blocks, in input order.

    Oversized passages are split with an overlap, so each `length`-byte substring is in one chunk.
    """
    schema = StructType.fromDDL(
        f"block long, size long, {PASSAGE_LIST_SCHEMA}, data binary"
    )

    def pack_partition(batches: Batches) -> Batches:
        first_block_id = TaskContext.get().partitionId() << _BLOCK_BITS
        blocks = _batch_by_size(_pieces(batches, block_bytes, length - 1), block_bytes)
        for block_id, chunks in enumerate(blocks, first_block_id):
            metadata, contents = zip(*chunks)
            data = b"".join(contents)
            row = [
                [block_id],
                [len(data)],
                [metadata],
                [zstandard.compress(data, level=1)],
            ]
            yield pa.record_batch(row, schema=to_arrow_schema(schema))

    return map_batches(passages, pack_partition, schema)


def total_bytes(blocks: DataFrame) -> int:
    """Return the total uncompressed size of the blocks in bytes."""
    return blocks.selectExpr("coalesce(sum(size), 0)").first()[0]


def _compress_columns(*columns: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(columns, prepend=0).tobytes(), level=1)


def decompress_columns(compressed: bytes, num_columns: int) -> np.ndarray:
    """Decompress the delta-encoded integer columns in a block's `lags` or `stretches`."""
    deltas = np.frombuffer(zstandard.decompress(compressed), np.int64)
    return deltas.reshape(num_columns, -1).cumsum(axis=1)


def build_ranked_row(block: Block, lags: np.ndarray) -> pa.Table:
    """Build a block row with run-length encoded lags, or no row if all suffixes are discarded."""
    starts = find_run_starts(lags)
    row = block.row.select(["block", "passages"])
    row = row.append_column("lags", pa.array([_compress_columns(starts, lags[starts])]))
    return row if (lags[starts] != DISCARDED).any() else row.schema.empty_table()


def build_packets(
    sender: int, destinations: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Group records into one packet (`PACKET_SCHEMA`) per destination."""
    sort_keys = destinations.astype(np.min_scalar_type(destinations.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = find_run_starts(sort_keys[order])
    bounds = np.append(starts, len(order)) * records.itemsize
    return pa.record_batch(
        {
            "destination": destinations[order[starts]].astype(np.int64),
            "sender": np.full(len(starts), sender),
            "records": split_bytes(records.take(order).view(np.uint8), bounds),
        }
    )


def build_pooled_packets(
    blocks: DataFrame,
    route_block: Callable[[Block, int], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Group consecutive blocks into pools and build each pool's packets (`PACKET_SCHEMA`).

    `route_block` takes a block and its offset within the pool and returns destinations and records.
    """

    def emit_packets(batches: Batches) -> Batches:
        pool_id, buffer, remaining_bytes = 0, [], 0
        for block in iter_blocks(batches):
            if buffer and (
                remaining_bytes <= 0
                or len(buffer) >> POOL_BITS
                or block.number != pool_id + len(buffer)
            ):
                yield build_packets(pool_id, *map(np.concatenate, zip(*buffer)))
                buffer = []
            if not buffer:
                pool_id = block.number
                remaining_bytes = _POOL_BYTES
            destinations, records = route_block(block, len(buffer) << OFFSET_BITS)
            buffer.append((destinations, records))
            remaining_bytes -= records.nbytes
        if buffer:
            yield build_packets(pool_id, *map(np.concatenate, zip(*buffer)))

    return map_batches(blocks, emit_packets, PACKET_SCHEMA)


def unpack_packets(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack packets into parallel arrays of senders and records, in ascending sender order."""
    packets = packets.sort_by("sender")
    data, bounds = flatten_texts(packets["records"].combine_chunks())
    senders = np.repeat(packets["sender"].to_numpy(), np.diff(bounds) // dtype.itemsize)
    return senders, data.view(dtype)


def split_responses_by_block(
    packets: pa.Table, starts: np.ndarray, ends: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Split the destination pool's sorted spans into one `RESPONSE_SCHEMA` row per block."""
    block_indices = starts >> OFFSET_BITS
    columns = np.array([starts, ends, *values])
    columns[:2] -= block_indices << OFFSET_BITS
    group_starts = find_run_starts(block_indices)
    spans = [
        _compress_columns(*group)
        for group in np.split(columns, group_starts[1:], axis=1)
    ]
    block_ids = packets["destination"][0].as_py() + block_indices[group_starts]
    return pa.table({"block": block_ids, "stretches": spans})


def decode_responses(responses: pa.Table, num_columns: int) -> np.ndarray:
    """Decode one block's `RESPONSE_SCHEMA` rows into span starts, ends and any value columns."""
    arrays = (
        decompress_columns(payload, num_columns)
        for payload in responses["stretches"].to_pylist()
    )
    return np.concatenate([np.empty((num_columns, 0), np.int64), *arrays], axis=1)


def _iter_buckets(batches: Batches) -> Iterator[Batches]:
    """Group packets by destination. The input must already be sorted by destination."""
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(batch["destination"].to_numpy()), len(batch)]
        )
    )
    return (
        bucket for _, bucket in groupby(runs, lambda run: run["destination"][0].as_py())
    )


def _iter_bucket_chunks(bucket: Batches, chunk_bytes: int) -> Iterator[pa.Table]:
    """Yield a bucket's packets in chunks with about `chunk_bytes` bytes of records each."""
    buffer, remaining_bytes = [], chunk_bytes
    for sub_batch in (
        sub_batch
        for run in bucket
        for sub_batch in slice_batch(run, "records", chunk_bytes)
    ):
        buffer.append(sub_batch)
        remaining_bytes -= sub_batch["records"].total_values_length
        if remaining_bytes <= 0:
            yield pa.Table.from_batches(buffer)
            buffer, remaining_bytes = [], chunk_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


class RecordMatcher(NamedTuple):
    """Matches records of dtype `kind` by `key` within each bucket.

    `reply` builds packets from senders, records and the index of each record's first occurrence.
    If a shuffled record encodes several records, `unpack` first expands the senders and records.

    A frequent key arrives once per block, so a bucket can grow with the corpus. Buckets are read
    in chunks, in sender order, and only the first record per key is retained between chunks. That
    record may therefore receive the same reply more than once.
    """

    kind: np.dtype
    key: Callable[[np.ndarray], tuple[np.ndarray, ...]]
    reply: Callable[[np.ndarray, np.ndarray, np.ndarray], pa.RecordBatch]
    unpack: Callable[..., tuple[np.ndarray, np.ndarray]] = lambda *arrays: arrays

    def replies(self, packets: DataFrame, bucket_records: int) -> DataFrame:
        """Return the replies for all buckets. A bucket of about `bucket_records` is one chunk."""
        sorted_packets = packets.repartition("destination").sortWithinPartitions(
            "destination", "sender"
        )
        return map_batches(
            sorted_packets,
            lambda batches: self.serve(batches, 2 * bucket_records),
            PACKET_SCHEMA,
        )

    def serve(self, batches: Batches, chunk_records: int) -> Batches:
        """Yield the replies to one partition's packets."""
        for bucket in _iter_buckets(batches):
            previous = first_indices = None
            for chunk in _iter_bucket_chunks(
                bucket, chunk_records * self.kind.itemsize
            ):
                current = self.unpack(*unpack_packets(chunk, self.kind))
                if previous is not None:
                    distinct_indices = np.flatnonzero(
                        first_indices == np.arange(len(first_indices))
                    )
                    current = [
                        np.concatenate([old[distinct_indices], new])
                        for old, new in zip(previous, current)
                    ]
                senders, records = previous = current
                first_indices = find_first_occurrences(*self.key(records))
                yield self.reply(senders, records, first_indices)
