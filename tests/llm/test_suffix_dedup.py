"""Tests for prefix-doubling deduplication against a brute-force substring index of the corpus."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from screentide.llm.queries import repeated_passages
from screentide.llm.suffix_dedup.blocks import (
    PASSAGE_SCHEMA,
    RecordMatcher,
    pack_blocks,
    build_packets,
)
from screentide.llm.suffix_dedup.doubling import repeated_strings
from screentide.llm.suffix_dedup.removal import find_repeats, remove_repeats
from screentide.llm.suffix_dedup.screening import suspect_passages
from screentide.workspace import materialize
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    """Return each row's spans covered by `length`-byte substrings also found under a lower doc_id."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    spans = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                mask[start : start + length] = b"x" * length
        spans.append(tuple(match.span() for match in re.finditer(b"x+", mask)))
    return spans


def _generate_overlapping_texts(count: int) -> list[tuple]:
    """Generate rows with non-unique IDs from overlapping substrings of a few sources, some periodic."""
    rng = random.Random(0)
    sources = [
        generate_text(150, 1),
        "".join(rng.choices("ab", k=700)),
        "a" * 300,
        "abc " * 80,
    ]

    def sample_substring() -> str:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][: rng.randint(1, 130)]

    def build_text() -> str:
        return "".join(sample_substring() for _ in range(rng.randint(1, 12)))

    return [(rng.randrange(10, 2 * count), build_text()) for _ in range(count)]


@pytest.mark.parametrize(
    ("length", "block_bytes"), [(50, 8192), (17, 1 << 20), (70, 2048)]
)
def test_spans_match_brute_force_across_blocks_and_edge_cases(
    spark, length, block_bytes
):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (0, long_text[5000:30_000]),
        *_generate_overlapping_texts(150),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "1 AS repeated_spans")
    result_rows = find_repeats(docs_df, length, block_bytes=block_bytes).collect()
    expected = [
        (*row, spans)
        for row, spans in zip(rows, brute_force_repeated_spans(rows, length))
    ]
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.repeated_spans)))
        for row in result_rows
    ]
    assert to_multiset(actual) == to_multiset(expected)


def test_spans_match_brute_force_when_repeats_exceed_bucket_capacity(spark):
    shared_text = "".join(map(str, range(10, 37)))
    rows = [(i * 7 % 601, f"<{i:05d}>{shared_text}<{i % 9}>") for i in range(600)]
    result_rows = find_repeats(documents(spark, rows), block_bytes=100).collect()
    spans_by_id = {
        row.doc_id: tuple(map(tuple, row.repeated_spans)) for row in result_rows
    }
    assert [spans_by_id[doc_id] for doc_id, _ in rows] == brute_force_repeated_spans(
        rows, 50
    )


def test_bucket_retains_one_record_per_hot_key_between_batches():
    buffer_sizes, first_senders = [], {}

    def capture_reply(senders, records, first_indices):
        buffer_sizes.append(len(records))
        first_senders.update(zip(senders.tolist(), senders[first_indices].tolist()))

    packets = (
        build_packets(sender, np.array([0]), np.uint64([sender % 2]))
        for sender in range(1000)
    )
    list(
        RecordMatcher(np.dtype("<u8"), lambda records: (records,), capture_reply).serve(
            packets, 10
        )
    )
    assert max(buffer_sizes) == 12
    assert first_senders == {sender: sender % 2 for sender in range(1000)}


def _capture_shuffle_packets(
    step, spark, monkeypatch, texts: list[bytes], block_bytes: int
) -> list[pa.Table]:
    """Run `step` and return a table of packet `destination` and `bytes` for each shuffle to buckets."""
    shuffles = []
    original_replies = RecordMatcher.replies

    def spy_replies(matcher, packets, bucket_records):
        shuffles.append(
            packets.selectExpr("destination", "length(records) AS bytes").toArrow()
        )
        return original_replies(matcher, packets, bucket_records)

    monkeypatch.setattr(RecordMatcher, "replies", spy_replies)
    passages_df = make_df(
        spark,
        [(b"", doc_id, 0, text) for doc_id, text in enumerate(texts)],
        PASSAGE_SCHEMA,
    )
    blocks_df = materialize(pack_blocks(passages_df.coalesce(1), 50, block_bytes))
    step(blocks_df, 50, block_bytes, materialize)
    return shuffles


@pytest.mark.parametrize("step", [suspect_passages, repeated_strings])
def test_shuffle_volume_is_bounded_with_many_blocks(spark, monkeypatch, step):
    texts = [random.Random(seed).randbytes(2000) for seed in range(128)]
    packets = pa.concat_tables(
        _capture_shuffle_packets(step, spark, monkeypatch, texts, 2000)
    )
    assert len(packets) < 5 * len(texts)
    assert sum(packets["bytes"].to_pylist()) < 8 * sum(map(len, texts))


def test_common_substring_in_distinct_contexts_does_not_skew_buckets(
    spark, monkeypatch
):
    random_bytes = random.Random(0).randbytes
    texts = [random_bytes(20) + bytes(16) + random_bytes(20) for _ in range(10_000)]
    for packets in _capture_shuffle_packets(
        repeated_strings, spark, monkeypatch, texts, 8192
    ):
        bucket_bytes = np.bincount(packets["destination"], packets["bytes"])
        assert bucket_bytes.max() < 3 * bucket_bytes.mean()


def test_repeated_passages_digests_match_brute_force(spark, small_dir):
    def compute_removal_summary(text: str, spans: tuple) -> tuple:
        data = bytearray(text.encode())
        original_size = len(data)
        for start, end in reversed(spans):
            del data[start:end]
        return (
            original_size,
            original_size - len(data),
            len(spans),
            sha256(data).hexdigest(),
        )

    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    rows_with_spans = zip(rows, brute_force_repeated_spans(rows, 50))
    expected = [
        (doc_id, *compute_removal_summary(text, spans))
        for (doc_id, text), spans in rows_with_spans
    ]
    assert to_multiset(repeated_passages(spark, small_dir)) == to_multiset(expected)


def test_removal_requires_fifty_bytes_and_respects_utf8_boundaries(spark):
    shared_text = "".join(map(str, range(10, 35)))
    unchanged = [
        (1, f"{shared_text}é"),
        (2, f"<{shared_text[1:]}>"),
        (5, None),
        (None, shared_text),
    ]
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    docs_df = documents(spark, [*unchanged, (3, f"<{shared_text}è>"), (4, shared_text)])
    assert to_multiset(remove_repeats(docs_df)) == to_multiset(
        documents(spark, [*unchanged, (3, "<>"), (4, "")])
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
