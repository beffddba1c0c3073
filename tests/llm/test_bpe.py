"""Test the BPE transducer against tiktoken, and decoding against Python's built-in UTF-8 codec."""

import base64
from array import array
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from screentide.llm.bpe import BpeCodec, decode_tokens, encode_texts
from screentide.llm.queries import RANK_FILE, bpe_round_trip
from screentide.llm.transducer import MergeTransducer
from screentide.llm.utf8 import IncrementalUtf8Decoder
from screentide.llm.word_cache import SPLIT_PATTERN, read_vocabulary
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_table_rows,
)

TRICKY_TEXT = (
    st.text(" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u205f\u3000'sltaéà1.!漢🙂") | st.text()
)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, read_vocabulary(RANK_FILE).splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec(read_vocabulary(RANK_FILE))


@given(st.lists(TRICKY_TEXT, min_size=1))
@settings(database=None, deadline=None, max_examples=300)
def test_codec_matches_tiktoken_and_round_trips(library, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=60),
)
@settings(database=None, deadline=None, max_examples=300)
def test_transducer_matches_tiktoken_with_arbitrary_ranks_and_small_cache(
    merged_tokens, text
):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "own", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    packed_ids = MergeTransducer(ranks, capacity=7).encode(text.encode())
    assert array("i", packed_ids).tolist() == reference.encode_ordinary(text)


@given(
    st.lists(
        st.binary(max_size=4)
        | st.sampled_from([b"\xf0\x9f", b"\x99", b"\xed", b"\xe0"])
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_incremental_decoding_matches_one_shot_decoding(chunks):
    decoder = IncrementalUtf8Decoder()
    decoded = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_stream_emits_multibyte_character_on_its_last_token(library, codec):
    ids = [library.encode_single_token(bytes([byte])) for byte in "a🙂".encode()]
    assert list(codec.stream(np.array(ids), tokens_per_step=1)) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
    ]


def test_query_digests_match_tiktoken(spark, small_dir, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return len(ids), *(
            sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), text)
        )

    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert to_multiset(bpe_round_trip(spark, small_dir)) == to_multiset(
        (i, *compute_digests(text)) for i, text in texts
    )


def test_edge_case_documents_round_trip(spark, library):
    df = documents(spark, EDGE_CASE_DOCUMENTS)
    conflicting_df = df.selectExpr("*", "1 AS Token_Ids", "2 AS decoded")
    result = decode_tokens(encode_texts(conflicting_df, RANK_FILE), RANK_FILE)
    assert result.columns == [*df.columns, "token_ids", "decoded"]
    rows = result.collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(
        EDGE_CASE_DOCUMENTS
    )
    assert all(row.token_ids == library.encode_ordinary(row.text or "") for row in rows)
    assert all(row.decoded == (row.text or "") for row in rows)


def test_invalid_tokens_decode_to_replacement_character(spark, library):
    letter_id, lead_byte_id = map(library.encode_single_token, (b"a", b"\xc3"))
    rows = [(None,), ([],), ([letter_id, None, -1, 10**9, lead_byte_id],)]
    decoded = decode_tokens(make_df(spark, rows, "token_ids array<int>"), RANK_FILE)
    assert to_multiset(decoded.select("decoded")) == to_multiset(
        [("",), ("",), ("a" + 4 * "\ufffd",)]
    )


def test_empty_input_returns_no_rows(spark):
    assert encode_texts(documents(spark, []), RANK_FILE).isEmpty()
