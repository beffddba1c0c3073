"""Tests for token files against the tokenizers library and a standard Zstandard reader."""

import io
import json
import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from screentide.llm.queries import TOKENIZER_FILE, stored_tokens
from screentide.llm.token_files import (
    read_token_ids,
    read_token_index,
    write_token_files,
)
from screentide.llm.word_cache import read_vocabulary
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_table_rows,
)


def _encode(
    tokenizer_file: str, texts: list[str | None], end_id: int
) -> list[list[int]]:
    tokenizer = Tokenizer.from_buffer(read_vocabulary(tokenizer_file))
    return [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id]
        for t in texts
    ]


def test_stored_tokens_offsets_and_checksums_match_reference_tokenizer(
    spark, small_dir
):
    doc_ids, texts = zip(
        *sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    )
    offset, expected = 0, []
    for doc_id, token_ids in zip(doc_ids, _encode(TOKENIZER_FILE, texts, 2)):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert to_multiset(stored_tokens(spark, small_dir)) == to_multiset(expected)


@pytest.mark.parametrize(("prefix_space", "end_id"), [(False, 2), (True, 70_000)])
def test_edge_case_documents_round_trip_in_order_as_standard_zstd_files(
    spark, tmp_path, prefix_space, end_id
):
    config = json.loads(read_vocabulary(TOKENIZER_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = prefix_space
    tokenizer_file = tmp_path / "tokenizer.json"
    output_dir = f"{tmp_path}/tokens"
    tokenizer_file.write_text(json.dumps(config))
    docs_df = documents(spark, EDGE_CASE_DOCUMENTS)
    write_token_files(
        docs_df, output_dir, str(tokenizer_file), end_id, documents_per_file=2
    )

    index_df = read_token_index(spark, output_dir)
    rows = sorted(read_token_ids(index_df).collect(), key=lambda row: row.start)
    doc_ids, texts = zip(*EDGE_CASE_DOCUMENTS)
    expected = zip(doc_ids, map(tuple, _encode(str(tokenizer_file), texts, end_id)))
    assert to_multiset(
        (row.doc_id, tuple(row.token_ids)) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [*sorted(filter(None, doc_ids)), None, None]

    paths = dict.fromkeys(
        path for _, path in sorted(index_df.select("start", "path").collect())
    )
    compressed = io.BytesIO(
        b"".join(Path(path.removeprefix("file:")).read_bytes() for path in paths)
    )
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    token_stream = np.frombuffer(content, "<u2" if end_id < 65_536 else "<u4").tolist()
    assert len(token_stream) == sum(row.n_tokens for row in rows)
    assert all(
        token_stream[row.start : row.start + row.n_tokens] == row.token_ids
        for row in rows
    )


def test_text_cannot_inject_end_of_document_token(spark, tmp_path):
    # Synthetic test data: a special-token injection attempt.
    text = "one<|endoftext|>two <|endoftext|>"
    end_id = 50256
    docs_df = documents(spark, [(1, text)])
    write_token_files(
        docs_df, str(tmp_path), TOKENIZER_FILE, end_id, parse_special_tokens=False
    )
    *token_ids, last_id = (
        read_token_ids(read_token_index(spark, str(tmp_path))).first().token_ids
    )
    assert last_id == end_id
    assert end_id not in token_ids
    assert (
        Tokenizer.from_buffer(read_vocabulary(TOKENIZER_FILE)).decode(token_ids) == text
    )


def test_corrupt_frame_raises_only_when_read(spark, tmp_path):
    rows = [(1, "first"), (2, "second"), (3, "third")]
    write_token_files(documents(spark, rows), str(tmp_path), TOKENIZER_FILE, 2)
    index_df = read_token_index(spark, str(tmp_path))
    entry = index_df.where("doc_id = 2").first()
    token_file = Path(entry.path.removeprefix("file:"))
    # Deliberately corrupt the last byte of one frame.
    content = bytearray(token_file.read_bytes())
    content[entry.offset + entry.length - 1] ^= 1
    token_file.write_bytes(content)
    assert read_token_ids(index_df.where("doc_id != 2")).count() == 2
    with pytest.raises(PythonException, match="is damaged"):
        read_token_ids(index_df).collect()


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), TOKENIZER_FILE, 2)
    assert read_token_ids(read_token_index(spark, str(tmp_path))).isEmpty()
