"""Byte-level BPE encoding and decoding using the merge ranks in a `.tiktoken` file.

No shuffle is required. The ranks are broadcast, and each Python worker caches the transducer states
it has built across tasks, up to a fixed limit.
"""

import base64
import gc
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame

from screentide.llm.arrays import flatten_texts
from screentide.llm.tasks import add_columns
from screentide.llm.transducer import MergeTransducer
from screentide.llm.utf8 import IncrementalUtf8Decoder
from screentide.llm.word_cache import SPLIT_PATTERN, WordCache, read_vocabulary

TOKENS_PER_STEP = 4096


class BpeCodec:
    """BPE encoder and decoder. Lookup tables are built lazily in the process that uses them."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self._rank_file = rank_file
        self._pattern = pattern

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        entries = (line.split() for line in self._rank_file.splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in entries}

    @cached_property
    def _words(self) -> WordCache:
        pretokenize = regex.compile(self._pattern).findall
        encode_piece = MergeTransducer(self._ranks).encode

        def encode_words(words: list[bytes]) -> list[bytes]:
            # Avoid GC overhead: transducer states are numerous but have no reference cycles.
            gc.disable()
            try:
                pieces_per_word = (
                    map(str.encode, pretokenize(word.decode(errors="replace")))
                    for word in words
                )
                return [
                    b"".join(map(encode_piece, pieces)) for pieces in pieces_per_word
                ]
            finally:
                gc.enable()

        return WordCache(encode_words, by_word=self._pattern == SPLIT_PATTERN)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a final U+FFFD entry for unknown ids."""
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
            max(self._ranks.values()) + 2
        )
        for token, rank in self._ranks.items():
            token_bytes[rank] = token
        return pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._words.encode(texts)

    def stream(
        self, ids: np.ndarray, tokens_per_step: int = TOKENS_PER_STEP
    ) -> Iterator[str]:
        """Decode incrementally. A character that spans tokens is emitted with its last token."""
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        decoder = IncrementalUtf8Decoder()
        for start in range(0, len(ids), tokens_per_step):
            data, _ = flatten_texts(
                self._spellings.take(ids[start : start + tokens_per_step])
            )
            yield decoder.feed(data.tobytes())
        yield decoder.close()

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        sequences = np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets)[
            :-1
        ]
        return pa.array(["".join(self.stream(ids)) for ids in sequences], pa.string())


def _broadcast_codec(
    df: DataFrame, rank_file: str, pattern: str
) -> Broadcast[BpeCodec]:
    return df.sparkSession.sparkContext.broadcast(
        BpeCodec(read_vocabulary(rank_file), pattern)
    )


def encode_texts(
    documents: DataFrame,
    rank_file: str,
    pattern: str = SPLIT_PATTERN,
    *,
    text_column: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add a `token_ids` column, encoding each `pattern` match separately without special tokens.

    If `decode_again` is set, also add the `decoded` column of `decode_tokens` in the same pass.
    Null or empty text produces no tokens. Rows are encoded independently, so document ids and
    duplicates do not affect the result.
    """
    codec = _broadcast_codec(documents, rank_file, pattern)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.value.encode(texts)
        return [ids, codec.value.decode(ids)] if decode_again else [ids]

    added_schema = "token_ids array<int>" + (", decoded string" if decode_again else "")
    return add_columns(documents, text_column, encode_batch, added_schema)


def decode_tokens(
    df: DataFrame, rank_file: str, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column with the text decoded from the token ids.

    A null list decodes to an empty string. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    codec = _broadcast_codec(df, rank_file, SPLIT_PATTERN)
    return add_columns(
        df, ids_column, lambda ids: [codec.value.decode(ids)], "decoded string"
    )
