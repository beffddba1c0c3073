"""Word-level token cache for tokenizers that pre-tokenize with `SPLIT_PATTERN`."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa

from screentide.llm.arrays import (
    lengths_to_offsets,
    split_bytes,
    flatten_texts,
    scramble,
    spread,
    sliding_uint64_view,
)

# Standard byte-level BPE pattern: contractions, letters, digits, other characters, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token ids are passed as packed bytes of this dtype until a full slice of texts is assembled.
TOKEN_DTYPE = np.dtype(np.int32)

# The cache uses 48 bytes per slot.
MAX_CACHED_WORDS = 1_500_000
MAX_VOCABULARY_BYTES = 64 << 20

# A cache key is the word's zero-padded bytes, with its length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 0xFF).view("<u8")
_TOKENS_PER_SLOT = 4


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_SPACE = _build_byte_mask(b" \t\n\v\f\r")
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_IS_MULTIBYTE_SPACE_BYTE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")
_IS_LETTER = _build_byte_mask(ascii_letters.encode())
_IS_PUNCTUATION = _build_byte_mask(b"!\"#$%&'()*+,-./")


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file small enough to broadcast. Bare names resolve in `$TOKENIZER_DIR`."""
    file = Path(
        path
        if os.path.dirname(path)
        else os.path.join(os.environ["TOKENIZER_DIR"], path)
    )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary.")
    return file.read_bytes()


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return text boundaries plus split offsets that no pattern match or lookahead crosses.

    It is safe to split before whitespace that is known to follow non-whitespace, and between a
    letter and punctuation.
    """
    candidates = np.flatnonzero(data[2:] < ord("0")) + 2
    current = data[candidates]
    prev = data[candidates - 1]
    prev2 = data[candidates - 2]
    before_space = (
        _IS_SPACE[current] & ~_IS_SPACE[prev] & ~_IS_MULTIBYTE_SPACE_BYTE[prev2]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = before_space | _IS_PUNCTUATION[current] & _IS_LETTER[prev]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def is_never_split(text: str) -> bool:
    """Return whether `text` is guaranteed not to span a word boundary in any context."""
    return not (_IS_SPACE | _IS_PUNCTUATION)[list(text.encode())].any()


def _keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the cache keys as rows of integers, and a mask of the words short enough to cache."""
    data, offsets = flatten_texts(words)
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    padded = sliding_uint64_view(np.pad(data, (0, _KEY_BYTES)))
    keys = (
        padded[offsets[:-1, None] + np.arange(0, _KEY_BYTES, 8)] & _KEY_MASKS[lengths]
    )
    keys.view(np.uint8)[:, -1] = lengths
    return keys, lengths < _KEY_BYTES


class WordCache:
    """Caching wrapper for `encode`, which maps UTF-8 strings to packed `TOKEN_DTYPE` token ids.

    With `by_word`, `encode` receives only uncached words. Otherwise it receives whole texts.
    The cache is direct-mapped: each word hashes to one slot and is evicted on a collision.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[bytes]],
        by_word: bool,
        slots: int = MAX_CACHED_WORDS,
    ):
        self._encode = encode
        self._by_word = by_word
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        # Pool offset and token count for each slot.
        self._entries = np.zeros((slots, 2), np.int32)
        self._pool = np.zeros(slots * _TOKENS_PER_SLOT, TOKEN_DTYPE)
        self._pooled = 0

    def _remember(self, slots: np.ndarray, keys: np.ndarray, encoded: pa.Array) -> None:
        slots, first_indices = np.unique(slots, return_index=True)
        packed, offsets = flatten_texts(encoded.take(first_indices))
        tokens = packed.view(TOKEN_DTYPE)
        offsets = self._pooled + offsets // TOKEN_DTYPE.itemsize
        if offsets[-1] > len(self._pool):
            self._keys[:], self._pooled = 0, 0
            return
        self._keys[slots] = keys[first_indices]
        self._entries[slots] = np.column_stack([offsets[:-1], np.diff(offsets)])
        self._pool[offsets[0] : offsets[-1]], self._pooled = tokens, offsets[-1]

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed tokens for distinct `words`, encoding any cache misses."""
        keys, cacheable = _keys(words)
        slots = (scramble(*keys.T) >> 24) % len(self._keys)
        is_hit = cacheable & (self._keys[slots] == keys).all(axis=1)
        starts, counts = self._entries[slots[is_hit]].T
        cached = split_bytes(
            self._pool[spread(starts, counts)],
            lengths_to_offsets(counts) * TOKEN_DTYPE.itemsize,
        )
        uncached_words = words.filter(~is_hit).to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(list(self._encode(uncached_words)), pa.binary())
        self._remember(
            slots[cacheable & ~is_hit],
            keys[cacheable & ~is_hit],
            encoded.filter(cacheable[~is_hit]),
        )
        indices = (
            np.where(is_hit, is_hit.cumsum(), len(cached) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached, encoded]).take(indices)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Nulls are treated as empty strings."""
        data, text_offsets = flatten_texts(texts)
        offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = split_bytes(data, offsets).dictionary_encode()
        packed, word_ends = flatten_texts(
            self._look_up(words.dictionary).take(words.indices)
        )
        text_ends = (
            word_ends[np.searchsorted(offsets, text_offsets)] // TOKEN_DTYPE.itemsize
        )
        return pa.ListArray.from_arrays(text_ends, packed.view(TOKEN_DTYPE))
