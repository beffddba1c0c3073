"""Store token ids in seekable zstandard files with random access to individual documents.

Files follow the zstandard seekable format, so `zstd -d` outputs their concatenated token ids:

    a frame per document   token ids as 2- or 4-byte little-endian integers, including the end id
    a skippable frame      the token width (1 byte), then the document ids (8 bytes each)
    the seek table         per frame: compressed size, uncompressed size, low 32 bits of its XXH64

Documents with a null id come last and are omitted from the id list. The manifest records each
file's global token offset.
"""

import json
import os
import struct
from array import array
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, xxhash64
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from screentide.functions.expressions import quoted
from screentide.llm import task_files
from screentide.llm.arrays import lengths_to_offsets, split_bytes, slice_batch
from screentide.llm.tasks import SLICE_BYTES, Batches, map_batches
from screentide.llm.word_cache import WordCache, is_never_split, read_vocabulary
from screentide.operators.ordering import with_running_total
from screentide.workspace import materialize

DOCUMENTS_PER_FILE = 250_000

# Magic numbers and checksum flag of the seekable format, plus the document id frame's magic number.
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_IDS_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = struct.Struct("<II")
_SEEK_TABLE_ENTRY = struct.Struct("<III")
_SEEK_TABLE_FOOTER = struct.Struct("<IBI")

_WRITTEN_FILE_SCHEMA = "file string, task long, place long, documents long, tokens long"
_DOCUMENT_POSITION_SCHEMA = "doc_id long, start long, n_tokens long"
_FRAME_SCHEMA = "path string, offset long, length long, checksum long, width long"

EncodedDocument = tuple[int | None, bytes]


def _supports_word_splitting(config: dict) -> bool:
    """Check that a tokenizer uses the standard byte-level split and encodes words independently."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and all(
            is_never_split(token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config.get("added_tokens", ())
        )
    )


class _Encoder:
    """Wrapper around a serialized tokenizer that is parsed lazily on first use."""

    def __init__(self, definition: bytes, parse_special_tokens: bool):
        self._definition = definition
        self._parse_special_tokens = parse_special_tokens

    def load(self) -> Tokenizer:
        """Load the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self._parse_special_tokens
        return tokenizer

    @cached_property
    def words(self) -> WordCache:
        """The tokenizer, with per-word caching if words can be encoded independently."""
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode = partial(self.load().encode_batch_fast, add_special_tokens=False)

        def encode_packed(texts: list[bytes]) -> Iterator[bytes]:
            for batch in batched(texts, 1024):
                for encoding in encode(
                    [text.decode(errors="replace") for text in batch]
                ):
                    yield array("i", encoding.ids).tobytes()

        return WordCache(
            encode_packed,
            by_word=_supports_word_splitting(json.loads(self._definition)),
        )


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _write_file(
    path: str, documents: Iterator[EncodedDocument], width: int, most: int
) -> tuple[int, int]:
    """Write up to `most` documents and return the document and token counts."""
    compress = zstandard.ZstdCompressor(level=1).compress
    entries, doc_ids, uncompressed_size = [], [], 0
    with task_files.open_for_writing(path) as file:
        for _, (doc_id, content) in zip(range(most), documents):
            frame = compress(content)
            file.write(frame)
            entries.append(
                _SEEK_TABLE_ENTRY.pack(len(frame), len(content), _checksum(content))
            )
            uncompressed_size += len(content)
            if doc_id is not None:
                doc_ids.append(doc_id)
        ids_frame = _build_skippable_frame(
            _IDS_MAGIC, bytes([width]) + np.array(doc_ids, "<i8").tobytes()
        )
        footer = _SEEK_TABLE_FOOTER.pack(
            len(entries) + 1, _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        seek_table = b"".join(
            [
                *entries,
                _SEEK_TABLE_ENTRY.pack(len(ids_frame), 0, _checksum(b"")),
                footer,
            ]
        )
        file.write(ids_frame + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table))
    return len(entries), uncompressed_size // width


def _encode_documents(
    batches: Batches, encoder: _Encoder, end_id: int, width: int
) -> Iterator[EncodedDocument]:
    for chunk in (
        chunk for batch in batches for chunk in slice_batch(batch, "text", SLICE_BYTES)
    ):
        token_lists = encoder.words.encode(chunk["text"])
        offsets = token_lists.offsets.to_numpy()
        token_ids = np.insert(
            token_lists.values.to_numpy().astype(f"<u{width}"), offsets[1:], end_id
        )
        contents = split_bytes(token_ids, (offsets + np.arange(len(offsets))) * width)
        yield from zip(chunk["doc_id"].to_pylist(), contents.to_pylist())


def _write_files(
    batches: Batches,
    encoder: Broadcast[_Encoder],
    folder: str,
    end_id: int,
    width: int,
    most: int,
) -> Batches:
    documents = _encode_documents(batches, encoder.value, end_id, width)
    for file_index, first_document in enumerate(documents):
        file_name = task_files.new_file_name(".tokens.zst")
        num_documents, num_tokens = _write_file(
            f"{folder}/{file_name}", chain([first_document], documents), width, most
        )
        row = {
            "file": file_name,
            "task": TaskContext.get().partitionId(),
            "place": file_index,
        }
        yield pa.RecordBatch.from_pylist(
            [{**row, "documents": num_documents, "tokens": num_tokens}]
        )


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    parse_special_tokens: bool = True,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Tokenize full documents with a `tokenizers` file and write them in ascending id order.

    The only special token added is `end_id`, after each document; null or empty text encodes to
    `end_id` alone. Null ids sort last. Rows that share an id are all written, ordered by a hash of
    their text. Fails if `folder` already contains token files.

    By default, as in `tokenizers`, a literal special token in the text is encoded as that token's
    id. Disable `parse_special_tokens` for web text to prevent end-of-document token injection.
    """
    spark = documents.sparkSession
    encoder = _Encoder(read_vocabulary(tokenizer_file), parse_special_tokens)
    max_token_id = max(end_id, *encoder.load().get_vocab().values())
    write_partition = partial(
        _write_files,
        encoder=spark.sparkContext.broadcast(encoder),
        folder=task_files.create_files_folder(spark, folder),
        end_id=end_id,
        width=2 if max_token_id < 1 << 16 else 4,
        most=documents_per_file,
    )
    texts = documents.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id", f"{quoted(text_column)} AS text"
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = materialize(
        map_batches(sorted_texts, write_partition, _WRITTEN_FILE_SCHEMA)
    )
    files_with_totals = with_running_total(
        files, "tokens", "up_to", order=["task", "place"], block="task DIV 1024"
    )
    task_files.write_manifest(
        files_with_totals.selectExpr(
            "file", "documents", "tokens", "up_to - tokens AS start"
        ),
        folder,
    )


def _read_seek_table(path: str, start: int) -> pa.RecordBatch:
    with task_files.open_for_reading(path) as file:
        footer_offset = file.size() - _SEEK_TABLE_FOOTER.size
        num_frames, flags, magic = _SEEK_TABLE_FOOTER.unpack(
            file.read_at(_SEEK_TABLE_FOOTER.size, footer_offset)
        )
        if (flags, magic) != (_CHECKSUM_FLAG, _FOOTER_MAGIC):
            raise ValueError(f"{path} does not end in a seek table.")
        seek_table = file.read_at(
            num_frames * _SEEK_TABLE_ENTRY.size,
            footer_offset - num_frames * _SEEK_TABLE_ENTRY.size,
        )
        frame_lengths, uncompressed_sizes, checksums = (
            np.frombuffer(seek_table, "<u4").astype(np.int64).reshape(-1, 3).T
        )
        offsets = lengths_to_offsets(frame_lengths[:-1])
        ids_payload = file.read_at(frame_lengths[-1], offsets[-1])[
            _SKIPPABLE_HEADER.size :
        ]
    num_documents = num_frames - 1
    width = ids_payload[0]
    doc_ids = np.frombuffer(ids_payload[1:], "<i8").tolist()
    token_counts = uncompressed_sizes[:-1] // width
    return pa.record_batch(
        {
            "doc_id": pa.array(
                doc_ids + [None] * (num_documents - len(doc_ids)), pa.int64()
            ),
            "start": start + lengths_to_offsets(token_counts)[:-1],
            "n_tokens": token_counts,
            "path": pa.repeat(path, num_documents),
            "offset": offsets[:-1],
            "length": frame_lengths[:-1],
            "checksum": checksums[:-1],
            "width": pa.repeat(width, num_documents),
        }
    )


def _read_seek_tables(batches: Batches) -> Batches:
    return (
        _read_seek_table(**entry) for batch in batches for entry in batch.to_pylist()
    )


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build a document index from the seek tables without reading token data.

    Each row has a document's `doc_id`, `start`, `n_tokens` and frame metadata. `start` is the total
    number of tokens in all preceding documents.
    """
    files = task_files.read_manifest(spark, folder).select("path", "start")
    return map_batches(
        task_files.repartition_by_file(files),
        _read_seek_tables,
        f"{_DOCUMENT_POSITION_SCHEMA}, {_FRAME_SCHEMA}",
    )


def _decode_frame(
    entry: dict, frame: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    error_message = (
        f"The frame at byte {entry['offset']} of {entry['path']} is damaged."
    )
    try:
        content = decompressor.decompress(frame)
    except zstandard.ZstdError as exc:
        raise ValueError(error_message) from exc
    if _checksum(content) != entry["checksum"]:
        raise ValueError(error_message)
    return np.frombuffer(content, f"<u{entry['width']}")


def _read_frames(batches: Batches, packed: bool) -> Batches:
    decompressor = zstandard.ZstdDecompressor()
    for frames in chain.from_iterable(map(task_files.fetch, batches)):
        documents = [
            _decode_frame(entry, frame, decompressor) for entry, frame in frames
        ]
        offsets = lengths_to_offsets([len(token_ids) for token_ids in documents])
        token_ids = np.concatenate(documents).astype("<i4")
        token_lists = (
            split_bytes(token_ids, 4 * offsets)
            if packed
            else pa.ListArray.from_arrays(offsets, token_ids)
        )
        position_columns = {
            name: pa.array([entry[name] for entry, _ in frames], pa.int64())
            for name in ("doc_id", "start")
        }
        yield pa.record_batch(
            {**position_columns, "n_tokens": np.diff(offsets), "token_ids": token_lists}
        )


def read_token_ids(index: DataFrame, packed: bool = False) -> DataFrame:
    """Return `doc_id`, `start`, `n_tokens` and `token_ids` for the given index rows.

    Only the referenced frames are read, and each is verified against its checksum. With `packed`,
    `token_ids` is a binary column of little-endian 32-bit integers instead of an array.
    """
    schema = (
        f"{_DOCUMENT_POSITION_SCHEMA}, token_ids {'binary' if packed else 'array<int>'}"
    )
    frames = index.select(
        "doc_id", "start", "path", "offset", "length", "checksum", "width"
    )
    return map_batches(frames, partial(_read_frames, packed=packed), schema)
