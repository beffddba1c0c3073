"""Find and remove text spans that duplicate content from an earlier document."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from screentide.functions.expressions import named, quoted
from screentide.llm.arrays import iter_text_bytes, find_run_starts
from screentide.llm.suffix_dedup.blocks import MAX_BLOCK_BYTES, iter_blocks, pack_blocks
from screentide.llm.suffix_dedup.doubling import INITIAL_PREFIX_LENGTH, repeated_strings
from screentide.llm.suffix_dedup.screening import suspect_passages
from screentide.llm.tasks import Batches, arrow_column, map_batches, unwrap_row_struct
from screentide.operators.combining import join_lookup
from screentide.workspace import materialize, scratch, shuffles_released

# Bytes per block and records per bucket. A task needs about 100 bytes of memory per byte or record.
BLOCK_BYTES = 1 << 19

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def _text_key_sql(content_sql: str) -> str:
    return f"unhex(sha2({content_sql}, 256))"


def _emit_owner_positions(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        owners = block.passages.field("owner").to_numpy()
        run_starts = find_run_starts(owners)
        positions = block.first_position + block.bounds[run_starts]
        yield pa.record_batch({"owner": owners[run_starts], "position": positions})


def _merge_repeated_spans(
    repeats: DataFrame, blocks: DataFrame, length: int
) -> DataFrame:
    """Merge substrings first seen under a smaller owner id into maximal `spans` per `text_key`."""
    owner_starts = (
        map_batches(
            blocks.drop("data"), _emit_owner_positions, "owner long, position long"
        )
        .groupBy("owner")
        .agg(*named(beginning="min(position)"))
    )
    window_sql = "OVER (PARTITION BY text_key ORDER BY start)"
    return (
        repeats.join(owner_starts, "owner")
        .where("first_seen < beginning")
        .selectExpr(
            "text_key", "offset AS start", f"offset + strings + {length - 1} AS end"
        )
        .selectExpr(
            "text_key",
            f"if(start <= lag(end) {window_sql}, NULL, start) AS opening",
            f"if(end >= lead(start) {window_sql}, NULL, end) AS closing",
        )
        .groupBy("text_key")
        .agg(*named(openings="collect_list(opening)", closings="collect_list(closing)"))
        .selectExpr(
            "text_key", "sort_array(openings) AS start", "sort_array(closings) AS end"
        )
        .selectExpr("text_key", "arrays_zip(start, end) AS spans")
    )


def _find_spans_per_text(
    documents: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Return each distinct text's `text_key`, `owner` (min id) and the owner's repeated `spans`."""
    spark = documents.sparkSession
    texts = (
        documents.where(f"id IS NOT NULL AND length(content) >= {length}")
        .groupBy("content")
        .agg(*named(owner="min(id)"))
        .selectExpr(
            f"{_text_key_sql('content')} AS text_key",
            "owner",
            "0L AS offset",
            "content",
        )
    )
    with shuffles_released(spark), scratch(spark) as store:
        with scratch(spark) as temp_store:
            corpus = temp_store(pack_blocks(texts, length, block_bytes))
            first_passages = corpus.selectExpr("inline(passages)").where("offset = 0")
            owners = store(first_passages.select("text_key", "owner"))
            candidates = temp_store(
                suspect_passages(corpus, length, block_bytes, temp_store)
            )
            # Sort by owner so that the lowest position belongs to the earliest document.
            sort_keys = "owner", "text_key", "offset"
            sorted_candidates = candidates.repartitionByRange(
                *sort_keys
            ).sortWithinPartitions(*sort_keys)
            blocks = store(pack_blocks(sorted_candidates, length, block_bytes))
        spans = _merge_repeated_spans(
            repeated_strings(blocks, length, block_bytes, store), blocks, length
        )
        return materialize(owners.join(spans, "text_key", "left"))


def _with_spans(
    documents: DataFrame,
    length: int,
    id_column: str,
    text_column: str,
    block_bytes: int,
):
    """Return each document as a `row` struct alongside its repeated `spans`."""
    if not INITIAL_PREFIX_LENGTH <= length <= block_bytes <= MAX_BLOCK_BYTES:
        raise ValueError(
            f"Keep {INITIAL_PREFIX_LENGTH} <= min_bytes <= block_bytes <= {MAX_BLOCK_BYTES}."
        )
    id_column = f"bigint(row.{quoted(id_column)})"
    content_sql = f"binary(row.{quoted(text_column)})"
    wrapped_df = documents.selectExpr("struct(*) AS row")
    spans_per_text = _find_spans_per_text(
        wrapped_df.select(named(id=id_column, content=content_sql)), length, block_bytes
    )
    spans_sql = f"""CASE
        WHEN {id_column} > owner THEN array(named_struct('start', 0L, 'end', length({content_sql})))
        WHEN {id_column} = owner THEN spans END"""
    keyed_df = wrapped_df.selectExpr("row", f"{_text_key_sql(content_sql)} AS text_key")
    return join_lookup(keyed_df, spans_per_text, ["text_key"]).selectExpr(
        "row", f"coalesce({spans_sql}, cast(array() AS {_SPANS_TYPE})) AS spans"
    )


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `repeated_spans`: the maximal UTF-8 byte ranges duplicated from an earlier document.

    A byte is a duplicate if it lies in a substring of `min_bytes` bytes that also occurs in a
    document with a smaller id. Spans are zero-based and end-exclusive. Substrings never cross
    document boundaries and are matched against the original input, so the result is independent
    of removal order.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other.
    Rows with a null id are excluded from matching: they keep their text and cause no removals in
    other rows.
    """
    spans_df = _with_spans(documents, min_bytes, id_column, text_column, block_bytes)
    return unwrap_row_struct(spans_df, repeated_spans="spans")


def _iter_remaining_segments(
    texts: pa.Array, span_lists: pa.Array
) -> Iterator[list[bytes]]:
    for text, spans in zip(iter_text_bytes(texts), span_lists.to_pylist()):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(text)]
        yield [text[start:end] for start, end in zip(starts, ends)]


def _remaining_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, _iter_remaining_segments(texts, spans)),
        pa.binary(),
        size=len(texts),
    )


def _remaining_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    valid_utf8_texts = (
        b"".join(segment.decode(errors="ignore").encode() for segment in segments)
        for segments in _iter_remaining_segments(texts, spans)
    )
    return pa.array(valid_utf8_texts, pa.string(), size=len(texts))


def remove_span_bytes(
    text_column: str = "text", spans: str = "repeated_spans"
) -> Column:
    """Return the text's bytes with all spans removed. A span may split a multi-byte character."""
    return arrow_column(_remaining_bytes, "binary", text_column, spans)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return all documents with the spans found by `find_repeats` removed from their text.

    A character partially covered by a span is removed entirely. Null text stays null.
    """
    spans_df = _with_spans(documents, min_bytes, id_column, text_column, block_bytes)
    text_field = quoted(text_column)
    # Only the texts that change are sent to Python.
    deduplicated_df = spans_df.selectExpr(
        "*", f"if(size(spans) > 0, row.{text_field}, NULL) AS affected"
    )
    deduplicated_df = deduplicated_df.withColumn(
        "remainder", arrow_column(_remaining_texts, "string", "affected", "spans")
    )
    new_text = named(text=f"if(size(spans) > 0, remainder, row.{text_field})")[0]
    return unwrap_row_struct(
        deduplicated_df.select(
            deduplicated_df["row"].withField(text_field, new_text).alias("row")
        )
    )
