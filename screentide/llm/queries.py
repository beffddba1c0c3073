"""Queries that run each operator with production parameters on a full table in a data directory.

Texts, token ids and files produced by the operators are summarised as counts and digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2

from screentide.llm.bpe import encode_texts
from screentide.llm.chat import format_chats
from screentide.llm.embedding_dedup import group_similar_embeddings
from screentide.llm.mixing import plan_mix
from screentide.llm.quality_classifier import (
    attach_labels,
    fit_discriminant,
    extract_text_features,
)
from screentide.llm.quality_rules import apply_quality_rules
from screentide.llm.simhash import group_near_duplicates
from screentide.llm.suffix_dedup.removal import remove_span_bytes, find_repeats
from screentide.llm.token_files import (
    read_token_ids,
    read_token_index,
    write_token_files,
)
from screentide.llm.warc import normalise_archives, read_records, write_archives
from screentide.sources.tables import table_path
from screentide.workspace import new_scratch_path, materialize, scratch_folder

MIN_COSINE = 0.93
MIN_QUALITY_SCORE = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
MIN_REPEAT_BYTES = 50
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
MIN_REVISIT_BYTES = 100
END_OF_DOCUMENT = 2

# Files in the directory set by the TOKENIZER_DIR environment variable.
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

# Hold out 20% of the documents from classifier training.
HOLDOUT_CONDITION = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings`, `pages` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document labels, excluding the holdout set."""
    return read_corpus_table(spark, data_dir, "labels").where(
        f"NOT {HOLDOUT_CONDITION}"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and its keep flag."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the weighted rule vote."""
    return apply_quality_rules(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "quality_probability", "objections"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training labels and predict each document's quality probability."""
    documents = read_corpus_table(spark, data_dir)
    features = materialize(
        documents.select("doc_id", extract_text_features().alias("statistics"))
    )
    model = fit_discriminant(
        attach_labels(features, read_training_labels(spark, data_dir))
    )
    return features.withColumn("score", model.score_statistics()).selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}D) AS predicted",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir)
    return group_near_duplicates(
        documents, SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = plan_mix(
        read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, most_copies=MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"),
        RANK_FILE,
        decode_again=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(binary(to_json(token_ids)), binary('[]')), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write pages to seekable WARC files and read them back. The files remain in `target`."""
    pages = read_corpus_table(spark, data_dir, "pages")
    with scratch_folder(spark) as staging_dir:
        streams = write_archives(pages, staging_dir, MIN_REVISIT_BYTES)
        index = normalise_archives(
            streams, target or new_scratch_path(spark, "archives")
        )
    is_response = "headers['warc-type'] = 'response'"
    declared_size = "bigint(http_headers['content-length'])"
    declared_digest = "substring_index(headers['warc-payload-digest'], ':', -1)"
    return read_records(index).selectExpr(
        "bigint(headers['page-id']) AS page_id",
        f"if({is_response}, length(payload), {declared_size}) AS payload_bytes",
        f"if({is_response}, sha2(payload, 256), {declared_digest}) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['refers-to-page-id']) AS refers_to",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, excluding snapshots of longer conversations."""
    return format_chats(read_corpus_table(spark, data_dir, "conversations"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes each document repeats from earlier documents and hash the remaining text."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    removed_bytes = (
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return find_repeats(documents, MIN_REPEAT_BYTES).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(f"{removed_bytes} AS n_removed"),
        expr("bigint(size(repeated_spans)) AS n_spans"),
        sha2(remove_span_bytes(), 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write documents to token files and read them back. The files remain in `target`."""
    output_dir = target or new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), output_dir, TOKENIZER_FILE, END_OF_DOCUMENT
    )
    return read_token_ids(read_token_index(spark, output_dir), packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(token_ids) AS ids_crc32"
    )
