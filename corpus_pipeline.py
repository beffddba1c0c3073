"""Five-stage pipeline that turns raw documents into a tokenized, source-weighted corpus.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last return the `documents` columns and pass through any extra columns, regardless of name. Every
stage processes texts without truncation and returns no rows for empty input. This module is part
of `screentide.llm`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from screentide.llm import queries
from screentide.llm.bpe import encode_texts
from screentide.llm.mixing import mix_documents
from screentide.llm.quality_classifier import keep_good_documents
from screentide.llm.simhash import drop_near_duplicates
from screentide.llm.suffix_dedup.removal import remove_repeats
from screentide.workspace import materialize, scratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    Scores depend only on the text (null is treated as empty), so duplicate rows are all kept or
    all dropped.
    """
    labels = queries.read_training_labels(spark, sf_dir)
    return keep_good_documents(docs, labels, queries.MIN_QUALITY_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster.

    Null ids sort last. Duplicate rows collapse to one row, as do all texts that contain no words.
    """
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document and recompute `n_chars`.

    All rows are kept, even if their text becomes empty. Null text stays null, with a null count.
    Rows that share an id are not deduplicated against each other, and rows with a null id are
    excluded from matching.
    """
    deduplicated = remove_repeats(docs, queries.MIN_REPEAT_BYTES)
    return deduplicated.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of words.

    Null is treated as its own source. Texts with no words are dropped, and duplicate rows are
    counted separately.
    """
    return mix_documents(docs, queries.SOURCE_WEIGHTS, most_copies=queries.MAX_COPIES)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to the original.

    All rows are kept, including duplicates, with their id, language and source. Null text produces
    no tokens.
    """
    texts = docs.select("doc_id", "lang", "source", "text")
    return encode_texts(texts, queries.RANK_FILE, decode_again=True).selectExpr(
        *("doc_id", "lang", "source", "token_ids"),
        "bigint(size(token_ids)) AS n_tokens",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    docs = queries.read_corpus_table(spark, sf_dir)
    with scratch(spark) as store:
        for stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
