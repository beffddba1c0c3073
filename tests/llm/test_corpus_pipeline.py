"""Test the corpus pipeline end to end on injected and empty input, and each stage on edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from screentide.llm.queries import read_corpus_table
from screentide.workspace import materialize
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    read_table_rows,
)

STAGES = dict(corpus_pipeline.STAGES)
OTHER_COLUMNS = ", lang string, source string, n_chars long"

ALL_IDS = [doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS]
# Without labels every document scores 0.5, and a single source is sampled exactly once.
EXPECTED_IDS = {
    "quality_classifier": ALL_IDS,
    "simhash_near_dedup": [1, 4, 5, 6, 7, 7, None, -(2**63), 8, 9],
    "suffix_array_dedup": ALL_IDS,
    "source_mixing": ALL_IDS[3:],
    "byte_level_bpe": ALL_IDS,
}


@pytest.fixture(scope="module")
def unlabelled_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("unlabelled")
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.mark.parametrize("name", STAGES)
def test_stage_retains_expected_edge_case_rows(spark, unlabelled_dir, name):
    docs = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_DOCUMENTS], OTHER_COLUMNS
    )
    result = materialize(STAGES[name](spark, docs, unlabelled_dir))
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        EXPECTED_IDS[name]
    )
    if name == "byte_level_bpe":
        assert result.where("NOT round_trips").isEmpty()
    else:
        assert result.dtypes == docs.dtypes


def test_pipeline_handles_empty_corpus(spark, unlabelled_dir):
    documents(spark, [], OTHER_COLUMNS).write.parquet(
        f"{unlabelled_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, unlabelled_dir).isEmpty()


def test_each_stage_processes_previous_stage_output(
    spark, small_dir, tmp_path, monkeypatch
):
    texts = dict(read_table_rows(small_dir, "documents", "doc_id", "text"))
    labels = dict(read_table_rows(small_dir, "labels", "doc_id", "quality"))
    text_a, text_b = [
        texts[i] for i in sorted(labels) if labels[i] and len(texts[i]) > 2000
    ][:2]
    unique_text = " ".join(reversed(text_b.split(" ")))
    # Synthetic cases: an exact duplicate, a duplicated passage and deliberately corrupted text.
    injected = [
        (1000, text_a),
        (1001, unique_text + text_a[500:1000]),
        (1002, text_a.replace(" ", "### ")),
    ]
    sample = read_corpus_table(spark, small_dir)
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in injected + EDGE_CASE_DOCUMENTS[:-1]
    ]
    corpus = sample.union(make_df(spark, rows, sample.schema))
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{small_dir}/labels.parquet")

    inputs = []

    def capture_input(stage):
        def run_stage(session, docs, data_dir):
            assert docs.dtypes == sample.dtypes
            inputs.append(materialize(docs))
            return stage(session, docs, data_dir)

        return run_stage

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens = corpus_pipeline.run(spark, str(tmp_path))

    filtered, near_deduped, substring_deduped = (
        dict(docs["doc_id", "text"].collect()) for docs in inputs[1:4]
    )
    assert {1000, 1001, *(i for i in labels if labels[i])} <= filtered.keys()
    assert 1002 not in filtered
    assert 1000 not in near_deduped
    assert substring_deduped.keys() == near_deduped.keys()
    assert text_a[700:760] not in substring_deduped[1001]
    assert unique_text[200:400] in substring_deduped[1001]
    assert inputs[3].where("n_chars != length(text)").isEmpty()
    doc_id_counts = to_multiset(inputs[4].select("doc_id"))
    assert max(doc_id_counts.values()) > 1
    assert len(doc_id_counts) < len(substring_deduped)
    assert (
        to_multiset(tokens.where("round_trips AND n_tokens > 0").select("doc_id"))
        == doc_id_counts
    )
