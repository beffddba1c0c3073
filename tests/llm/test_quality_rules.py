"""Tests for quality signals against pure Python, and the vote model against known accuracies and labels."""

import re
from collections import Counter

import numpy as np
import pytest

from screentide.llm.quality_rules import (
    Rule,
    fit_vote_model,
    apply_quality_rules,
    compute_signals,
)
from screentide.llm.queries import rule_verdicts
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)

BASE_SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def _base_signals(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_edge_case_signals_match_python_reference(spark):
    text_at_threshold = "a b c d e " * 2 + " ".join(map(str, range(40)))
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (10, "x " * 5),
        (11, "x " * 6),
        (12, "a\n \n \na\na\r\n\n#*$%&|<>"),
        (13, text_at_threshold),
        (14, text_at_threshold.removesuffix(" 39")),
    ]
    result_df = apply_quality_rules(documents(spark, rows))
    assert to_multiset(result_df.select("doc_id", *BASE_SIGNAL_COLUMNS)) == to_multiset(
        (i, *_base_signals(text)) for i, text in rows
    )
    assert result_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_rule_verdicts_match_reference_signals_and_unseen_labels(spark, medium_dir):
    result_df = rule_verdicts(spark, medium_dir)
    texts = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert to_multiset(result_df.select("doc_id", *BASE_SIGNAL_COLUMNS)) == to_multiset(
        (i, *_base_signals(t)) for i, t in texts
    )
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    assert np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if is_good]) > 0.97
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, is_good in labels if not is_good])
        < 0.05
    )


def test_vote_model_recovers_rule_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.7, 0.85])
    specificity = np.array([0.8, 0.6, 0.9, 0.75])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((20_000, 4)) < np.where(
        true_labels > 0, sensitivity, specificity
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((20_000, 4)) < 0.8
    )
    signals_df = make_df(spark, votes.tolist(), "a int, b int, c int, d int")
    rules = [Rule(name, name, "> 0", "< 0") for name in signals_df.columns]
    model = fit_vote_model(signals_df, rules, prior_weight=0)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    assert model.right_on_good == pytest.approx(sensitivity, abs=0.03)
    assert model.right_on_bad == pytest.approx(specificity, abs=0.03)


def test_single_weak_negative_vote_does_not_reject_document_in_clean_corpus(spark):
    short_text = "This little notice carries exactly twelve words. Nothing else seems wrong here."
    rows = [
        (0, short_text),
        *((seed, generate_text(30 + seed, seed)) for seed in range(1, 100)),
    ]
    verdicts = apply_quality_rules(documents(spark, rows)).collect()
    assert all(row.kept for row in verdicts)
    assert [row.objections for row in verdicts if row.doc_id == 0] == ["length"]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_compute_signals_tokenizes_once_without_python_udfs_or_shuffle(
    spark, small_dir, capsys
):
    compute_signals(spark.read.parquet(f"{small_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan)
    assert len(re.findall(r"regexp_extract_all\([^,]*, \[\^\\x20", plan)) == 1
