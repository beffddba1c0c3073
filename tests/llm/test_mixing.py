"""Tests for source mixing: hand-computed targets and dependent rounding invariants."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screentide.llm.mixing import (
    pivotal_round_pair,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from screentide.llm.queries import source_mix
from tests.comparing import assert_rows, make_df
from tests.llm.samples import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

FRACTIONAL = st.builds(
    lambda integer, fraction: integer + fraction,
    st.integers(0, 2),
    st.floats(0.01, 0.99),
)
SIZES = st.integers(1, 5000)

ROWS = [
    *((doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS),
    *((100 + seed, generate_text(1 + seed % 90, seed), "hot") for seed in range(400)),
    (50, None, "empty"),
    (51, "so very small", "é"),
]


def _assert_near_targets(plan_df) -> None:
    for _, rows in plan_df.toPandas().groupby("source", dropna=False):
        sizes = rows["size"]
        copies = rows["copies"]
        target = rows["target"].iloc[0]
        expected_copies = target / max(sizes.sum(), 1)
        assert (rows["source_size"] == sizes.sum()).all()
        assert abs((sizes * copies).sum() - target) <= sizes.max() / 2
        assert (
            copies[sizes > 0]
            .between(math.floor(expected_copies), min(math.ceil(expected_copies), 3))
            .all()
        )
        assert not copies[sizes == 0].any()


@given(FRACTIONAL, SIZES, FRACTIONAL, SIZES)
@settings(database=None, deadline=None)
def test_pivotal_step_rounds_one_value_and_preserves_total_and_expectations(
    left, left_size, right, right_size
):
    draws = (np.arange(500) + 0.5) / 500
    outcomes = np.array(
        [pivotal_round_pair(left, left_size, right, right_size, draw) for draw in draws]
    )
    assert (outcomes % 1 == 0).any(axis=1).all()
    assert outcomes @ (left_size, right_size) == pytest.approx(
        left * left_size + right * right_size
    )
    assert outcomes.mean(axis=0) == pytest.approx((left, right), abs=0.002)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = [("Z", 800), ("a", 100), ("é", 0), (None, 10)]
    sources_df = make_df(spark, sizes, "source string, source_size long")
    # Splitting 910 words by weight gives 130, 260, 390 and 130. Source "a" only exceeds its
    # cap of 300 on the second pass.
    expected = [("Z", 800, 1.0, 580.0), ("a", 100, 2.0, 300.0), ("é", 0, 3.0, 0.0)]
    assert_rows(
        compute_source_targets(sources_df, (1, 2, 3)),
        [*expected, (None, 10, 1.0, 30.0)],
    )
    by_name_df = compute_source_targets(sources_df, {"Z": 1, None: 1}, share=0.1)
    assert_rows(by_name_df.select("target"), [(61.0,), (30.0,), (0.0,), (0.0,)])


def test_deep_rounding_tree_meets_targets_regardless_of_partitioning_and_batch_size(
    spark, configure
):
    docs_df = documents(spark, ROWS, ", source string")
    options = {"weights": {"hot": 1, None: 2, "é": 1, "empty": 1}, "fan_in": 8}
    plan_df = plan_mix(docs_df, **options)
    _assert_near_targets(plan_df)
    assert plan_df.count() == len(ROWS)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    mixed_df = mix_documents(docs_df.repartition(7), **options)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.source) for row in plan_df.collect() for _ in range(row.copies)
    ]
    assert to_multiset(mixed_df.select("doc_id", "source")) == to_multiset(expected)


def test_small_documents_offset_large_document_rounding_error_without_bias(spark):
    sizes = [1000, *[30] * 100, *[2] * 50]
    num_sources = 300
    rows = [
        (source * len(sizes) + index, "a " * size, str(source))
        for source in range(num_sources)
        for index, size in enumerate(sizes)
    ]
    plan_df = plan_mix(
        make_df(spark, rows, "doc_id long, text string, source string"), (1,), share=1.4
    )
    by_source = plan_df.selectExpr(
        "source", "target", "size * copies AS taken"
    ).groupBy("source")
    errors = [
        abs(row["sum(taken)"] - row["max(target)"])
        for row in by_source.agg({"taken": "sum", "target": "max"}).collect()
    ]
    assert len(errors) == num_sources
    assert max(errors) <= 30 / 2 + 1e-6
    mean_copies = dict(plan_df.groupBy("size").avg("copies").collect())
    assert mean_copies == pytest.approx(dict.fromkeys(sizes, 1.4), abs=0.09)


def test_source_mix_targets_sum_to_corpus_size(spark, medium_dir):
    plan_df = source_mix(spark, medium_dir)
    _assert_near_targets(plan_df)
    targets = dict(plan_df.select("source", "target").collect())
    assert sum(targets.values()) == pytest.approx(
        plan_df.selectExpr("sum(size)").first()[0]
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(documents(spark, [], ", source string"), (1, 2)).isEmpty()
