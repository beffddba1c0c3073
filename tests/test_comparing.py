"""Tests that the shared `assert_rows` helper detects mismatches."""

import pytest

from tests.comparing import assert_rows, make_df

ROWS = [("a", 1.0), ("b", None)]


@pytest.mark.parametrize(
    "expected",
    [
        ROWS[:1],
        ROWS + ROWS[1:],
        [("a", 1.00001), ("b", None)],
        [("a", 1.0), ("b", float("nan"))],
    ]
    + [[("a", 1.0), (None, None)], []],
)
def test_assert_rows_raises_on_mismatch(spark, expected):
    with pytest.raises(AssertionError):
        assert_rows(make_df(spark, ROWS, "name string, value double"), expected)


def test_assert_rows_ignores_row_order_unless_ordered(spark):
    df = make_df(spark, ROWS, "name string, value double")
    assert_rows(df, ROWS[::-1])
    with pytest.raises(AssertionError):
        assert_rows(df, ROWS[::-1], ordered=True)
