"""Tests that approximate reports match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from stallbook.model.tables import ORDERS
from stallbook.operators.sketches import QUANTILES, rolling_buyers
from stallbook.plans import estimates
from stallbook.plans.catalog import get_reference_sql
from stallbook.sources.warehouse import replace
from tests.builders import order
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["sample", "chaos"])
def data_dir(request, sample_dir, chaos_dir):
    return sample_dir("sf0.1") if request.param == "sample" else chaos_dir


def run_reference_query(data_dir: str, query_name: str) -> list[tuple]:
    return sorted(
        tuple(row.values())
        for row in run_sql(data_dir, get_reference_sql(query_name)).to_pylist()
    )


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the key columns match and the counts in the last column are within tolerance.

    The error must be at most max(3, 10%) on every row, and at most max(1, 5%) on at least 95% of rows.
    """
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        (abs(estimated_row[-1] - exact_row[-1]), exact_row[-1])
        for estimated_row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(3, 0.10 * count) for error, count in errors)
    assert sum(error <= max(1, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_buyers_per_category(spark, data_dir):
    estimated = collect_sorted_rows(estimates.approx_category_buyers(spark, data_dir))
    assert_close_counts(
        estimated, run_reference_query(data_dir, "exact_category_buyers")
    )


def test_rolling_buyers(spark, data_dir):
    estimated = collect_sorted_rows(estimates.approx_rolling_buyers(spark, data_dir))
    assert_close_counts(
        estimated, run_reference_query(data_dir, "exact_rolling_buyers")
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, data_dir)
    )
    for estimated_row, (month, currency, values) in zip(
        estimated, run_reference_query(data_dir, "sorted_order_values"), strict=True
    ):
        assert estimated_row[:3] == (month, currency, len(values))
        for value, quantile in zip(estimated_row[3:], QUANTILES.values()):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
