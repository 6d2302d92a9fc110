"""Test that approximate or randomized jobs stay within their error bounds of the exact results."""

import numpy as np

from shelfcast.plans import (
    demand,
    demand_sql,
    scoring,
    scoring_sql,
)
from tests.support import assert_same_rows, run_sql


def assert_near_quantile(
    values, estimate: float, quantile: float, rank_error: float
) -> None:
    n_below = (values < estimate - 1e-9).sum()
    n_at_or_below = (values <= estimate + 1e-9).sum()
    assert n_below < n_at_or_below, "the estimate must be one of the values"
    assert n_below <= (quantile + rank_error) * len(values) + 1
    assert n_at_or_below >= (quantile - rank_error) * len(values) - 1


def test_approx_error_quantiles_are_within_tolerance(spark, sample_dir):
    errors = run_sql(scoring_sql.FORECAST_ERRORS, sample_dir).to_pandas()
    abs_errors = {
        key: group.error.abs()
        for key, group in errors.groupby(["forecaster", "level_id"])
    }
    estimates = scoring.approx_error_quantiles(spark, sample_dir).collect()
    assert len(estimates) == len(abs_errors)
    for row in estimates:
        values = abs_errors[row.forecaster, row.level_id]
        assert row.n_values == len(values)
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(values, estimate, quantile, 0.002)


def test_approx_selling_items_is_exact_at_low_cardinality(spark, awkward_dir):
    expected = run_sql(demand_sql.EXACT_SELLING_ITEMS, awkward_dir)
    assert_same_rows(demand.approx_selling_items(spark, awkward_dir), expected)
