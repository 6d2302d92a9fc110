"""Test per-horizon training rows using a series whose unit sales equal the day number."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from shelfcast.operators.features import DIRECT_CATEGORIES, direct_training_rows
from shelfcast.operators.histories import Histories
from shelfcast.operators.windows import Difference, Lag, Rolling
from shelfcast.schema import ID_COLUMNS
from tests.support import assert_same_rows

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000


def test_origins_require_full_lookback_and_all_targets_before_cutoff(spark):
    """The longest rolling mean looks back 182 + 14 days, and the last target is 27 days ahead."""
    days_df = spark.range(1, 328).selectExpr("int(id) as d")
    ids = dict.fromkeys(ID_COLUMNS, lit("one"))
    panel_df = days_df.selectExpr("d", "d as sold", "d / 4 as sell_price").withColumns(
        ids
    )
    calendar_df = days_df.withColumns(
        {name: lit(0) for name in DIRECT_CATEGORIES if name not in ids}
    )
    training_rows = direct_training_rows(
        Histories.from_rows(panel_df), calendar_df, cutoff=300
    ).collect()

    subsets = dict.fromkeys(range(197, 245), "train") | dict.fromkeys(
        range(245, 273), "valid"
    )
    assert {row.d: row.subset for row in training_rows} == subsets | {300: "forecast"}
    rows_by_day = {row.d: row for row in training_rows}
    first = rows_by_day[197]
    assert (first.sold_previous_7, first.sold_mean_182_14, first.price_diff_28_0) == (
        189,
        91.5,
        7,
    )
    assert (first.target_0, rows_by_day[272].target_27, rows_by_day[300].target_0) == (
        197,
        299,
        None,
    )


@pytest.mark.parametrize("days", [[], [1], [12, 13, 38], list(range(50))])
def test_shifted_rows_match_feature_rows_at_gaps_nulls_and_boundaries(spark, days):
    series_df = spark.range(0, 90, 1, 2).selectExpr(
        "string(id) as id",
        "filter(sequence(0, int(id % 45)), day -> day > 0 and pmod(hash(id, day), 9) > 0) as d",
        "transform(d, day -> nullif(pmod(hash(day, id), 11), 3)) as sold",
    )
    features = {f"lag_{offset + 4}": Lag("sold", offset) for offset in range(-4, 4)}
    features |= {f"mean_{shift + 2}": Rolling("sold", 3, shift) for shift in (-2, 0, 6)}
    features |= {f"change_{shift}": Difference("sold", 2, shift) for shift in (0, 5)}
    histories = Histories(series_df, range(1, 45), 2)
    keep_cols = ["id", "d", "sold"]
    actual = histories.shifted_rows(
        features, keep_cols, lambda batch: np.isin(batch.values("d"), days)
    )
    assert_same_rows(
        actual, histories.feature_rows(features, keep_cols).filter(col("d").isin(days))
    )
