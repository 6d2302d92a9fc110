"""Test hierarchy rollups of packed series with missing days against reference daily sums."""

import random
from collections import Counter

import pytest

from shelfcast.cluster import create_small_dataframe
from shelfcast.operators.hierarchy import daily_totals, group_histories
from shelfcast.operators.histories import Histories
from tests.support import assert_same_rows, count_shuffled_rows

DAYS = [*range(1, 35), 64, 999_999_992, 999_999_999]
LEVELS = [("store_id",), ("item_id",), ("store_id", "item_id")]


@pytest.fixture(scope="module")
def series():
    """Build series ranging from empty to complete, with null sales. Store `shut` has only an empty one."""
    rng = random.Random(0)
    rows = [("shut", "unsold", [], [])]
    for i, n_days in enumerate([0, 1, 2, 5, 9, 16, 24, 33, len(DAYS)]):
        days = sorted(rng.sample(DAYS, n_days))
        rows.append(
            (f"s{i % 3}", f"i{i // 3}", days, rng.choices([None, 0, 3, 8], k=n_days))
        )
    return rows


@pytest.fixture(scope="module")
def histories(spark, series):
    schema = "store_id string, item_id string, d array<int>, sold array<int>"
    return Histories(create_small_dataframe(spark, series, schema), DAYS, 2)


@pytest.fixture(scope="module")
def expected(series):
    counts, units = Counter(), Counter()
    for store, item, days, sold in series:
        for group in enumerate([store, item, f"{store}/{item}"], 1):
            for day, value in zip(days, sold):
                counts[*group, day] += 1
                units[*group, day] += value or 0
    return sorted((*key, counts[key], units[key]) for key in counts)


def test_daily_totals_cover_exactly_the_input_days(histories, expected):
    assert (
        sorted(map(tuple, daily_totals(histories, ["sold"], LEVELS).collect()))
        == expected
    )


def test_group_histories_preserves_day_order_and_empty_groups(histories, expected):
    groups = sorted(group_histories(histories, ["sold"], LEVELS).series.collect())
    actual = [
        (*group[:2], *entry) for group in groups for entry in zip(group.d, group.sold)
    ]
    assert actual == [(*row[:3], row[4]) for row in expected]
    assert [g.group_key for g in groups if not g.d] == [
        "shut",
        "unsold",
        "s0/i0",
        "shut/unsold",
    ]


def test_large_groups_are_aggregated_without_shuffling_daily_rows(spark):
    series_df = spark.range(0, 300, 1, 3).selectExpr(
        "string(nullif(id % 3, 2)) as store_id",
        "string(id % 2) as item_id",
        "int(id % 4) as cat_id",
        "sequence(1 + int(id % 5), 900, 1 + int(id % 3)) as d",
        "transform(d, day -> if(day % 9 = 0, null, hash(id, day))) as sold",
        "transform(d, day -> if(day = 7, double('nan'), id / day)) as sell_price",
    )
    histories = Histories(series_df, range(1, 901), 2)
    measures = ["sold", "sell_price"]
    levels = ["store_id", "cat_id", "item_id"]
    groups = group_histories(histories, measures, levels)
    assert_same_rows(
        groups.rows(), daily_totals(histories, measures, levels).drop("n_series")
    )
    assert count_shuffled_rows(groups.series) < 400
