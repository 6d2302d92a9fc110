"""Test that long tables are packed before shuffling, so shuffled rows scale with series, not days."""

import pytest
from shelfcast.operators.histories import Histories
from shelfcast.operators.panel import join_panel
from shelfcast.schema import CALENDAR_COLUMNS, HIERARCHY_COLUMNS
from tests.support import assert_same_rows, count_shuffled_rows

DAYS = range(1, 1003)


@pytest.fixture
def long(spark):
    """Build ten series of 1,000 days each, some of which span partition boundaries."""
    return spark.range(0, 10_000, 1, 3).selectExpr(
        "string(id div 1000) as id",
        "int(1 + id % 1000) as d",
        "int(if(id = 2500, null, id % 11)) as sold",
        "double(1 + id div 300) as sell_price",
    )


def test_long_sales_are_packed_before_price_join(spark, long):
    id_exprs = ["0 as constant_id", *[f"id as {name}" for name in HIERARCHY_COLUMNS]]
    sales_df = long.selectExpr("id", *id_exprs, "d", "sold")
    calendar_exprs = [f"id div 14 as {name}" for name in CALENDAR_COLUMNS]
    calendar_df = spark.range(5, 990).selectExpr("int(id) as d", *calendar_exprs)
    prices_df = (
        spark.range(700)
        .filter("id % 13 != 0")
        .selectExpr(
            "string(id % 9) as store_id",
            "string(id % 9) as item_id",
            "id div 9 as wm_yr_wk",
            "double(nullif(id % 17, 0)) as sell_price",
        )
    )
    panel_df = join_panel(sales_df, calendar_df, prices_df, partitions=2)
    assert_same_rows(panel_df, join_panel(sales_df, calendar_df, prices_df))
    assert count_shuffled_rows(panel_df) < 1000


def test_runs_are_packed_before_shuffle_and_are_order_independent(long):
    def pack_series(df, **options):
        return Histories.from_rows(df, ids=["id"], days=DAYS, **options).series

    expected = sorted(pack_series(long).collect())
    for df in (long, long.orderBy("sold")):
        assert sorted(pack_series(df, in_runs=True).collect()) == expected
    assert count_shuffled_rows(pack_series(long, in_runs=True)) < 20
    with pytest.raises(Exception, match="a day comes twice"):
        pack_series(long.union(long.limit(1)), in_runs=True).collect()
