"""Test the on-disk size of hierarchy-level statistics."""

from shelfcast.operators.histories import Histories
from shelfcast.operators.level_features import LevelWindows, attach_levels
from shelfcast.sources.tables import Workspace
from tests.support import assert_same_rows


def test_shared_statistics_compress_better_when_ordered_by_day(spark):
    series_df = spark.range(0, 128, 1, 1).selectExpr(
        "0 as constant_id",
        "string(id) as id",
        "string(id % 4) as store_id",
        "sequence(1 + int(id % 3), 500) as d",
        "transform(d, day -> pmod(hash(id, day), 50)) as sold",
    )
    windows = LevelWindows(["sold"], ["mean"], ["constant_id", "store_id"])
    histories, statistics = attach_levels(
        Histories(series_df, range(1, 501), 1), windows
    )
    default_table, by_day_table = (
        Workspace(spark).table(name) for name in ("plain", "in_runs")
    )
    assert_same_rows(
        by_day_table.save(histories.feature_rows(statistics, by_day=True)),
        default_table.save(histories.feature_rows(statistics)),
    )
    assert by_day_table.folder().size() < 0.6 * default_table.folder().size()
