"""Test streaming jobs with incremental, out-of-order and duplicate input, and interrupted runs."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.cluster import get_shared_dir
from shelfcast.sources.tables import Workspace
from shelfcast.streaming import prices, runner, sales
from tests import awkward_chain
from tests.support import list_files_recursively

FEEDS = ("daily_reports", "price_updates", "price_csv_lines")


@pytest.fixture
def source(tmp_path):
    """Create an input directory with the static tables and an empty directory for each feed."""
    static_tables = {
        name: table
        for name, table in awkward_chain.build_tables().items()
        if name not in FEEDS
    }
    awkward_chain.write(tmp_path / "in", static_tables)
    for name in FEEDS:
        (tmp_path / f"in/{name}.parquet").mkdir()
    return tmp_path / "in"


def write_feed_batch(source_dir, batch_id: int, file_name: str) -> None:
    """Write one of two random splits of each feed, keeping a CSV file's lines in the same batch."""
    tables = awkward_chain.build_tables()
    for name in FEEDS:
        table = tables[name]
        batch_ids = np.random.default_rng(1).integers(2, size=len(table))
        if "file_name" in table.column_names:
            batch_ids = pc.not_equal(table["file_name"], "a.csv").to_numpy()
        pq.write_table(
            table.filter(batch_ids == batch_id),
            source_dir / f"{name}.parquet/{file_name}",
        )


def test_monitor_scores_are_null_before_first_report(spark, source):
    scores = sales.stream_forecast_monitor(spark, str(source)).collect()
    assert sorted(scores) == [(level_id, 0, None) for level_id in range(1, 13)]


def test_late_file_with_lower_sorting_name_does_not_overwrite_prices(spark, tmp_path):
    csv_dir = tmp_path / "price_csv"
    header = "store_id,item_id,wm_yr_wk,sell_price"
    csv_dir.mkdir()
    for name, lines in {
        "b 2.csv": "s,i,1,2.5",
        "a.csv": "s,i,1,9\nbroken\ns,i,2,3",
    }.items():
        (csv_dir / name).write_text(f"{header}\n{lines}\n")
        prices_df = prices.stream_price_files(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert sorted(prices_df.collect()) == [
        ("s", "i", 1, 2.5, "b 2.csv", 2),
        ("s", "i", 2, 3, "a.csv", 4),
    ]


def test_backlog_loads_in_bounded_batches_and_cleans_up_staging(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 2)
    (tmp_path / "price_csv").mkdir()
    for week in range(3):
        lines = f"store_id,item_id,wm_yr_wk,sell_price\ns,i,{week},1\n"
        (tmp_path / f"price_csv/{week}.csv").write_text(lines)
    shared_dir = get_shared_dir(spark).removeprefix("file:")
    files_before = list_files_recursively(shared_dir)
    assert (
        prices.stream_price_files(spark, str(tmp_path), str(tmp_path / "out")).count()
        == 3
    )
    assert (
        Workspace(spark, str(tmp_path / "out/streams/price_files"))
        .table("prices")
        .version()
        == 2
    )
    assert list_files_recursively(shared_dir) <= files_before
