"""Test wide/long reshaping, numeric downcasting and submission export."""

from pathlib import Path

import pytest

from shelfcast.operators.narrowing import downcast_columns, profile_numeric_columns
from shelfcast.operators.reshape import melt_days, pivot_days, tail_days
from shelfcast.plans import panel, panel_sql, scoring
from shelfcast.sources.tables import Workspace
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def wide(spark):
    rows = [("a_evaluation", 10, 9, "x", None), ("b", 0, None, "y", 100)]
    return spark.createDataFrame(
        rows, "id string, d_10 int, d_9 int, d_note string, d_100 int"
    )


def test_pivot_inverts_melt(wide):
    restored_df = pivot_days(
        melt_days(wide, ["id"], "sold"), "sold", [9, 10, 100], ["id"]
    )
    assert_same_rows(restored_df, wide.select("id", "d_9", "d_10", "d_100"))


def test_pivot_raises_on_duplicate_day(wide):
    long_df = melt_days(wide, ["id"], "sold")
    with pytest.raises(Exception, match="a day comes twice"):
        pivot_days(
            long_df.union(long_df.filter("sold is null")), "sold", [9, 10], ["id"]
        ).count()


def test_tail_days_sorts_day_columns_numerically(wide):
    assert tail_days(wide, 2).columns == ["id", "d_note", "d_10", "d_100"]
    assert tail_days(wide, 5, keep_other_columns=False).columns == [
        "d_9",
        "d_10",
        "d_100",
    ]
    with pytest.raises(ValueError, match="at least 1"):
        tail_days(wide, 0)


def test_submission_export_overwrites_on_rerun_and_round_trips(
    spark, awkward_dir, tmp_path
):
    scoring.submission_export(spark, awkward_dir, str(tmp_path))
    result_df = scoring.submission_export(spark, awkward_dir, str(tmp_path))
    export_dir = Path(
        Workspace(spark, str(tmp_path)).table("submissions/handed_in").folder().path
    )
    headers = {
        file.read_text().splitlines()[0]
        for file in export_dir.glob("forecaster=*/*.csv")
    }
    assert headers == {",".join(["id", *(f"F{n}" for n in range(1, 29))])}
    assert len(list(export_dir.glob("forecaster=*"))) == 3
    saved_df = spark.read.csv(str(export_dir), result_df.schema, header=True).select(
        result_df.columns
    )
    assert (
        saved_df.exceptAll(result_df).isEmpty()
        and result_df.exceptAll(saved_df).isEmpty()
    )


def test_downcast_types_fit_min_and_max_values(spark):
    df = spark.createDataFrame(
        [(-128, 0, 0, None, 0.5, 9.58, "x"), (127, 200, 40_000, None, None, 1.0, "y")],
        "a bigint, b bigint, c bigint, blank int, halves double, price double, name string",
    )
    downcast_df = downcast_columns(df, profile_numeric_columns(df, narrow_doubles=True))
    expected = ["tinyint", "smallint", "int", "int", "float", "double", "string"]
    assert [dtype for _, dtype in downcast_df.dtypes] == expected
    assert downcast_df.collect() == df.collect()


def test_downcast_panel_preserves_values(spark, awkward_dir, tmp_path):
    report_df = panel.narrow_types(spark, awkward_dir, str(tmp_path))
    saved_df = Workspace(spark, str(tmp_path)).table("narrow_panel").read()
    assert set(report_df.select("column_name", "narrow_type").collect()) <= set(
        saved_df.dtypes
    )
    expected = run_sql(panel_sql.PANEL, awkward_dir)
    assert_same_rows(saved_df.toArrow().cast(expected.schema), expected)
