"""Test the forecasting jobs end to end for holdout accuracy, outputs and data leakage."""

import math
from functools import partial

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shelfcast.cluster import run_concurrently
from shelfcast.plans import (
    features_sql,
    forecasting,
    forecasting_sql,
    panel_sql,
    scoring_sql,
)
from shelfcast.schema import LOOK_BACK_DAYS
from shelfcast.sources.inputs import PANEL_TABLES
from shelfcast.sources.tables import Workspace
from tests import awkward_chain
from tests.support import run_sql

SCORED_JOBS = {
    "global": forecasting.global_forecast_job,
    "direct": forecasting.direct_forecast_job,
    "recursive": forecasting.recursive_forecast_job,
    "by_cat_id": forecasting.segment_forecast_job,
    "hierarchy": forecasting.hierarchy_feature_forecast,
}


def index_by_row_key(table):
    pdf = table.toPandas() if hasattr(table, "toPandas") else table.to_pandas()
    return pdf.set_index(["id", "d"]).sort_index()


@pytest.fixture(scope="module")
def panel(sample_dir):
    return index_by_row_key(run_sql(panel_sql.PANEL, sample_dir))


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    """Share one output directory across all jobs so they can reuse trained models."""
    return str(tmp_path_factory.mktemp("forecasts"))


@pytest.fixture(scope="module")
def run(spark, sample_dir, output):
    return lambda job: job(spark, sample_dir, output)


def read_submission(spark, output: str, name: str):
    path = Workspace(spark, output).table(f"submissions/{name}").folder().path
    return (
        spark.read.csv(path, header=True)
        .toPandas()
        .set_index("id")
        .sort_index()
        .astype(float)
    )


def assert_beats_mean_baseline(forecasts, panel) -> None:
    mean = panel.query("d < 1914").sold.mean()
    assert np.isfinite(forecasts.forecast).all()
    assert ((forecasts.sold - forecasts.forecast) ** 2).mean() < 0.9**2 * (
        (forecasts.sold - mean) ** 2
    ).mean()


def copy_with_perturbed_sales(sample_dir: str, target_dir, predicate) -> str:
    """Copy the sample, adding 50 units from day 1800 onward wherever `predicate(sales, day)` is true."""
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet") for name in PANEL_TABLES
    }
    sales = tables["unit_sales"]
    for day in range(1800, 1942):
        units = sales[f"d_{day}"]
        perturbed = pc.if_else(
            predicate(sales, day), pc.add(units, 50).cast(units.type), units
        )
        sales = sales.set_column(
            sales.column_names.index(f"d_{day}"), f"d_{day}", perturbed
        )
    return awkward_chain.write(target_dir, tables | {"unit_sales": sales})


def test_best_workflow_is_submitted(spark, run, output):
    ranking = run(forecasting.compare_workflows).toPandas().sort_values("place")
    assert set(ranking.workflow) == {"global", "direct", "recursive"}
    assert ranking.wrmsse.is_monotonic_increasing and list(ranking.is_best) == [
        True,
        False,
        False,
    ]
    best_workflow = ranking.workflow.iloc[0]
    assert read_submission(spark, output, "best").equals(
        read_submission(spark, output, best_workflow)
    )


@pytest.mark.parametrize("name", SCORED_JOBS)
def test_job_forecasts_scores_and_submits(
    spark, run, panel, sample_dir, output, tmp_path, name
):
    result = index_by_row_key(run(SCORED_JOBS[name]))
    direct_rows = index_by_row_key(
        run_sql(forecasting_sql.FADING_DEMAND_FORECAST, sample_dir)
    )
    assert result.index.equals(
        (direct_rows if name == "direct" else panel.query("d >= 1914")).index
    )
    np.testing.assert_array_equal(result.sold, panel.sold.reindex(result.index))
    assert_beats_mean_baseline(result, panel)
    assert name in ("global", "hierarchy") or (result.forecast > 0).all()

    result[["forecast"]].reset_index().to_parquet(tmp_path / "rows.parquet")
    forecasts_sql = f"""SELECT *, 'x' AS forecaster
        FROM '{tmp_path}/rows.parquet' JOIN ({panel_sql.SERIES}) USING (id)"""
    ctes = scoring_sql.build_metric_ctes(forecasts=forecasts_sql, forecasters="['x']")
    (score,) = run_sql(f"{ctes} FROM scores", sample_dir)["wrmsse"].to_pylist()
    np.testing.assert_allclose(result.wrmsse, score)

    submission, (series_id, day) = (
        read_submission(spark, output, name),
        result.index[-1],
    )
    assert submission.shape == (2 * result.index.unique("id").size, 28)
    for submission_id in (series_id, series_id.replace("evaluation", "validation")):
        assert (
            submission.loc[submission_id, f"F{day - 1913}"] == result.forecast.iloc[-1]
        )
    for report in ("learning_curves", "importance"):
        report_df = Workspace(spark, output).table(f"reports/{name}/{report}").read()
        expected_model_count = {"direct": 28, "by_cat_id": 3}.get(name, 1)
        assert (
            report_df.select("segment", "label").distinct().count()
            == expected_model_count
        )
    curves = (
        Workspace(spark, output)
        .table(f"reports/{name}/learning_curves")
        .read()
        .toPandas()
    )
    for _, curve in curves.groupby(["segment", "label"]):
        assert list(curve.round_no[curve.is_best]) == [curve.round_no.max() - 10]


def test_holdout_sales_do_not_leak_into_forecasts(spark, run, sample_dir, tmp_path):
    perturbed_dir = copy_with_perturbed_sales(
        sample_dir, tmp_path, lambda sales, day: day >= 1914
    )
    jobs = [SCORED_JOBS[name] for name in ("direct", "recursive", "hierarchy")]
    reruns = [partial(job, spark, perturbed_dir) for job in jobs]
    for job, result in zip(jobs, run_concurrently(spark, *reruns), strict=True):
        before = index_by_row_key(run(job))
        after = index_by_row_key(result)
        assert after.forecast.equals(before.forecast) and not after.sold.equals(
            before.sold
        )


def test_segment_forecast_is_independent_of_other_categories(
    spark, run, sample_dir, tmp_path
):
    before = index_by_row_key(run(forecasting.segment_forecast_job))
    category = before.cat_id.iloc[0]
    perturbed_dir = copy_with_perturbed_sales(
        sample_dir, tmp_path, lambda sales, day: pc.not_equal(sales["cat_id"], category)
    )
    after = index_by_row_key(forecasting.segment_forecast_job(spark, perturbed_dir))
    assert (after.forecast == before.forecast).equals(before.cat_id == category)


def test_segment_without_training_rows_forecasts_zero(spark, awkward_dir):
    result = index_by_row_key(
        forecasting.segment_forecast_job(spark, awkward_dir, settings={"max_rounds": 3})
    )
    assert (result.forecast == 0).equals(result.cat_id == "PLAY") and (
        result.cat_id == "PLAY"
    ).any()


def test_next_day_and_recursive_forecasts_diverge_after_first_day(run, panel):
    result = index_by_row_key(run(forecasting.next_day_forecast))
    assert_beats_mean_baseline(result, panel)
    matches = (
        result.forecast
        == index_by_row_key(run(forecasting.recursive_forecast_job)).forecast
    )
    # Only the recursive workflow drops pre-launch days, so skip series launched in the lookback window.
    launch_days = (
        panel.query("sold > 0 and d < 1914").reset_index().groupby("id").d.min()
    )
    recently_launched_ids = launch_days.index[launch_days > 1914 - LOOK_BACK_DAYS]
    assert (
        matches.xs(1914, level="d").drop(recently_launched_ids).all()
        and not matches.all()
    )


def test_next_day_forecast_ignores_same_day_and_future_sales(
    spark, run, sample_dir, tmp_path
):
    perturbed_dir = copy_with_perturbed_sales(
        sample_dir, tmp_path, lambda sales, day: day >= 1925
    )
    after = index_by_row_key(forecasting.next_day_forecast(spark, perturbed_dir))
    before = index_by_row_key(run(forecasting.next_day_forecast))
    unchanged_by_day = (after.forecast == before.forecast).groupby("d").all()
    assert list(unchanged_by_day.index[unchanged_by_day]) == list(range(1914, 1926))


def test_learning_curve_starts_at_mean_baseline(run, panel):
    curve = run(forecasting.learning_curve).toPandas().sort_values("round_no")
    train, valid = (
        panel.query(condition).sold.dropna()
        for condition in ("d < 1886", "1886 <= d < 1914")
    )
    baseline_rmses = [
        math.sqrt(((sold - train.mean()) ** 2).mean()) for sold in (train, valid)
    ]
    assert tuple(curve.iloc[0])[:5] == pytest.approx(
        (0, len(train), len(valid), *baseline_rmses)
    )
    assert curve.train_rmse.is_monotonic_decreasing and curve.is_best.sum() == 1


def test_sales_history_and_ids_dominate_feature_importance(run):
    ranking = run(forecasting.top_features).toPandas().sort_values("place")
    assert (
        list(ranking.place) == list(range(1, 24))
        and ranking.gain_share.is_monotonic_decreasing
    )
    assert ranking.gain_share.sum() == pytest.approx(1)
    assert (
        ranking[ranking.feature.str.contains("sold|rmean|_id")].gain_share.sum() > 0.5
    )


def test_fixed_recursive_forecast_matches_reference_loop(spark, awkward_dir):
    expected = {}
    masked_panel = run_sql(
        f"FROM ({features_sql.MASKED_PANEL}) ORDER BY d", awkward_dir
    ).to_pandas()
    for series_id, history in masked_panel.set_index("d").groupby("id"):
        for day in history.index[history.index >= 1914]:
            window = history.loc[day - 36 : day]
            features = [
                *(window.sold.shift(lag) for lag in (1, 7)),
                *(window.sold.shift(lag).rolling(28).mean() for lag in (1, 7)),
                *(window.sell_price.diff(lag) for lag in (1, 7)),
            ]
            x = np.nan_to_num([feature[day] for feature in features])
            level = 0.05 + 0.2 * x[0] + 0.2 * x[1] + 0.35 * x[2] + 0.2 * x[3]
            expected[series_id, day] = history.loc[day, "sold"] = level * math.exp(
                -0.05 * (x[4] + x[5])
            )
    actual = index_by_row_key(
        forecasting.recursive_forecast_fixed(spark, awkward_dir)
    ).forecast.to_dict()
    assert actual == pytest.approx(expected, rel=1e-10)


def test_poisson_effects_match_row_level_fit(spark, awkward_dir, tmp_path):
    panel_pdf = index_by_row_key(run_sql(panel_sql.PANEL, awkward_dir))
    is_train = panel_pdf.eval("d < 1914") & panel_pdf.sold.notna()
    factors = [
        panel_pdf.groupby(name).ngroup().to_numpy()
        for name in ("id", "weekday", "month", "year")
    ]
    expected = np.ones(len(panel_pdf))
    for group_ids in factors * 200:
        sold = np.bincount(group_ids, panel_pdf.sold.where(is_train, 0))
        expected *= (
            sold / np.maximum(np.bincount(group_ids, expected * is_train), 1e-300)
        )[group_ids]
    for group_ids in factors:
        expected[np.bincount(group_ids, is_train)[group_ids] == 0] = np.nan

    actual = index_by_row_key(
        forecasting.poisson_effects_fit(spark, awkward_dir, str(tmp_path))
    ).forecast
    np.testing.assert_allclose(actual, expected[panel_pdf.eval("d >= 1914")], rtol=1e-8)
    assert actual.isna().any() and (actual == 0).any()
    assert (
        Workspace(spark, str(tmp_path))
        .table("reports/effects")
        .read()
        .first()
        .converged
    )
