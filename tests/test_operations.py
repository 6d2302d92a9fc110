"""Test multi-step pipelines: ingest to forecast, refresh to forecast, tuning and reconciliation."""

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from shelfcast.operators.features import RECURSIVE_FEATURES
from shelfcast.plans import forecasting, ingest_sql, panel_sql
from shelfcast.schema import LEVELS
from tests.support import run_sql
from tests.test_forecasting import index_by_row_key


def test_csv_to_forecast_predicts_last_28_ingested_days(spark, sample_dir, tmp_path):
    result = index_by_row_key(
        forecasting.csv_to_forecast(spark, sample_dir, str(tmp_path))
    )
    panel = index_by_row_key(run_sql(ingest_sql.INGESTED_PANEL, sample_dir))
    is_holdout = panel.eval("d > d.max() - 28")
    assert result.index.equals(panel.index[is_holdout]) and result.wrmsse.nunique() == 1
    mses = [
        ((result.sold - f) ** 2).mean()
        for f in (result.forecast, panel.sold[~is_holdout].mean())
    ]
    assert mses[0] < 0.9**2 * mses[1]


def test_reconciled_forecasts_match_dense_least_squares_solution(spark, sample_dir):
    result = forecasting.reconcile_forecasts(spark, sample_dir).toPandas()
    panel = run_sql(panel_sql.PANEL, sample_dir).to_pandas()
    series = panel.groupby("id").first()
    sales = panel.pivot(index="id", columns="d", values="sold").reindex(
        columns=range(1886, 1914)
    )
    keys = {
        n: series[[*level]].astype(str).agg("/".join, axis=1)
        for n, level in enumerate(LEVELS, 1)
    }
    membership = pd.concat(
        {n: pd.get_dummies(key).T for n, key in keys.items()}
    ).astype(float)
    summing_matrix = membership.to_numpy()
    sizes = membership.sum(axis=1).to_numpy()[:, None]
    base = np.tile(
        np.median(
            (summing_matrix @ sales.fillna(0).to_numpy()).reshape(-1, 4, 7), axis=1
        ),
        4,
    )
    expected = (
        summing_matrix
        @ np.linalg.lstsq(summing_matrix / sizes**0.5, base / sizes**0.5)[0]
    )

    wide = result.pivot(index=["level_id", "group_key"], columns="d").loc[
        membership.index
    ]
    assert len(result) == base.size and (wide["n_series"].to_numpy() == sizes).all()
    assert wide["base_forecast"].to_numpy() == pytest.approx(base)
    np.testing.assert_allclose(wide["forecast"], expected, atol=1e-4, rtol=0)
