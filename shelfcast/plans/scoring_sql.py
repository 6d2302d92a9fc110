"""DuckDB reference queries for the scoring jobs, computed on a dense grid of groups and days."""

from shelfcast.plans.features_sql import SERIES_WINDOW, expand_levels_sql
from shelfcast.plans.panel_sql import HOLDOUT_DAYS, ID_COLUMNS_SQL, PANEL, SERIES

_FORECASTERS = "(SELECT list(DISTINCT forecaster) FROM candidate_forecasts)"
_UNPIVOTED_FORECASTS = """
SELECT forecaster, id, label[3:]::INT AS d, forecast
FROM candidate_forecasts UNPIVOT INCLUDE NULLS (forecast FOR label IN (COLUMNS('^d_[0-9]+$')))"""

FORECAST_ROWS = f"""
SELECT forecaster, {ID_COLUMNS_SQL}, d, sum(forecast) AS forecast
FROM ({_UNPIVOTED_FORECASTS}) JOIN ({SERIES}) USING (id) WHERE forecast IS NOT NULL GROUP BY ALL"""


def build_metric_ctes(
    panel: str = PANEL,
    cutoff: int = 1914,
    forecasts: str = FORECAST_ROWS,
    forecasters: str = _FORECASTERS,
    actuals: str = "FROM panel",
) -> str:
    """Build a WITH clause that computes `scales`, `weights` and scores from a panel and forecasts."""
    return f"""
    WITH panel AS MATERIALIZED ({panel}),
    daily AS MATERIALIZED (
        SELECT level_id, group_key, d, sum(sold) AS sold, sum(sold * sell_price) AS revenue
        FROM ({expand_levels_sql("FROM panel")}) GROUP BY ALL),
    axis AS (SELECT DISTINCT d FROM panel WHERE d < {cutoff}),
    revenues AS (
        SELECT level_id, group_key, coalesce(sum(revenue)
            FILTER (d < {cutoff} AND d > (SELECT max(d) FROM axis) - 28), 0) AS revenue
        FROM daily GROUP BY level_id, group_key),
    weights AS (
        SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY level_id), 0) AS weight
        FROM revenues),
    history AS (
        SELECT level_id, group_key, d, coalesce(sold, 0) AS y,
            y - lag(y) OVER (PARTITION BY level_id, group_key ORDER BY d) AS step,
            min(d) FILTER (y <> 0) OVER (PARTITION BY level_id, group_key) AS first_day
        FROM (SELECT *, unnest((SELECT list(d) FROM axis)) AS d FROM weights)
        LEFT JOIN daily USING (level_id, group_key, d)),
    scales AS (
        SELECT level_id, group_key, first_day,
            avg(step * step) FILTER (d > coalesce(first_day, 0)) AS scale
        FROM history GROUP BY level_id, group_key, first_day),
    holdout AS (FROM ({actuals}) WHERE d >= {cutoff}),
    actuals AS (
        SELECT level_id, group_key, d, coalesce(sum(sold), 0)::BIGINT AS actual
        FROM (SELECT *, unnest((SELECT list(DISTINCT d) FROM holdout)) AS d FROM weights)
        LEFT JOIN ({expand_levels_sql("FROM holdout")}) USING (level_id, group_key, d) GROUP BY ALL),
    errors AS (
        SELECT forecaster, level_id, group_key, d, actual, coalesce(sum(forecast), 0) AS forecast,
            actual - coalesce(sum(forecast), 0) AS error
        FROM (SELECT *, unnest({forecasters}) AS forecaster FROM actuals)
        LEFT JOIN ({expand_levels_sql(forecasts)}) USING (forecaster, level_id, group_key, d)
        GROUP BY forecaster, level_id, group_key, d, actual),
    group_scores AS (
        SELECT forecaster, level_id, group_key, avg(error * error) AS mse, scale, weight,
            CASE WHEN scale > 0 THEN sqrt(mse / scale)
                WHEN scale = 0 AND mse > 0 THEN 'inf'::DOUBLE END AS rmsse
        FROM errors JOIN scales USING (level_id, group_key) JOIN weights USING (level_id, group_key)
        GROUP BY forecaster, level_id, group_key, scale, weight),
    level_scores AS (
        SELECT forecaster, level_id, count(*) AS n_groups,
            count(rmsse) FILTER (weight > 0) AS n_scored,
            coalesce(sum(weight * rmsse) FILTER (weight > 0), 0) AS score
        FROM group_scores GROUP BY ALL),
    scores AS (SELECT forecaster, sum(score) / 12 AS wrmsse FROM level_scores GROUP BY ALL)"""


def _build_benchmark_scores_sql(cutoff: int) -> str:
    forecast_sql = f"SELECT *, 'b' AS forecaster, lag(sold, 28) OVER w AS forecast FROM panel {SERIES_WINDOW}"
    ctes = build_metric_ctes(
        f"FROM ({PANEL}) WHERE d < {cutoff + 28}", cutoff, forecast_sql, "['b']"
    )
    return (
        f"{ctes} SELECT level_id, score, wrmsse FROM level_scores NATURAL JOIN scores"
    )


REVENUE_WEIGHTS = f"{build_metric_ctes()} FROM weights"
NAIVE_SCALE = f"{build_metric_ctes()} FROM scales"
FORECAST_ERRORS = f"{build_metric_ctes()} FROM errors"
GROUP_RMSSE = f"{build_metric_ctes()} SELECT * EXCLUDE (weight) FROM group_scores"
LEVEL_SCORES = f"{build_metric_ctes()} FROM level_scores"
FORECAST_SCORES = f"{build_metric_ctes()} FROM scores"
BENCHMARK_SCORES = _build_benchmark_scores_sql(1914)

METRIC_SPEC = f"""{build_metric_ctes()}
SELECT level_id, group_key, scale, weight, list(actual ORDER BY d) AS actuals
FROM actuals JOIN scales USING (level_id, group_key) JOIN weights USING (level_id, group_key)
GROUP BY ALL"""

BACKTEST_SCORES = " UNION ALL ".join(
    f"SELECT {cutoff} AS cutoff, * FROM ({_build_benchmark_scores_sql(cutoff)})"
    for cutoff in (1830, 1858, 1886, 1914)
)

TOP_ERROR_GROUPS = f"""{build_metric_ctes()}
SELECT forecaster, level_id,
    row_number() OVER (
        PARTITION BY forecaster, level_id ORDER BY weight * rmsse DESC, group_key)::INT AS place,
    group_key, weight, rmsse, weight * rmsse AS contribution
FROM group_scores WHERE weight > 0 AND rmsse > 0 QUALIFY place <= 10"""

ERROR_BY_HORIZON = f"""{build_metric_ctes()}
SELECT forecaster, level_id, d - 1913 AS horizon, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae, avg(forecast - actual) AS bias
FROM errors GROUP BY ALL"""

_BLEND = f"""
SELECT 'b' AS forecaster, {ID_COLUMNS_SQL}, d, avg(forecast) AS forecast FROM ({FORECAST_ROWS}) GROUP BY ALL"""

BLEND_SCORES = f"""
SELECT level_id, blend.score AS blend_score, best.forecaster AS best_forecaster,
    best.score AS best_score
FROM ({build_metric_ctes(forecasts=_BLEND, forecasters="['b']")} FROM level_scores) blend
JOIN ({LEVEL_SCORES}) best USING (level_id)
QUALIFY row_number() OVER (PARTITION BY level_id ORDER BY best.score, best.forecaster) = 1"""

SPLICED_FORECASTS = f"""
SELECT forecaster, id, d, if(d < 1914, sold, forecast) AS sold,
    d >= 1914 AND forecast IS NOT NULL AS is_forecast
FROM (SELECT *, unnest({_FORECASTERS}) AS forecaster FROM ({PANEL}) WHERE d >= 1878)
LEFT JOIN ({FORECAST_ROWS}) USING (forecaster, id, d)"""

FORECAST_PROBLEMS = f"""
SELECT forecaster, id, 'missing' AS problem, 1::BIGINT AS n
    FROM (SELECT id, unnest({_FORECASTERS}) AS forecaster FROM unit_sales)
    ANTI JOIN candidate_forecasts USING (forecaster, id)
UNION ALL SELECT forecaster, id, 'unknown_id', count(*)
    FROM candidate_forecasts ANTI JOIN unit_sales USING (id) GROUP BY ALL
UNION ALL SELECT forecaster, id, 'repeated', count(*)
    FROM candidate_forecasts GROUP BY ALL HAVING count(*) > 1
UNION ALL SELECT forecaster, id, 'null_value', count(*)
    FROM ({_UNPIVOTED_FORECASTS}) WHERE forecast IS NULL GROUP BY ALL
UNION ALL SELECT forecaster, id, 'negative_value', count(*)
    FROM ({_UNPIVOTED_FORECASTS}) WHERE forecast < 0 GROUP BY ALL"""

SUBMISSION = " UNION ALL ".join(
    f"""SELECT forecaster, {id_expr} AS id, {", ".join(f"d_{d} AS f{d - 1913}" for d in HOLDOUT_DAYS)}
    FROM candidate_forecasts"""
    for id_expr in ("id", "replace(id, 'evaluation', 'validation')")
)
