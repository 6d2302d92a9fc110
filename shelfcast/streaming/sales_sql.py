"""DuckDB reference queries for the streaming sales tables after all reports are processed."""

from shelfcast.plans.features_sql import SERIES_WINDOW, expand_levels_sql, rolling
from shelfcast.plans.maintenance_sql import CURRENT_REPORTS, MERGED_SALES
from shelfcast.plans.panel_sql import ID_COLUMNS_SQL, LONG_SALES
from shelfcast.plans.scoring_sql import build_metric_ctes

CURRENT_SALES = f"SELECT id, d, sold, report_id, versions FROM ({CURRENT_REPORTS})"

LEVEL_TOTALS = f"""
SELECT level_id, group_key, d, count(*) AS n_series, sum(sold)::BIGINT AS sold
FROM ({expand_levels_sql(CURRENT_REPORTS)}) GROUP BY ALL"""

NEXT_SALES_FEATURES = f"""
SELECT id, d AS last_day, sold::DOUBLE AS sold_shift_1, lag(sold, 6) OVER w::DOUBLE AS sold_shift_7,
    {rolling("avg", "sold", 28, 0)} AS rmean_s1_w28, {rolling("avg", "sold", 28, 6)} AS rmean_s7_w28
FROM ({MERGED_SALES}) {SERIES_WINDOW}
QUALIFY lead(d) OVER w IS NULL AND count(report_id) OVER w > 0"""

_MONITOR_CTES = build_metric_ctes(
    cutoff=1942,
    forecasts=f"""SELECT 'b' AS forecaster, {ID_COLUMNS_SQL}, d + 28 AS d, sold AS forecast
        FROM ({LONG_SALES}) WHERE d >= 1914""",
    forecasters="['b']",
    actuals=f"FROM ({CURRENT_REPORTS}) WHERE d <= 1969",
)

MONITORED_SCORES = f"""{_MONITOR_CTES}
SELECT level_id, (SELECT count(DISTINCT d) FROM holdout)::INT AS n_days,
    if(EXISTS (FROM holdout), score, NULL) AS score
FROM level_scores"""

REPORT_HEALTH = """
WITH judged AS (
    SELECT store_id, reported_at::DATE AS report_date, report_id, c.date::DATE AS sales_date,
        coalesce(id IS NOT NULL AND c.date IS NOT NULL AND sold >= 0, false) AS is_valid
    FROM daily_reports LEFT JOIN unit_sales USING (store_id, item_id)
    LEFT JOIN retail_calendar c USING (d))
SELECT store_id, report_date, count(*) AS deliveries, count(DISTINCT report_id) AS reports,
    count(DISTINCT report_id) FILTER (NOT is_valid) AS rejected,
    count(DISTINCT report_id) FILTER (is_valid AND report_date - sales_date >= 2) AS late
FROM judged GROUP BY ALL"""
