"""DuckDB reference queries for the maintenance jobs, each written as a full recomputation."""

from shelfcast.plans.features_sql import build_global_features_sql
from shelfcast.plans.panel_sql import (
    ID_COLUMNS_SQL,
    LONG_SALES,
    SERIES,
    build_panel_sql,
)
from shelfcast.plans.scoring_sql import FORECAST_SCORES, build_metric_ctes

CURRENT_REPORTS = f"""
SELECT {ID_COLUMNS_SQL}, c.d[3:]::INT AS d, wm_yr_wk, sold, report_id,
    count(DISTINCT report_id) OVER (PARTITION BY id, c.d) AS versions
FROM daily_reports r JOIN ({SERIES}) USING (store_id, item_id) JOIN retail_calendar c ON c.d = r.d
WHERE sold >= 0
QUALIFY row_number() OVER (PARTITION BY id, c.d ORDER BY reported_at DESC, report_id DESC) = 1"""

MERGED_SALES = f"""
SELECT id, d, coalesce(r.sold, s.sold) AS sold, report_id,
    CASE WHEN s.id IS NULL THEN 'inserted'
        WHEN report_id IS NOT NULL AND r.sold IS DISTINCT FROM s.sold THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM ({LONG_SALES}) s FULL JOIN ({CURRENT_REPORTS}) r USING (id, d)"""

MERGED_PRICES = """
WITH updates AS (
    FROM price_updates WHERE withdrawn OR sell_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, wm_yr_wk ORDER BY issued_at DESC, update_id DESC) = 1)
SELECT store_id, item_id, wm_yr_wk, coalesce(u.sell_price, p.sell_price) AS sell_price, update_id
FROM (SELECT DISTINCT * FROM sell_prices) p FULL JOIN updates u USING (store_id, item_id, wm_yr_wk)
WHERE withdrawn IS NOT TRUE"""

_MERGED_ROWS = (
    f"SELECT {ID_COLUMNS_SQL}, d, sold FROM ({MERGED_SALES}) JOIN ({SERIES}) USING (id)"
)
_RESTATED_PANEL = build_panel_sql(f"{_MERGED_ROWS} WHERE outcome <> 'inserted'")

REFRESHED_PANEL = build_panel_sql(_MERGED_ROWS, MERGED_PRICES)
REFRESHED_FEATURES = build_global_features_sql(REFRESHED_PANEL)

RESTATED_SCORES = f"""
SELECT forecaster, b.wrmsse AS wrmsse_before, a.wrmsse AS wrmsse_after
FROM ({FORECAST_SCORES}) b
JOIN ({build_metric_ctes(_RESTATED_PANEL)} FROM scores) a USING (forecaster)"""
