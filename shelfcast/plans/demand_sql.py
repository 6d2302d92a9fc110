"""DuckDB reference queries for the demand analyses."""

from shelfcast.plans.features_sql import SERIES_WINDOW, expand_levels_sql, rolling
from shelfcast.plans.panel_sql import PANEL

PRICE_CHANGE_RESPONSE = f"""
WITH around AS (
    SELECT id, d, lag(sell_price) OVER w AS old_price, sell_price AS new_price,
        {rolling("avg", "sold", 7, 1)} AS mean_before,
        if(count(sold) OVER ahead = 7, avg(sold) OVER ahead, NULL) AS mean_after
    FROM ({PANEL}) {SERIES_WINDOW}, ahead AS (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING))
SELECT *, (mean_after / nullif(mean_before, 0) - 1) / (new_price / old_price - 1) AS elasticity
FROM around WHERE new_price <> old_price"""

EVENT_UPLIFT = f"""
WITH known AS MATERIALIZED (FROM ({PANEL}) WHERE sold IS NOT NULL),
event_rows AS (
    SELECT *, unnest([d - 7, d - 14, d - 21, d - 28]) AS earlier
    FROM (SELECT *, unnest(list_distinct([event_name_1, event_name_2])) AS event_name FROM known)),
compared AS (
    SELECT e.event_name, e.cat_id, e.id, e.d, e.sold, avg(k.sold) AS baseline
    FROM event_rows e JOIN known k ON k.id = e.id AND k.d = e.earlier
    GROUP BY ALL HAVING count(*) = 4)
SELECT event_name, cat_id, count(*) AS n_rows, sum(sold)::BIGINT AS units,
    sum(baseline) AS baseline_units, units / nullif(baseline_units, 0) AS uplift
FROM compared GROUP BY event_name, cat_id"""

BENEFIT_DAY_UPLIFT = f"""
WITH flagged AS (
    SELECT *, CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi
        END = 1 AS benefit
    FROM ({PANEL}) WHERE sold IS NOT NULL AND state_id IN ('CA', 'TX', 'WI'))
SELECT state_id, dept_id, count(*) FILTER (benefit) AS benefit_rows,
    count(*) FILTER (NOT benefit) AS other_rows, avg(sold) FILTER (benefit) AS benefit_mean,
    avg(sold) FILTER (NOT benefit) AS other_mean, benefit_mean / nullif(other_mean, 0) AS uplift
FROM flagged GROUP BY state_id, dept_id"""

EXACT_SELLING_ITEMS = f"""
SELECT level_id, group_key, wm_yr_wk, coalesce(sum(sold), 0)::BIGINT AS units,
    count(DISTINCT item_id) FILTER (sold > 0) AS selling_items
FROM ({expand_levels_sql(PANEL)}) WHERE level_id <= 9 GROUP BY ALL"""
