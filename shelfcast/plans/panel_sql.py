"""DuckDB reference queries for the panel jobs, run against views of the raw tables."""

ID_COLUMNS_SQL = "constant_id, id, item_id, dept_id, cat_id, store_id, state_id"
HOLDOUT_DAYS = range(1914, 1942)

SERIES = f"SELECT 0 AS {ID_COLUMNS_SQL} FROM unit_sales"

LONG_SALES = f"""
SELECT 0 AS {ID_COLUMNS_SQL}, label[3:]::INT AS d, sold
FROM unit_sales UNPIVOT INCLUDE NULLS (sold FOR label IN (COLUMNS('^d_[0-9]+$')))"""


def build_panel_sql(
    sales_sql: str, prices_sql: str = "SELECT DISTINCT * FROM sell_prices"
) -> str:
    """Build SQL that joins long-format sales to the calendar and deduplicated prices."""
    return f"""
    SELECT s.*, c.date::DATE AS date, c.wm_yr_wk, weekday, month, year, event_name_1, event_type_1,
        event_name_2, event_type_2, snap_ca, snap_tx, snap_wi, sell_price
    FROM ({sales_sql}) s
    JOIN retail_calendar c ON c.d = 'd_' || s.d
    JOIN ({prices_sql}) USING (store_id, item_id, wm_yr_wk)"""


PANEL = build_panel_sql(LONG_SALES)

NARROW_TYPES = f"""
WITH ranges AS (
    SELECT column_name, min(x) AS min_value, max(x) AS max_value
    FROM (SELECT COLUMNS('^(constant_id|d|sold|wm_yr_wk|month|year|snap_..|sell_price)$')::DOUBLE
        FROM ({PANEL}))
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT *, CASE
    WHEN column_name = 'sell_price' THEN 'double'
    WHEN min_value IS NULL THEN if(column_name = 'wm_yr_wk', 'bigint', 'int')
    WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
    WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
    ELSE 'bigint' END AS narrow_type
FROM ranges"""

TAIL_DAYS = f"SELECT 0 AS {ID_COLUMNS_SQL}, {', '.join(f'd_{d}' for d in HOLDOUT_DAYS)} FROM unit_sales"

HOLDOUT_WIDE_VIEW = f"""
SELECT {ID_COLUMNS_SQL}, {", ".join(f"max(sold) FILTER (d = {d}) AS d_{d}" for d in HOLDOUT_DAYS)}
FROM ({PANEL}) WHERE d >= 1914 GROUP BY ALL"""

WEEKLY_SALES = f"""
SELECT id, wm_yr_wk, min(s.d) AS first_day, count(sold)::INT AS known_days,
    coalesce(sum(sold), 0)::BIGINT AS units, sell_price, units * sell_price AS revenue
FROM ({LONG_SALES}) s
JOIN retail_calendar c ON c.d = 'd_' || s.d
LEFT JOIN (SELECT DISTINCT * FROM sell_prices) USING (store_id, item_id, wm_yr_wk)
GROUP BY id, wm_yr_wk, sell_price"""

TRAILING_REVENUE = f"""
SELECT {ID_COLUMNS_SQL}, d, sold * sell_price AS revenue
FROM ({PANEL}) WHERE d < 1914 QUALIFY d > max(d) OVER () - 28"""

SERIES_CATALOG = f"""
SELECT {ID_COLUMNS_SQL}, min(d) AS first_day, max(d) AS last_day, count(*) AS panel_rows,
    min(d) FILTER (sold > 0) AS first_sale
FROM ({PANEL}) GROUP BY ALL"""

TRIAL_SLICE = f"SELECT {ID_COLUMNS_SQL}, d, sold, sell_price FROM ({PANEL}) ORDER BY d, id LIMIT 1000000"

INPUT_AUDIT = f"""
WITH sales AS ({LONG_SALES}), prices AS (SELECT DISTINCT * FROM sell_prices)
SELECT 'null_sales_cells' AS check_name, count(*) AS n FROM sales WHERE sold IS NULL
UNION ALL SELECT 'series_never_sold', count(*)
    FROM unit_sales ANTI JOIN (FROM sales WHERE sold > 0) USING (id)
UNION ALL SELECT 'series_without_price', count(*)
    FROM unit_sales ANTI JOIN prices USING (store_id, item_id)
UNION ALL SELECT 'sales_outside_panel', count(*)
    FROM sales ANTI JOIN ({PANEL}) USING (id, d) WHERE sold > 0
UNION ALL SELECT 'repeated_price_rows', count(*) - (SELECT count(*) FROM prices) FROM sell_prices
UNION ALL SELECT 'null_prices', count(*) FROM prices WHERE sell_price IS NULL
UNION ALL SELECT 'prices_of_unknown_series', count(*)
    FROM prices ANTI JOIN unit_sales USING (store_id, item_id)
UNION ALL SELECT 'prices_of_unknown_week', count(*)
    FROM prices ANTI JOIN retail_calendar USING (wm_yr_wk)"""

PANEL_GAPS = f"""
WITH sales AS (SELECT *, min(d) OVER () AS start, max(d) OVER () AS stop FROM ({LONG_SALES})),
lost AS (
    SELECT *, d - row_number() OVER (PARTITION BY id ORDER BY d) AS run
    FROM sales ANTI JOIN ({PANEL}) USING (id, d))
SELECT id, min(d) AS first_day, max(d) AS last_day,
    CASE WHEN min(d) = start AND max(d) = stop THEN 'whole' WHEN min(d) = start THEN 'leading'
        WHEN max(d) = stop THEN 'trailing' ELSE 'inner' END AS gap_kind,
    coalesce(sum(sold), 0)::BIGINT AS units_lost
FROM lost GROUP BY id, run, start, stop"""
