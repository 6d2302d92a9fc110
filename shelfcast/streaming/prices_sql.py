"""DuckDB reference query for the streaming priced sales table after both feeds are processed."""

from shelfcast.plans.maintenance_sql import CURRENT_REPORTS, MERGED_PRICES

PRICED_SALES = f"""
SELECT id, d, wm_yr_wk, sold, sell_price, sold * sell_price AS revenue
FROM ({CURRENT_REPORTS}) JOIN ({MERGED_PRICES}) USING (store_id, item_id, wm_yr_wk)"""
