"""DuckDB reference queries for the forecasts that require no training."""

from shelfcast.plans.features_sql import DIRECT_FEATURES

FADING_DEMAND_FORECAST = f"""
WITH origins AS (FROM ({DIRECT_FEATURES}) WHERE d = 1914 AND COLUMNS(*) IS NOT NULL)
SELECT id, (d + h)::INT AS d, ((28 - h) * sold_mean_7_0 + h * sold_mean_182_0) / 28 AS forecast
FROM (SELECT *, unnest(range(28)) AS h FROM origins)"""
