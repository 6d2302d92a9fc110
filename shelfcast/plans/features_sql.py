"""DuckDB reference queries for the feature jobs, with explicit window frames."""

from shelfcast.plans.panel_sql import ID_COLUMNS_SQL, PANEL
from shelfcast.schema import EVENT_COLUMNS, FLAG_COLUMNS, HIERARCHY_COLUMNS, LEVELS

SERIES_WINDOW = "WINDOW w AS (PARTITION BY id ORDER BY d)"
_CATEGORICAL_COLUMNS = (*HIERARCHY_COLUMNS, "weekday", *EVENT_COLUMNS, *FLAG_COLUMNS)
_LEVEL_STATISTICS = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def rolling(function: str, column: str, size: int, shift: int) -> str:
    """Build an aggregate over `size` rows of window `w`, lagged by `shift`. Null if any is missing."""
    frame = f"(w ROWS BETWEEN {shift + size - 1} PRECEDING AND {shift} PRECEDING)"
    is_full = f"count({column}) OVER {frame} = {size}"
    return f"if({is_full}, {function}({column}) OVER {frame}, NULL)::DOUBLE"


def expand_levels_sql(source_sql: str) -> str:
    """Build a query that repeats each row per hierarchy level, adding `level_id` and `group_key`."""
    group_keys = ", ".join(f"concat_ws('/', {', '.join(level)})" for level in LEVELS)
    return f"""
    SELECT *, unnest(range(1, 13))::INT AS level_id, unnest([{group_keys}]) AS group_key FROM ({source_sql})"""


def build_global_features_sql(panel_sql: str) -> str:
    """Build a query for the global model's rolling mean features over the given panel."""
    means = ", ".join(
        f"{rolling('avg', column, size, shift)} AS {name}_r{size}s{shift}mean"
        for name, column in (("sold", "sold"), ("price", "sell_price"))
        for size, shift in (
            (7, 28),
            (28, 28),
            (183, 28),
            (365, 28),
            (365, 183),
            (365, 365),
        )
    )
    return f"SELECT id, d, sold, sell_price, {means} FROM ({panel_sql}) {SERIES_WINDOW}"


def _snap_to_zero_sql(expr: str) -> str:
    return f"if(abs({expr}) < 0.000001, 0, {expr})"


def _build_direct_columns_sql(delta: int) -> str:
    means = [
        f"{rolling('avg', 'sold', n, 1 + delta)} AS sold_mean_{n}_{delta}"
        for n in (3, 7, 14, 28, 56, 182)
    ]
    price_diffs = [
        f"lag(sell_price, {delta}) OVER w - lag(sell_price, {delta + k}) OVER w"
        f" AS price_diff_{k}_{delta}"
        for k in (3, 7, 28)
    ]
    return f"""lag(sold, {1 + delta}) OVER w AS sold_previous_{delta}, {", ".join(means)},
    lag(sell_price, {1 + delta}) OVER w AS price_previous_{delta}, {", ".join(price_diffs)}"""


MASKED_PANEL = f"""
SELECT id, d, if(d < 1914, sold, NULL)::DOUBLE AS sold, sold::DOUBLE AS target_sold, sell_price,
    min(d) FILTER (sold > 0 AND d < 1914) OVER (PARTITION BY id) AS first_sale
FROM ({PANEL}) QUALIFY first_sale IS NULL OR d >= first_sale"""

CALENDAR_FEATURES = f"""
WITH events AS (
    SELECT d[3:]::INT AS d FROM retail_calendar
    WHERE event_type_1 <> 'NaN' OR event_type_2 <> 'NaN')
SELECT id, d, (isodow(date) - 1)::INT AS wday, week(date)::INT AS week, month(date)::INT AS month,
    quarter(date)::INT AS quarter, year(date)::INT AS year, day(date)::INT AS mday,
    {", ".join(f"coalesce({name}, 'NaN') AS {name}" for name in EVENT_COLUMNS)},
    d IN (FROM events) AS has_event, (d + 1 IN (FROM events))::INT AS event_tomorrow,
    sold * sell_price AS revenue
FROM ({PANEL})"""

GLOBAL_FEATURES = build_global_features_sql(PANEL)

DIRECT_FEATURES = f"""
SELECT id, d, sell_price, {", ".join(map(_build_direct_columns_sql, (0, 7, 14)))}
FROM ({MASKED_PANEL}) {SERIES_WINDOW}"""

RECURSIVE_FEATURES = f"""
SELECT id, d, target_sold,
    lag(sold, 1) OVER w AS sold_shift_1, lag(sold, 7) OVER w AS sold_shift_7,
    sell_price - lag(sell_price, 1) OVER w AS price_diff_1,
    sell_price - lag(sell_price, 7) OVER w AS price_diff_7,
    {rolling("avg", "sold", 28, 1)} AS rmean_s1_w28, {rolling("avg", "sold", 28, 7)} AS rmean_s7_w28
FROM ({MASKED_PANEL}) WHERE d BETWEEN 1381 AND 1913 {SERIES_WINDOW}"""

HORIZON_TARGETS = f"""
SELECT id, d, {", ".join(f"lead(target_sold, {h}) OVER w AS target_{h}" for h in range(28))}
FROM ({MASKED_PANEL}) {SERIES_WINDOW}"""

SERIES_ROLLING_STATS = f"""
WITH frames AS (
    SELECT id, d, list(sold::DOUBLE) OVER (w ROWS BETWEEN 55 PRECEDING AND 28 PRECEDING) AS frame
    FROM ({PANEL}) {SERIES_WINDOW}),
complete AS (
    SELECT id, d, if(list_count(frame) = 28, frame, NULL) AS x,
        if(list_min(x) < list_max(x), x, NULL) AS varying
    FROM frames)
SELECT id, d, list_sum(x) AS sold_sum, list_avg(x) AS sold_mean, list_min(x) AS sold_min,
    list_max(x) AS sold_max, list_median(x) AS sold_median, list_var_samp(x) AS sold_var,
    list_stddev_samp(x) AS sold_std, {_snap_to_zero_sql("list_skewness(varying)")} AS sold_skew,
    {_snap_to_zero_sql("list_kurtosis(varying)")} AS sold_kurt
FROM complete"""

DIRECT_TRAINING_SET = f"""
WITH origins AS (SELECT *, lead(d, 27) OVER w AS last_target FROM ({PANEL}) {SERIES_WINDOW}),
numbers AS (
    FROM (FROM ({DIRECT_FEATURES}) JOIN ({HORIZON_TARGETS}) USING (id, d))
    WHERE COLUMNS(*) IS NOT NULL)
SELECT id, d, {", ".join(_CATEGORICAL_COLUMNS)}, numbers.* EXCLUDE (id, d),
    if(d >= 1859, 'valid', 'train') AS subset
FROM numbers JOIN origins USING (id, d) WHERE d >= 818 AND last_target < 1914"""

CATEGORY_CODES = f"""
SELECT id, d, {", ".join(
    f"(dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1)::INT AS {name}_code"
    for name in _CATEGORICAL_COLUMNS
)}
FROM ({PANEL})"""

HIERARCHY_ROLLUP = f"""
SELECT level_id, group_key, d, count(*) AS n_series, coalesce(sum(sold), 0)::BIGINT AS sold,
    coalesce(sum(sell_price), 0) AS price_sum
FROM ({expand_levels_sql(PANEL)}) GROUP BY ALL"""

LEVEL_WINDOW_STATS = f"""
SELECT level_id, group_key, d, {", ".join(
    f"{_snap_to_zero_sql(rolling(function, column, n, 28))} AS {name}_{statistic}_r{n}s28"
    for n in (3, 7, 28)
    for name, column in (("sold", "sold"), ("sell_price", "price_sum"))
    for statistic, function in _LEVEL_STATISTICS.items()
)}
FROM ({HIERARCHY_ROLLUP}) WINDOW w AS (PARTITION BY level_id, group_key ORDER BY d)"""

WINDOW_STATS_TOTAL = f"""
SELECT {ID_COLUMNS_SQL}, d, {", ".join(
    f"{name}_{statistic}_r{n}s28 AS {name}_constant_id_{statistic}_r{n}s28"
    for n in (3, 7, 28)
    for name in ("sold", "sell_price")
    for statistic in _LEVEL_STATISTICS
)}
FROM ({PANEL}) JOIN ({LEVEL_WINDOW_STATS}) USING (d) WHERE level_id = 1"""

WINDOW_STATS_ALL_LEVELS = f"""
SELECT id, d, {", ".join(
    f"max(sold_mean_r{n}s28) FILTER (level_id = {level_id}) AS sold_{'_'.join(level)}_mean_r{n}s28"
    for level_id, level in enumerate(LEVELS, 1)
    for n in (3, 7, 28)
)}
FROM ({expand_levels_sql(PANEL)}) JOIN ({LEVEL_WINDOW_STATS}) USING (level_id, group_key, d) GROUP BY ALL"""
