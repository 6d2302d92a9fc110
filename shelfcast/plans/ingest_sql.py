"""DuckDB reference queries for the ingestion jobs, run against views of the CSV line tables."""

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'
_DAY_LABEL_PATTERN = "'d_[1-9][0-9]{0,8}'"
_DIGITS_PATTERN = "'[0-9]{1,9}'"
_ID_COLUMNS = ["id", "item_id", "dept_id", "cat_id", "store_id", "state_id"]
_EVENT_COLUMNS = ["event_name_1", "event_type_1", "event_name_2", "event_type_2"]
_NUMERIC_COLUMNS = ["wm_yr_wk", "month", "year", "snap_CA", "snap_TX", "snap_WI"]
_ORDER_BY_LATEST_LINE = "ORDER BY file_name DESC, line_no DESC"


def _build_line_validation_sql(
    table: str, required_columns: list[str], rule: str
) -> str:
    """Build SQL that parses data lines into a field map `f` and sets `reason` on invalid lines."""
    return f"""
    WITH parsed AS (
        SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
            if(x LIKE '"%', replace(x[2:-3], '""', '"'), x[:-2])
            FOR x IN regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},')] END AS fields
        FROM {table}),
    headers AS (
        SELECT file_name, fields AS names FROM parsed
        WHERE line_no = 1 AND list_has_all(fields, {required_columns})
            AND list_unique(fields) = len(fields)),
    named AS (
        SELECT *, if(len(names) = len(fields), map(names, list_resize(fields, len(names))), NULL) f
        FROM parsed LEFT JOIN headers USING (file_name)
        WHERE line_no > 1 AND line_text <> '')
    SELECT file_name, line_no, line_text, f, CASE
        WHEN names IS NULL THEN 'header'
        WHEN f IS NULL THEN 'fields'
        WHEN len([e FOR e IN map_entries(f) IF NOT ({rule})]) > 0 THEN 'value' END AS reason
    FROM named"""


_SALES_LINES = _build_line_validation_sql(
    "sales_csv_lines",
    _ID_COLUMNS,
    f"""CASE WHEN e.key IN {_ID_COLUMNS} THEN e.value <> ''
        WHEN regexp_full_match(e.key, {_DAY_LABEL_PATTERN})
            THEN e.value = '' OR regexp_full_match(e.value, {_DIGITS_PATTERN})
        ELSE true END""",
)
_CALENDAR_LINES = _build_line_validation_sql(
    "calendar_csv_lines",
    ["d", "date", "weekday", *_EVENT_COLUMNS, *_NUMERIC_COLUMNS],
    f"""CASE WHEN e.key = 'd' THEN regexp_full_match(e.value, {_DAY_LABEL_PATTERN})
        WHEN e.key = 'date' THEN len(e.value) = 10
            AND coalesce(try_cast(e.value AS DATE)::VARCHAR = e.value, false)
        WHEN e.key = 'weekday' THEN e.value <> ''
        WHEN e.key IN {_NUMERIC_COLUMNS} THEN regexp_full_match(e.value, {_DIGITS_PATTERN})
        ELSE true END""",
)
_PRICE_LINES = _build_line_validation_sql(
    "price_csv_lines",
    ["store_id", "item_id", "wm_yr_wk", "sell_price"],
    f"""CASE WHEN e.key IN ('store_id', 'item_id') THEN e.value <> ''
        WHEN e.key = 'wm_yr_wk' THEN regexp_full_match(e.value, {_DIGITS_PATTERN})
        WHEN e.key = 'sell_price' THEN regexp_full_match(e.value, '([0-9]{{1,9}}([.][0-9]+)?)?')
        ELSE true END""",
)

INGESTED_SALES = f"""
WITH winners AS (
    SELECT f FROM ({_SALES_LINES}) WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY f['id'] {_ORDER_BY_LATEST_LINE}) = 1),
cells AS (
    SELECT {", ".join(f"f['{name}'] AS {name}" for name in _ID_COLUMNS)}, unnest(map_entries(f)) AS e
    FROM winners)
SELECT 0 AS constant_id, * EXCLUDE (e), e.key[3:]::INT AS d, nullif(e.value, '')::INT AS sold
FROM cells WHERE regexp_full_match(e.key, {_DAY_LABEL_PATTERN})"""

INGESTED_CALENDAR = f"""
SELECT f['d'] AS d, f['date']::DATE AS date, f['wm_yr_wk']::BIGINT AS wm_yr_wk,
    f['weekday'] AS weekday, f['month']::INT AS month, f['year']::INT AS year,
    {", ".join(f"nullif(f['{name}'], '') AS {name}" for name in _EVENT_COLUMNS)},
    f['snap_CA']::INT AS snap_ca, f['snap_TX']::INT AS snap_tx, f['snap_WI']::INT AS snap_wi
FROM ({_CALENDAR_LINES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY d {_ORDER_BY_LATEST_LINE}) = 1"""

LATEST_PRICE_LINES = f"""
SELECT f['store_id'] AS store_id, f['item_id'] AS item_id, f['wm_yr_wk']::BIGINT AS wm_yr_wk,
    nullif(f['sell_price'], '')::DOUBLE AS sell_price, file_name, line_no
FROM ({_PRICE_LINES}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, wm_yr_wk {_ORDER_BY_LATEST_LINE}) = 1"""

INGESTED_PRICES = f"SELECT * EXCLUDE (file_name, line_no) FROM ({LATEST_PRICE_LINES})"

INGESTED_PANEL = f"""
WITH s AS MATERIALIZED ({INGESTED_SALES}), c AS MATERIALIZED ({INGESTED_CALENDAR}),
    p AS MATERIALIZED ({INGESTED_PRICES})
SELECT s.*, c.* EXCLUDE (d), sell_price
FROM s JOIN c ON c.d = 'd_' || s.d JOIN p USING (store_id, item_id, wm_yr_wk)"""

_LINES_BY_KIND = {
    "sales": _SALES_LINES,
    "calendar": _CALENDAR_LINES,
    "prices": _PRICE_LINES,
}
REJECTED_LINES = " UNION ALL ".join(
    f"""SELECT '{kind}' AS file_kind, file_name, line_no, reason, line_text
    FROM ({lines_sql}) WHERE reason IS NOT NULL"""
    for kind, lines_sql in _LINES_BY_KIND.items()
)
