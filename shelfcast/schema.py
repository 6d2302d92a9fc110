"""Column names, the product and location hierarchy, and the default forecast period."""

from collections.abc import Sequence

HIERARCHY_COLUMNS = ("item_id", "dept_id", "cat_id", "store_id", "state_id")
SERIES_COLUMNS = ("id", *HIERARCHY_COLUMNS)
# constant_id is 0 on every row, so the grand total can be aggregated like any other level.
ID_COLUMNS = ("constant_id", *SERIES_COLUMNS)

SERIES_KEY = ("store_id", "item_id")
PRICE_KEY = (*SERIES_KEY, "wm_yr_wk")
ROW_KEY = ("id", "d")
GROUP_KEY = ("level_id", "group_key")

EVENT_COLUMNS = ("event_name_1", "event_type_1", "event_name_2", "event_type_2")
# The calendar column that flags each state's SNAP (food benefit) days.
BENEFIT_FLAGS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
FLAG_COLUMNS = tuple(BENEFIT_FLAGS.values())
CALENDAR_COLUMNS = (
    "date",
    "wm_yr_wk",
    "weekday",
    "month",
    "year",
    *EVENT_COLUMNS,
    *FLAG_COLUMNS,
)
PANEL_COLUMNS = (*ID_COLUMNS, "d", "sold", *CALENDAR_COLUMNS, "sell_price")

# A hierarchy level is defined by one or more grouping columns.
Level = str | Sequence[str]

# The grouping columns of each level, from the grand total down. Level IDs start at 1.
LEVELS: tuple[Level, ...] = (
    ("constant_id",),
    ("state_id",),
    ("store_id",),
    ("cat_id",),
    ("dept_id",),
    ("state_id", "cat_id"),
    ("state_id", "dept_id"),
    ("store_id", "cat_id"),
    ("store_id", "dept_id"),
    ("item_id",),
    ("state_id", "item_id"),
    ("store_id", "item_id"),
)

# The first holdout day and the forecast horizon in days.
CUTOFF = 1914
HORIZON = 28
# Days of history available to each step of a recursive forecast.
LOOK_BACK_DAYS = 36


class InputError(ValueError):
    """Raised when an input table does not have the structure that a job requires."""


def get_level_columns(level: Level) -> tuple[str, ...]:
    """Return the grouping columns of a hierarchy level."""
    return (level,) if isinstance(level, str) else tuple(level)


def require_columns(
    table_name: str, columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    """Raise `InputError` with the table and column names if any required columns are missing."""
    missing = [column for column in required_columns if column not in columns]
    if missing:
        raise InputError(f"{table_name} lacks the column(s) {', '.join(missing)}")
