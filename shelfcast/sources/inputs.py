"""Readers for the raw input tables, each stored as `<name>.parquet` or `<name>.csv`."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.cluster import distinct_values, estimate_task_count
from shelfcast.functions.calendar import parse_date
from shelfcast.functions.days import day_number, days_of
from shelfcast.operators.forecasts import Forecasts
from shelfcast.operators.histories import Histories
from shelfcast.operators.panel import (
    PricedSales,
    last_panel_day,
    panel_rows,
    join_sales_to_prices,
)
from shelfcast.schema import (
    EVENT_COLUMNS,
    FLAG_COLUMNS,
    SERIES_COLUMNS,
    InputError,
    require_columns,
)
from shelfcast.sources.files import Location

_PRICE_COLUMN_TYPES = {
    "store_id": "string",
    "item_id": "string",
    "wm_yr_wk": "bigint",
    "sell_price": "double",
}
_LINE_COLUMN_TYPES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

# Required columns and their data types for each table.
TABLE_COLUMNS = {
    "unit_sales": dict.fromkeys(SERIES_COLUMNS, "string"),
    "retail_calendar": {
        "d": "string",
        "date": "string",
        "wm_yr_wk": "bigint",
        "weekday": "string",
        "month": "int",
        "year": "int",
        **dict.fromkeys(EVENT_COLUMNS, "string"),
        **dict.fromkeys(FLAG_COLUMNS, "int"),
    },
    "sell_prices": _PRICE_COLUMN_TYPES,
    "candidate_forecasts": {"id": "string", "forecaster": "string"},
    "daily_reports": {
        "report_id": "bigint",
        "store_id": "string",
        "item_id": "string",
        "d": "string",
        "sold": "int",
        "reported_at": "timestamp_ntz",
    },
    "price_updates": {
        "update_id": "bigint",
        **_PRICE_COLUMN_TYPES,
        "withdrawn": "boolean",
        "issued_at": "timestamp_ntz",
    },
    "sales_csv_lines": _LINE_COLUMN_TYPES,
    "calendar_csv_lines": _LINE_COLUMN_TYPES,
    "price_csv_lines": _LINE_COLUMN_TYPES,
}
# Data type of the day columns in each wide-format table.
DAY_CELL_TYPES = {"unit_sales": "int", "candidate_forecasts": "double"}
PANEL_TABLES = ("unit_sales", "retail_calendar", "sell_prices")
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "FAILFAST",
    "enforceSchema": False,
}


class RetailData:
    """Lazily loads the tables in an input directory and validates their required columns."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.root = Location(spark, input_dir)

    def locate(self, table: str) -> Location:
        """Return the location of a table's file or directory."""
        for extension in ("parquet", "csv"):
            location = self.root / f"{table}.{extension}"
            if location.exists():
                return location
        raise InputError(
            f"{self.root.path} has neither {table}.parquet nor {table}.csv"
        )

    def signature(self, *tables: str) -> list:
        """Return a signature that changes whenever the given tables' files change."""
        return [self.locate(table).signature() for table in tables]

    def read(self, table: str, files: Sequence[str] = ()) -> DataFrame:
        """Read a table's declared columns (all columns if wide), limited to `files` if given."""
        path = self.locate(table).path
        column_types = TABLE_COLUMNS[table]
        is_csv = path.endswith(".csv")
        paths = list(files) or [path]
        df = self._read_csv(table, paths) if is_csv else self.spark.read.parquet(*paths)
        require_columns(
            table, [name.lower() for name in df.columns], list(column_types)
        )
        if table in DAY_CELL_TYPES:
            return df
        cast_exprs = [
            f"cast({name} as {dtype}) as {name}" for name, dtype in column_types.items()
        ]
        return df.selectExpr(*cast_exprs)

    @cached_property
    def sales(self) -> DataFrame:
        """Unit sales in wide format: one row per series and one column per day."""
        return self.read("unit_sales")

    @cached_property
    def series(self) -> DataFrame:
        """The seven ID columns for each series."""
        return self.sales.selectExpr("0 as constant_id", *SERIES_COLUMNS)

    @cached_property
    def calendar(self) -> DataFrame:
        """One row per day, with `d` parsed as a number and `date` as a date."""
        parsed_columns = {"d": day_number(col("d")), "date": parse_date(col("date"))}
        return self.read("retail_calendar").withColumns(parsed_columns)

    @cached_property
    def calendar_days(self) -> list[int]:
        """The sorted day numbers in the calendar."""
        return distinct_values(self.calendar, "d")

    @cached_property
    def prices(self) -> DataFrame:
        """Raw weekly prices, including duplicates."""
        return self.read("sell_prices")

    @cached_property
    def candidates(self) -> DataFrame:
        """Submitted forecasts in wide format, with one column of forecast units per day."""
        return self.read("candidate_forecasts")

    @cached_property
    def forecasts(self) -> Forecasts:
        """Submitted forecasts for known series, with their hierarchy IDs."""
        return Forecasts.handed_in(self.candidates, self.series)

    @cached_property
    def partitions(self) -> int:
        """The estimated number of partitions needed to process the daily rows."""
        return estimate_task_count(self.spark, self.locate("unit_sales").size())

    def priced_sales(self, first_day: int = 1) -> PricedSales:
        """Join each series' sales from `first_day` onward to its prices."""
        return join_sales_to_prices(
            self.sales, self.calendar, self.prices, self.partitions, first_day
        )

    def histories(self, first_day: int = 1) -> Histories:
        """Return the packed history of each series in the panel from `first_day` onward."""
        return self.priced_sales(first_day).histories()

    def recent_histories(self, cutoff: int, training_days: int) -> Histories:
        """Return `histories` for the last `training_days`, counted from the panel-wide last day."""
        last_day = last_panel_day(self.sales, self.calendar, self.prices, cutoff)
        return self.histories(last_day - training_days + 1)

    def panel(self) -> DataFrame:
        """Return the panel in long format."""
        return panel_rows(self.histories(), self.calendar)

    def _read_csv(self, table: str, paths: list[str]) -> DataFrame:
        """Read CSV files with a schema built from their header. Fail fast on malformed records."""
        header = self.spark.read.csv(paths, **CSV_OPTIONS).columns
        day_dtype = DAY_CELL_TYPES.get(table, "string")
        column_types = {
            name: (
                day_dtype
                if days_of([name])
                else TABLE_COLUMNS[table].get(name.lower(), "string")
            )
            for name in header
        }
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        return self.spark.read.csv(paths, schema, **CSV_OPTIONS)
