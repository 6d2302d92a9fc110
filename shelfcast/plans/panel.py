"""Jobs that build the daily panel, reshape sales and profile the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, size

from shelfcast.cluster import create_small_dataframe
from shelfcast.functions.measures import revenue
from shelfcast.operators import audit, reshape
from shelfcast.operators.histories import Histories, first_sale
from shelfcast.operators.narrowing import downcast_columns, profile_numeric_columns
from shelfcast.operators.panel import panel_rows
from shelfcast.operators.selection import take_first_rows, time_split
from shelfcast.schema import CUTOFF, HORIZON, ID_COLUMNS
from shelfcast.sources.inputs import PANEL_TABLES, RetailData
from shelfcast.sources.tables import Workspace


def load_or_build_panel(data: RetailData, workspace: Workspace) -> DataFrame:
    """Load the materialized panel, building it if it is missing or its input files changed."""
    return workspace.materialize("panel", data.signature(*PANEL_TABLES), data.panel)


def load_or_build_histories(data: RetailData, workspace: Workspace) -> Histories:
    """Like `load_or_build_panel`, but return the per-series arrays used by the model jobs."""
    input_signature = data.signature(*PANEL_TABLES)
    series_df = workspace.materialize(
        "packed_panel", input_signature, lambda: data.histories().series
    )
    return Histories(series_df, data.calendar_days, data.partitions, is_stored=True)


def base_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Save the panel: sales, calendar and price per series and day, for weeks with a price row."""
    return load_or_build_panel(
        RetailData(spark, input_dir), Workspace(spark, output_dir, rebuild)
    )


def narrow_types(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    narrow_doubles: bool = False,
) -> DataFrame:
    """Downcast the panel to the smallest lossless types, save it and return its numeric ranges."""
    data = RetailData(spark, input_dir)
    panel_df = panel_rows(data.histories().checkpointed(), data.calendar)
    profile = profile_numeric_columns(panel_df, narrow_doubles)
    Workspace(spark, output_dir).table("narrow_panel").save(
        downcast_columns(panel_df, profile)
    )
    return create_small_dataframe(
        spark,
        [
            (name, _to_optional_float(low), _to_optional_float(high), dtype)
            for name, low, high, dtype in profile
        ],
        "column_name string, min_value double, max_value double, narrow_type string",
    )


def melt_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the wide sales table to one row per series and day, keeping nulls."""
    return reshape.melt_sales(RetailData(spark, input_dir).sales)


def tail_days(
    spark: SparkSession, input_dir: str, length: int = HORIZON, keep_ids: bool = True
) -> DataFrame:
    """Select the last `length` day columns of the wide sales table, optionally with ID columns."""
    tail_df = reshape.tail_days(RetailData(spark, input_dir).sales, length, keep_ids)
    return tail_df.selectExpr("0 as constant_id", "*") if keep_ids else tail_df


def holdout_wide_view(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF, horizon: int = HORIZON
) -> DataFrame:
    """Pivot the panel's holdout sales to one column per day, matching the forecast format."""
    holdout_df = RetailData(spark, input_dir).histories(first_day=cutoff).rows()
    return reshape.pivot_days(holdout_df, "sold", range(cutoff, cutoff + horizon))


def weekly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate units and revenue by series and retail week, including weeks without a price."""
    weekly_df = RetailData(spark, input_dir).priced_sales().weekly()
    columns = ["id", "wm_yr_wk", "first_day", "known_days", "units", "sell_price"]
    return weekly_df.select(*columns, revenue("units").alias("revenue"))


def trailing_revenue(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF, days: int = HORIZON
) -> DataFrame:
    """Return daily revenue per series for the panel's last `days` training days."""
    recent_histories = RetailData(spark, input_dir).recent_histories(cutoff, days)
    train_df, _ = time_split(recent_histories.rows(), cutoff)
    return train_df.select(*ID_COLUMNS, "d", revenue().alias("revenue"))


def series_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the panel's series with their hierarchy IDs, day range, row count and first sale."""
    series_df = RetailData(spark, input_dir).histories().series
    return series_df.select(
        *ID_COLUMNS,
        array_min("d").alias("first_day"),
        array_max("d").alias("last_day"),
        size("d").cast("bigint").alias("panel_rows"),
        first_sale().alias("first_sale"),
    )


def trial_slice(
    spark: SparkSession, input_dir: str, rows: int = 1_000_000
) -> DataFrame:
    """Return the panel's first rows by day and ID, as a deterministic subset for trial runs."""
    panel_df = RetailData(spark, input_dir).histories().checkpointed().rows()
    return take_first_rows(
        panel_df.select(*ID_COLUMNS, "d", "sold", "sell_price"), rows
    )


def input_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count data quality issues and unmatched join keys across sales, prices and the calendar."""
    data = RetailData(spark, input_dir)
    return audit.count_quality_issues(data.priced_sales(), data.calendar, data.prices)


def panel_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each series' day ranges that are missing from the panel, and the units sold in them."""
    return audit.find_gaps(RetailData(spark, input_dir).priced_sales())


def _to_optional_float(value: float | None) -> float | None:
    return None if value is None else float(value)
