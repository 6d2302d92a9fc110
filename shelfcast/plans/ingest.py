"""Jobs that ingest CSV data into typed tables and quarantine invalid lines.

A source is either a table of raw lines, such as `price_csv_lines.parquet`, or a directory of CSV
files, such as `price_csv/`. Line 1 of each file is its header. Valid lines are deduplicated by key,
keeping the last line of the file whose name sorts last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.cluster import run_concurrently, stage, estimate_task_count, union_all
from shelfcast.functions.days import day_number
from shelfcast.operators.panel import join_panel
from shelfcast.sources import deliveries
from shelfcast.sources.deliveries import (
    CALENDAR_LAYOUT,
    PRICES_LAYOUT,
    SALES_LAYOUT,
    CsvLayout,
)
from shelfcast.sources.inputs import RetailData
from shelfcast.sources.tables import Workspace

INGESTED_PANEL_TABLE = "delivered_panel"


def ingest_sales_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load wide sales files into a table with one row per series and day."""
    workspace = Workspace(spark, output_dir, rebuild)
    return _CsvSource(RetailData(spark, input_dir), workspace, SALES_LAYOUT).load()


def ingest_calendar_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load calendar files into a table with one row per day label."""
    workspace = Workspace(spark, output_dir, rebuild)
    return _CsvSource(RetailData(spark, input_dir), workspace, CALENDAR_LAYOUT).load()


def ingest_prices_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load price files into a table with one row per store, item and week."""
    workspace = Workspace(spark, output_dir, rebuild)
    return _CsvSource(RetailData(spark, input_dir), workspace, PRICES_LAYOUT).load()


def csv_to_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Load sales, calendar and price files and save their daily panel, skipping completed steps."""
    data = RetailData(spark, input_dir)
    workspace = Workspace(spark, output_dir, rebuild)
    sources = [
        _CsvSource(data, workspace, layout)
        for layout in (SALES_LAYOUT, CALENDAR_LAYOUT, PRICES_LAYOUT)
    ]

    def build_panel() -> DataFrame:
        sales_df, calendar_df, prices_df = run_concurrently(
            spark, *[source.load for source in sources]
        )
        parsed_calendar_df = calendar_df.withColumn("d", day_number(col("d")))
        return join_panel(
            sales_df,
            parsed_calendar_df,
            prices_df,
            estimate_task_count(spark, sources[0].source.size()),
        )

    return workspace.materialize(
        INGESTED_PANEL_TABLE, [source.signature for source in sources], build_panel
    )


def csv_quarantine(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Save every rejected line with its rejection reason: 'header', 'fields' or 'value'."""
    data = RetailData(spark, input_dir)
    workspace = Workspace(spark, output_dir, rebuild)
    sources = [
        _CsvSource(data, workspace, layout)
        for layout in (SALES_LAYOUT, CALENDAR_LAYOUT, PRICES_LAYOUT)
    ]
    return workspace.materialize(
        "quarantine/deliveries",
        [source.signature for source in sources],
        lambda: union_all(
            deliveries.get_rejected_lines(source.check(), source.layout)
            for source in sources
        ),
    )


class _CsvSource:
    """All CSV files of one dataset (sales, calendar or prices) in an input directory."""

    def __init__(self, data: RetailData, workspace: Workspace, layout: CsvLayout):
        self.data = data
        self.workspace = workspace
        self.layout = layout
        self.files = data.root / layout.folder
        self.source = (
            self.files if self.files.exists() else data.locate(layout.line_table)
        )
        self.signature = self.source.signature()

    def check(self) -> DataFrame:
        if self.files.exists():
            lines_df = deliveries.read_lines(self.data.spark, [self.files.path])
        else:
            lines_df = self.data.read(self.layout.line_table)
        return deliveries.validate_lines(lines_df, self.layout)

    def load(self) -> DataFrame:
        """Materialize the typed table. It commits last, so its commit implies the quarantine is saved."""

        def build_table() -> DataFrame:
            validated_df = stage(self.check())
            rejected_df = deliveries.get_rejected_lines(validated_df, self.layout)
            self.workspace.table(f"quarantine/{self.layout.kind}").save(rejected_df)
            num_partitions = estimate_task_count(self.data.spark, self.source.size())
            return deliveries.get_latest_valid_rows(
                validated_df, self.layout, num_partitions
            )

        return self.workspace.materialize(
            f"delivered_{self.layout.kind}", self.signature, build_table
        )
