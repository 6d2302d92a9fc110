"""Streaming jobs that maintain tables from the price feeds."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.cluster import run_concurrently, distinct_values, stage, union_all
from shelfcast.functions.measures import revenue
from shelfcast.operators.feeds import prices_after
from shelfcast.operators.selection import get_latest_records, build_pushdown_filter
from shelfcast.schema import PRICE_KEY, ROW_KEY
from shelfcast.sources import deliveries
from shelfcast.sources.deliveries import LINE_ORDER, PRICES_LAYOUT
from shelfcast.streaming.runner import StreamJob


def stream_priced_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain current sales with their prices and revenue as reports and price updates arrive.

    A change in either feed recomputes the rows for the affected series and week. A late-arriving
    price therefore inserts or reprices rows, and a withdrawal deletes them.
    """
    job = StreamJob(
        spark, "priced_sales", input_dir, output_dir, files_per_batch, interval
    )
    intake = job.intake
    table = job.workspace.table("priced_sales", ROW_KEY)
    report_stream = job.feed("daily_reports")
    update_stream = job.feed("price_updates")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        reports_df = batch_df.filter("report_id is not null").select(
            report_stream.columns
        )
        updates_df = batch_df.filter("update_id is not null").select(
            update_stream.columns
        )
        valid_dfs = run_concurrently(
            spark,
            lambda: intake.take_reports(reports_df),
            lambda: intake.take_updates(updates_df),
        )
        affected_keys_df = union_all(
            df.select(*PRICE_KEY) for df in valid_dfs
        ).distinct()
        base_prices_df = job.data.prices.filter(
            build_pushdown_filter(affected_keys_df, "wm_yr_wk")
        )
        base_prices_df = base_prices_df.join(affected_keys_df, list(PRICE_KEY), "semi")
        prices_df = prices_after(
            base_prices_df, intake.updates.lookup(affected_keys_df)
        ).selectExpr("*", "true priced")
        joined_df = intake.reports.lookup(affected_keys_df, PRICE_KEY).join(
            prices_df, list(PRICE_KEY), "left"
        )
        priced_df = joined_df.filter("priced").select(
            *ROW_KEY, "wm_yr_wk", "sold", "sell_price", revenue().alias("revenue")
        )
        table.apply(priced_df, deletes=joined_df.filter("priced is null"))

    return job.run(
        report_stream.unionByName(update_stream, allowMissingColumns=True),
        process_batch,
        table,
    )


def stream_price_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest price CSV files. The name that sorts last takes precedence, in any arrival order."""
    job = StreamJob(
        spark, "price_files", input_dir, output_dir, files_per_batch, interval
    )
    table = job.workspace.table("prices", PRICE_KEY, sorted_by="wm_yr_wk")
    quarantine_table = job.workspace.table("quarantine/prices", LINE_ORDER)
    landing_dir = job.data.root / PRICES_LAYOUT.folder
    has_landing_dir = landing_dir.exists()

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        lines_df = (
            deliveries.read_lines(spark, distinct_values(batch_df, "path"))
            if has_landing_dir
            else batch_df
        )
        validated_df = stage(deliveries.validate_lines(lines_df, PRICES_LAYOUT))
        accepted_df = deliveries.get_accepted_lines(validated_df)
        run_concurrently(
            spark,
            lambda: quarantine_table.apply(
                deliveries.get_rejected_lines(validated_df, PRICES_LAYOUT)
            ),
            lambda: table.merge(
                accepted_df, lambda df: get_latest_records(df, PRICE_KEY, LINE_ORDER)
            ),
        )

    stream = (
        job.arriving_files(landing_dir.path)
        if has_landing_dir
        else job.feed(PRICES_LAYOUT.line_table)
    )
    return job.run(stream, process_batch, table).select(
        *PRICE_KEY, "sell_price", *LINE_ORDER
    )
