"""Streaming jobs that maintain tables from store sales reports and corrections."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from shelfcast.cluster import distinct_values, stage
from shelfcast.functions.days import day_label
from shelfcast.operators import feeds
from shelfcast.operators.features import RECURSIVE_SALES_FEATURES, next_sales_features
from shelfcast.operators.feeds import REPORT_ORDER
from shelfcast.operators.forecasts import Forecasts
from shelfcast.operators.hierarchy import roll_up
from shelfcast.operators.hierarchy import roll_up
from shelfcast.operators.histories import Histories
from shelfcast.operators.reshape import melt_days, require_days, tail_days
from shelfcast.operators.selection import filter_day_range, build_pushdown_filter
from shelfcast.plans.scoring import load_or_build_metric
from shelfcast.schema import GROUP_KEY, HORIZON, ROW_KEY, SERIES_COLUMNS
from shelfcast.streaming.runner import StreamJob

# A report is late if it is submitted at least this many days after the sales date.
LATE_AFTER_DAYS = 2


def stream_current_sales(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest sales value and a version count for each series and day."""
    job = StreamJob(
        spark, "current_sales", input_dir, output_dir, files_per_batch, interval
    )
    table = job.workspace.table("sales", ROW_KEY, sorted_by="d")
    seen_ids_table = job.workspace.table("seen", ["report_id"], sorted_by="d")

    def merge_versions(df: DataFrame) -> DataFrame:
        latest_report = F.max(struct(*REPORT_ORDER, "sold")).alias("newest")
        daily_df = df.groupBy(*ROW_KEY).agg(
            latest_report, F.sum("versions").alias("versions")
        )
        return daily_df.select(*ROW_KEY, "newest.*", "versions")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        new_reports_df = seen_ids_table.absent(job.intake.valid_reports(batch_df))
        versions_df = new_reports_df.selectExpr(
            *ROW_KEY, *REPORT_ORDER, "sold", "1L as versions"
        )
        table.merge(versions_df, merge_versions, change_id)
        seen_ids_table.apply(new_reports_df.select("report_id", "d"))

    sales_df = job.run(job.feed("daily_reports"), process_batch, table)
    return sales_df.select(*ROW_KEY, "sold", "report_id", "versions")


def stream_level_totals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain daily totals of the current reports for each group in the hierarchy.

    Each batch applies deltas to the totals, adding new values and retracting superseded ones.
    """
    job = StreamJob(
        spark, "level_totals", input_dir, output_dir, files_per_batch, interval
    )
    table = job.workspace.table("totals", [*GROUP_KEY, "d"], sorted_by="d")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        incoming_df = job.intake.valid_reports(batch_df)
        previous_df = job.intake.reports.lookup(incoming_df)
        current_df = feeds.current_reports(incoming_df.unionByName(previous_df))
        deltas_df = current_df.withColumn("n_series", lit(1)).unionByName(
            previous_df.withColumns({"n_series": lit(-1), "sold": -col("sold")})
        )
        table.merge(
            roll_up(deltas_df, ["n_series", "sold"], by=["d"]),
            _make_sum_aggregator(table.key),
            change_id,
        )
        job.intake.reports.apply(current_df)

    return job.run(job.feed("daily_reports"), process_batch, table)


def stream_series_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the sales features needed for the next forecast of each series with reports."""
    job = StreamJob(
        spark, "series_features", input_dir, output_dir, files_per_batch, interval
    )
    table = job.workspace.table("features", ["id"])
    # Reports never delete a day, so history older than the longest lookback is never needed.
    max_lookback = max(feature.reach for feature in RECURSIVE_SALES_FEATURES.values())
    recent_sales_df = melt_days(tail_days(job.data.sales, max_lookback), ["id"], "sold")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        affected_ids_df = job.intake.take_reports(batch_df).select("id")
        reports_df = job.intake.reports.read().select(*ROW_KEY, "sold", *REPORT_ORDER)
        sales_df = reports_df.unionByName(
            recent_sales_df, allowMissingColumns=True
        ).join(affected_ids_df, "id", "semi")
        current_df = feeds.current_reports(sales_df)
        histories = Histories.from_rows(
            current_df, ["sold"], ["id"], job.data.calendar_days
        )
        table.apply(next_sales_features(histories))

    return job.run(job.feed("daily_reports"), process_batch, table)


def stream_forecast_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score a 28-day seasonal naive forecast as reports arrive for days after the sales history."""
    job = StreamJob(
        spark, "forecast_monitor", input_dir, output_dir, files_per_batch, interval
    )
    data = job.data
    table = job.workspace.table("scores")
    history_days = require_days(data.sales)
    cutoff = history_days[-1] + 1
    week_filter = build_pushdown_filter(
        filter_day_range(data.calendar, cutoff, cutoff + HORIZON - 1), "wm_yr_wk"
    )
    metric = load_or_build_metric(data, job.workspace, cutoff)
    source_by_target = {
        day_label(day + HORIZON): day_label(day) for day in history_days[-HORIZON:]
    }
    forecast_exprs = [
        f"{source} as {target}" for target, source in source_by_target.items()
    ]
    wide_df = data.sales.selectExpr(
        "'benchmark' as forecaster",
        "0 as constant_id",
        *SERIES_COLUMNS,
        *forecast_exprs,
    )
    benchmark = Forecasts(
        stage(roll_up(wide_df, list(source_by_target), by=["forecaster"])),
        ["benchmark"],
    )

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        job.intake.take_reports(batch_df)
        actuals_df = filter_day_range(
            job.intake.reports.read().filter(week_filter), cutoff, cutoff + HORIZON - 1
        )
        reported_days = distinct_values(actuals_df, "d")
        scores_df = metric.against(actuals_df, reported_days).level_scores(benchmark)
        score_expr = "score" if reported_days else "double(null) as score"
        table.save(
            scores_df.selectExpr(
                "level_id", f"{len(reported_days)} as n_days", score_expr
            )
        )

    return job.run(job.feed("daily_reports"), process_batch, table)


def stream_report_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count delivered, distinct, rejected and late reports by store and report date."""
    job = StreamJob(
        spark, "report_health", input_dir, output_dir, files_per_batch, interval
    )
    table = job.workspace.table(
        "counts", ["store_id", "report_date"], sorted_by="report_date"
    )
    seen_ids_table = job.workspace.table("seen", ["report_id"], sorted_by="report_date")

    def process_batch(batch_df: DataFrame, change_id: str) -> None:
        validated_df = stage(
            feeds.check_reports(batch_df, job.data.series, job.data.calendar)
        )
        validated_df = validated_df.withColumn(
            "report_date", col("reported_at").cast("date")
        )
        new_reports_df = seen_ids_table.absent(validated_df)
        report_counts_df = new_reports_df.selectExpr(
            *table.key,
            "1 as reports",
            "int(reason is not null) as rejected",
            f"int(reason is null and datediff(report_date, date) >= {LATE_AFTER_DAYS}) as late",
        )
        delivery_counts_df = validated_df.select(*table.key, "deliveries")
        counts_df = delivery_counts_df.unionByName(
            report_counts_df, allowMissingColumns=True
        )
        table.merge(counts_df, _make_sum_aggregator(table.key), change_id)
        seen_ids_table.apply(new_reports_df.select("report_id", "report_date"))

    return job.run(job.feed("daily_reports"), process_batch, table)


def _make_sum_aggregator(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that groups by `key` and sums all other columns."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        value_columns = [name for name in df.columns if name not in key]
        return df.groupBy(*key).agg(
            *[expr(f"coalesce(sum({c}), 0) as {c}") for c in value_columns]
        )

    return sum_by_key
