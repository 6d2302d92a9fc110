"""Jobs that validate, score, compare and export forecasts. `operators.metric` defines the score."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    percentile_approx,
    row_number,
    struct,
    when,
)

from shelfcast.cluster import checkpoint, run_concurrently, union_all
from shelfcast.operators.audit import find_forecast_issues
from shelfcast.operators.forecasts import seasonal_naive, splice_forecasts
from shelfcast.operators.metric import WEIGHT_DAYS, Metric, metrics_at
from shelfcast.schema import CUTOFF, GROUP_KEY, HORIZON, LEVELS, LOOK_BACK_DAYS, Level
from shelfcast.sources.inputs import PANEL_TABLES, RetailData
from shelfcast.sources.submission import submission_rows, write_submission
from shelfcast.sources.tables import Workspace


def load_or_build_metric(
    data: RetailData,
    workspace: Workspace,
    cutoff: int,
    levels: Sequence[Level] = LEVELS,
) -> Metric:
    """Load the materialized metric, building it if missing or its inputs or parameters changed."""

    def build_spec() -> DataFrame:
        return Metric.prepare(data.histories(), cutoff, levels).table()

    input_signature = [data.signature(*PANEL_TABLES), cutoff, levels]
    return Metric.from_table(
        workspace.materialize("metric_spec", input_signature, build_spec)
    )


def forecast_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot submitted forecasts to daily rows with each series' hierarchy IDs."""
    return RetailData(spark, input_dir).forecasts.rows()


def apply_forecast(
    spark: SparkSession,
    input_dir: str,
    cutoff: int = CUTOFF,
    look_back: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Return recent history per forecaster, with holdout sales replaced by forecast values."""
    data = RetailData(spark, input_dir)
    return splice_forecasts(
        data.histories(cutoff - look_back).rows(), data.forecasts, cutoff
    )


def validate_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check forecasts for missing, unknown or duplicate series and null or negative values."""
    data = RetailData(spark, input_dir)
    return find_forecast_issues(data.candidates, data.series)


def submission_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a CSV submission per forecaster, with evaluation and validation IDs for each series."""
    submission_df = submission_rows(
        RetailData(spark, input_dir).candidates, ["forecaster"]
    )
    write_submission(
        Workspace(spark, output_dir),
        "submissions/handed_in",
        submission_df,
        ["forecaster"],
    )
    return submission_df


def revenue_weights(
    spark: SparkSession,
    input_dir: str,
    cutoff: int = CUTOFF,
    levels: Sequence[Level] = LEVELS,
) -> DataFrame:
    """Weight every group by its share of its level's revenue in the last 28 training days."""
    recent_histories = RetailData(spark, input_dir).recent_histories(
        cutoff, WEIGHT_DAYS
    )
    metric = Metric.prepare(recent_histories.checkpointed(), cutoff, levels)
    return metric.specification.select(*GROUP_KEY, "revenue", "weight")


def naive_scale(
    spark: SparkSession,
    input_dir: str,
    cutoff: int = CUTOFF,
    levels: Sequence[Level] = LEVELS,
) -> DataFrame:
    """Compute every group's mean squared day-to-day change in sales since its first sale."""
    metric = _prepare_metric(RetailData(spark, input_dir), cutoff, levels)
    return metric.specification.select(*GROUP_KEY, "first_day", "scale")


def metric_spec(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    levels: Sequence[Level] = LEVELS,
) -> DataFrame:
    """Save scales, weights and holdout actuals, so that later scoring needs no sales history."""
    data = RetailData(spark, input_dir)
    workspace = Workspace(spark, output_dir, rebuild)
    metric = load_or_build_metric(data, workspace, cutoff, levels)
    return metric.specification.select(*GROUP_KEY, "scale", "weight", "actuals")


def score_forecasts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    levels: Sequence[Level] = LEVELS,
) -> DataFrame:
    """Compute WRMSSE per forecaster, reusing the saved metric specification if it is up to date."""
    data = RetailData(spark, input_dir)
    workspace = Workspace(spark, output_dir, rebuild)
    return load_or_build_metric(data, workspace, cutoff, levels).score(data.forecasts)


def forecast_errors(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Compare forecasts with actual sales for every forecaster, group and holdout day."""
    data = RetailData(spark, input_dir)
    # These errors are unscaled, so sales before the cutoff are not needed.
    holdout_histories = data.histories(first_day=cutoff).checkpointed()
    return Metric.prepare(holdout_histories, cutoff).errors(data.forecasts)


def group_rmsse(spark: SparkSession, input_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Compute the root mean squared scaled error (RMSSE) per forecaster and group."""
    data = RetailData(spark, input_dir)
    return _prepare_metric(data, cutoff).group_scores(data.forecasts).drop("weight")


def level_scores(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Break each forecaster's score down by hierarchy level."""
    data = RetailData(spark, input_dir)
    return _prepare_metric(data, cutoff).level_scores(data.forecasts)


def top_error_groups(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF, places: int = 10
) -> DataFrame:
    """Return the top `places` groups by weighted RMSSE for each forecaster and level."""
    data = RetailData(spark, input_dir)
    level_window = Window.partitionBy("forecaster", "level_id")
    rank_window = level_window.orderBy(desc("contribution"), "group_key")
    return (
        _prepare_metric(data, cutoff)
        .group_scores(data.forecasts)
        .filter("weight > 0 and rmsse > 0")
        .withColumn("contribution", col("weight") * col("rmsse"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "forecaster",
            "level_id",
            "place",
            "group_key",
            "weight",
            "rmsse",
            "contribution",
        )
    )


def error_by_horizon(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Compute RMSE, MAE and bias by forecaster, level and forecast horizon."""
    horizon = (col("d") - cutoff + 1).alias("horizon")
    grouped_errors = forecast_errors(spark, input_dir, cutoff).groupBy(
        "forecaster", "level_id", horizon
    )
    return grouped_errors.agg(
        expr("sqrt(avg(error * error)) as rmse"),
        expr("avg(abs(error)) as mae"),
        expr("avg(forecast - actual) as bias"),
    )


def approx_error_quantiles(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Compute approximate p50, p90 and p99 absolute errors per forecaster and level."""
    return (
        forecast_errors(spark, input_dir, cutoff)
        .groupBy("forecaster", "level_id")
        .agg(
            count("*").alias("n_values"),
            percentile_approx(F.abs("error"), [0.5, 0.9, 0.99]).alias("q"),
        )
        .selectExpr(
            "forecaster", "level_id", "n_values", "q[0] p50", "q[1] p90", "q[2] p99"
        )
    )


def lag28_level_scores(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Score the seasonal naive benchmark (28-day lag) at every level."""
    histories = RetailData(spark, input_dir).histories().checkpointed()
    metric = Metric.prepare(histories, cutoff)
    scores_df = metric.scorecard(seasonal_naive(histories, metric.days))
    return scores_df.select("level_id", "score", "wrmsse")


def rolling_origin_backtest(
    spark: SparkSession, input_dir: str, last_cutoff: int = CUTOFF, periods: int = 4
) -> DataFrame:
    """Score the benchmark forecast on successive 28-day periods, each with its own metric."""
    histories = RetailData(spark, input_dir).histories().checkpointed()
    cutoffs = [last_cutoff - HORIZON * offset for offset in reversed(range(periods))]
    benchmark = seasonal_naive(histories, range(cutoffs[0], last_cutoff + HORIZON))
    metrics_by_cutoff, wide_df = run_concurrently(
        spark,
        lambda: metrics_at(histories, cutoffs, HORIZON),
        lambda: checkpoint(benchmark.wide),
    )
    return union_all(
        metric.scorecard(replace(benchmark, wide=wide_df)).select(
            lit(cutoff).alias("cutoff"), "level_id", "score", "wrmsse"
        )
        for cutoff, metric in metrics_by_cutoff.items()
    )


def blended_forecast_score(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF
) -> DataFrame:
    """Average the submitted forecasts and compare the blend with the best forecaster per level."""
    data = RetailData(spark, input_dir)
    # Make the name longer than any forecaster's to avoid a collision.
    blend_name = f"blend of {max(data.forecasts.forecasters, key=len, default='')}"
    all_forecasts = data.forecasts.joined_by(data.forecasts.blend(blend_name))
    scores_df = _prepare_metric(data, cutoff).level_scores(all_forecasts)
    is_blend = col("forecaster") == blend_name
    comparison_df = scores_df.groupBy("level_id").agg(
        F.max(when(is_blend, col("score"))).alias("blend_score"),
        F.min(when(~is_blend, struct("score", "forecaster"))).alias("best"),
    )
    return comparison_df.selectExpr(
        "level_id",
        "blend_score",
        "best.forecaster as best_forecaster",
        "best.score as best_score",
    )


def _prepare_metric(
    data: RetailData, cutoff: int, levels: Sequence[Level] = LEVELS
) -> Metric:
    return Metric.prepare(data.histories().checkpointed(), cutoff, levels)
