"""End-to-end jobs that turn the raw tables into a trained model, forecast, score and submission.

They cache the panel, the metric and the models in the output directory, and write
`reports/<name>/learning_curves`, `reports/<name>/importance` and `submissions/<name>`.

`settings` overrides `Boosting` hyperparameters, and `panel` names a saved panel; see `ForecastRun`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, lit, sequence

from shelfcast.cluster import run_concurrently, create_small_dataframe
from shelfcast.models.effects import expected_sales, fit_effects
from shelfcast.models.rules import blended_demand_expressions, smoothed_demand
from shelfcast.models.workflows import (
    GLOBAL_SETTINGS,
    RECURSIVE_SETTINGS,
    day_by_day,
    one_day_inputs,
    saved_one_day_model,
)
from shelfcast.operators import features
from shelfcast.operators.feeds import prices_after
from shelfcast.operators.histories import Histories
from shelfcast.operators.level_features import LevelWindows
from shelfcast.operators.panel import extend_histories
from shelfcast.operators.reconciliation import reconcile, weekday_medians
from shelfcast.operators.recursion import (
    Predictor,
    forecast_directly,
    forecast_recursively,
)
from shelfcast.operators.reshape import require_days
from shelfcast.operators.selection import (
    build_pushdown_filter,
    filter_calendar_days,
    time_split,
)
from shelfcast.operators.windows import DAYS_PER_WEEK
from shelfcast.plans import ingest, maintenance
from shelfcast.plans.forecast_run import ForecastRun, Settings
from shelfcast.schema import (
    CUTOFF,
    HORIZON,
    ID_COLUMNS,
    LOOK_BACK_DAYS,
    ROW_KEY,
    SERIES_KEY,
    InputError,
)
from shelfcast.sources.inputs import RetailData
from shelfcast.sources.intake import Intake
from shelfcast.sources.tables import Workspace

TUNING_CANDIDATES = tuple(
    {"name": name, "mean_window": window, **asdict(settings)}
    for name, settings in {
        "global": GLOBAL_SETTINGS,
        "recursive": RECURSIVE_SETTINGS,
    }.items()
    for window in (7, 28)
)


def global_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Forecast the holdout with one squared-loss model for all series."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    return run.scored("global", run.workflows.global_forecast)


def hierarchy_feature_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Forecast the holdout with the global model plus rolling sales means at every hierarchy level."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    level_means = LevelWindows(inputs=["sold"], statistics=["mean"])
    return run.scored(
        "hierarchy", lambda: run.workflows.global_forecast("hierarchy", level_means)
    )


def direct_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Forecast the holdout with a Poisson model per horizon. Reruns reuse completed horizons."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    return run.scored("direct", run.workflows.direct_forecast)


def recursive_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
    mean_window: int = features.MEAN_WINDOW,
) -> DataFrame:
    """Forecast the holdout recursively with one Poisson model, feeding back each day's forecast."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    workflows = replace(run.workflows, mean_window=mean_window)
    return run.scored("recursive", workflows.recursive_forecast)


def segment_forecast_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
    segment: str = "cat_id",
) -> DataFrame:
    """Forecast recursively with a model per segment. Reruns reuse completed segments."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    return run.scored(
        f"by_{segment}", lambda: run.workflows.segment_forecast(segment), [segment]
    )


def next_day_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Forecast each holdout day from the preceding actuals, using the saved one-day-ahead model.

    The model is trained only if `rebuild` is set or no saved model's data ends before the cutoff.
    """
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    workflows = run.workflows
    model = saved_one_day_model(run.workspace, cutoff) or workflows.recursive_model()
    forecast_df = day_by_day(
        model, workflows.histories, workflows.calendar, workflows.days, feed_back=False
    )
    return run.with_actuals(forecast_df).select(*ROW_KEY, "sold", "forecast")


def refresh_and_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoff: int = CUTOFF,
    settings: Settings = None,
) -> DataFrame:
    """Refresh the saved panel, then forecast each priced day after the stored sales one day ahead.

    The recursive model is loaded from `model_dir`, which defaults to the output directory. If it is
    missing, it is trained on the original tables before `cutoff`; the feeds never change it. Days
    with no sales report are also forecast, but are skipped when computing features for later days.
    """
    data = RetailData(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    model_store = Workspace(spark, model_dir or workspace.root.path)
    intake = Intake(data, workspace)
    days = range(require_days(data.sales)[-1] + 1, data.calendar_days[-1] + 1)

    def train_model():
        run = ForecastRun(
            spark, input_dir, model_store.root.path, False, cutoff, settings
        )
        return run.workflows.recursive_model()

    model, panel = run_concurrently(
        spark,
        lambda: saved_one_day_model(model_store, days.start) or train_model(),
        lambda: maintenance.refresh_panel(spark, input_dir, workspace.root.path),
    )

    def build_forecasts() -> DataFrame:
        feature_cols, look_back = one_day_inputs(model)
        new_days_df = filter_calendar_days(data.calendar, days).select("d", "wm_yr_wk")
        week_filter = build_pushdown_filter(new_days_df, "wm_yr_wk")
        prices_df = prices_after(
            data.prices.filter(week_filter), intake.updates.read().filter(week_filter)
        )
        priced_days_df = prices_df.join(data.series, list(SERIES_KEY)).join(
            broadcast(new_days_df), "wm_yr_wk"
        )
        recent_df = panel.filter(col("d") >= days.start - look_back)
        columns = [*ID_COLUMNS, "d", "sell_price"]
        unreported_df = priced_days_df.join(
            recent_df.select(*ROW_KEY), list(ROW_KEY), "anti"
        )
        combined_df = recent_df.selectExpr(
            *columns, "sold", "0 as provisional"
        ).unionByName(
            unreported_df.selectExpr(*columns, "int(null) as sold", "1 as provisional")
        )
        value_cols = ["sold", "sell_price", "provisional"]
        history = Histories.from_rows(
            combined_df, value_cols, days=data.calendar_days
        ).checkpointed()
        forecast_df = day_by_day(model, history, data.calendar, days, feed_back=False)
        joined_df = history.since(days.start).rows().join(forecast_df, list(ROW_KEY))
        return joined_df.select(
            *ROW_KEY, "sold", "sell_price", *feature_cols, "forecast"
        )

    sources = [
        workspace.table("refreshed_panel").head(),
        model_store.table("models/recursive").head(),
    ]
    return workspace.materialize("forecasts/new_days", sources, build_forecasts)


def csv_to_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int | None = None,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Ingest CSV files into a saved panel, then produce a global forecast, score and submission.

    The holdout defaults to the panel's last 28 days. If `panel` is given, ingestion is skipped.
    """
    output_dir = Workspace(spark, output_dir).root.path
    if panel is None:
        ingest.csv_to_panel(spark, input_dir, output_dir, rebuild)
        panel = ingest.INGESTED_PANEL_TABLE
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    return run.scored(panel, lambda: run.workflows.global_forecast(panel))


def forecast_future_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    settings: Settings = None,
) -> DataFrame:
    """Train the global model on all history and forecast the priced days of the next four weeks."""
    data = RetailData(spark, input_dir)
    cutoff = require_days(data.sales)[-1] + 1
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings)
    observed = run.workflows.histories
    days = run.workflows.days
    histories = extend_histories(
        observed, days, data.series, data.calendar, data.prices
    ).checkpointed()
    run.workflows = replace(run.workflows, histories=histories)
    forecast_df = run.publish(
        "future", run.workflows.global_forecast("future", refit=True)
    )
    return forecast_df.select(*ROW_KEY, "sell_price", "forecast")


def tune_model_settings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    candidates: Sequence[Mapping] = TUNING_CANDIDATES,
    panel: str | None = None,
) -> DataFrame:
    """Rank one-day-ahead models by validation RMSE on the last 28 training days and save the best.

    Each candidate has a `name`, a `mean_window` and any overrides of the recursive model's `Boosting`
    fields. The best model is saved as `models/tuned`, and all learning curves in `reports/tuning`.
    """
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, panel=panel)
    base_workflows = replace(run.workflows, side_by_side=len(candidates))

    def run_trial(name: str, mean_window: int, **settings) -> tuple:
        workflows = replace(base_workflows, settings=settings, mean_window=mean_window)
        model = workflows.recursive_model(
            f"tuning/{name}_{mean_window}", valid_from=cutoff - HORIZON
        )
        (fit,) = model.fits.values()
        if not fit.subset_sizes[1]:
            raise InputError(
                f"no complete row to validate on in the days before {cutoff}"
            )
        best_round = len(fit.booster.trees)
        row = (
            name,
            mean_window,
            *fit.subset_sizes,
            best_round,
            len(fit.curve) - 1,
            fit.curve[best_round][1],
        )
        return row, f"{name}_{mean_window}", model

    trials = run_concurrently(
        spark, *[partial(run_trial, **candidate) for candidate in candidates]
    )
    rows, names, models = zip(
        *sorted(trials, key=lambda trial: (trial[0][-1], *trial[0][:2]))
    )
    run.report("tuning", dict(zip(names, models)))
    run.workspace.branch("models/tuned", f"models/tuning/{names[0]}", key=())
    return create_small_dataframe(
        spark,
        [(*row, rank) for rank, row in enumerate(rows, 1)],
        "settings string, mean_window int, train_rows bigint, valid_rows bigint, best_round int,"
        " last_round int, valid_rmse double, place int",
    )


def reconcile_forecasts(
    spark: SparkSession, input_dir: str, cutoff: int = CUTOFF, weeks: int = 4
) -> DataFrame:
    """Forecast every group from its weekday medians, then reconcile across hierarchy levels.

    The base forecast repeats weekly, so one week is reconciled and repeated over the horizon.
    """
    histories = (
        RetailData(spark, input_dir)
        .histories(cutoff - weeks * DAYS_PER_WEEK)
        .checkpointed()
    )
    week_df = reconcile(weekday_medians(histories, cutoff, weeks), histories.series)
    last_day = lit(cutoff + HORIZON - 1)
    return week_df.withColumn("d", explode(sequence("d", last_day, lit(DAYS_PER_WEEK))))


def learning_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Return the global model's training and validation error for each boosting round."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    (model,) = run.workflows.global_forecast().models.values()
    return model.learning_curves().drop("label")


def top_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
    places: int = 50,
) -> DataFrame:
    """Rank the recursive model's features by their share of the total split gain."""
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    importance_df = run.workflows.recursive_model().importance()
    return importance_df.filter(col("place") <= places).select(
        "feature", "gain_share", "place"
    )


def compare_workflows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    cutoff: int = CUTOFF,
    settings: Settings = None,
    panel: str | None = None,
) -> DataFrame:
    """Run the three workflows on one panel, rank them by WRMSSE and submit the best.

    `rmse` covers only the rows each workflow forecast; the direct workflow forecasts fewer rows.
    """
    run = ForecastRun(spark, input_dir, output_dir, rebuild, cutoff, settings, panel)
    workflows = replace(run.workflows, side_by_side=3)
    forecasts = dict(
        zip(
            ("global", "direct", "recursive"),
            run_concurrently(
                spark,
                lambda: run.publish("global", workflows.global_forecast()),
                lambda: run.publish("direct", workflows.direct_forecast()),
                lambda: run.publish("recursive", workflows.recursive_forecast()),
            ),
        )
    )
    scores = run.scores(forecasts)
    ranking = sorted(forecasts, key=lambda name: (scores[name], name))
    run.submit("best", forecasts[ranking[0]])
    metric_exprs = ["count(*)", "sqrt(avg(pow(sold - forecast, 2)))"]
    return create_small_dataframe(
        spark,
        [
            (
                name,
                scores[name],
                *forecasts[name].selectExpr(*metric_exprs).first(),
                rank,
                rank == 1,
            )
            for rank, name in enumerate(ranking, 1)
        ],
        "workflow string, wrmsse double, n_forecasts bigint, rmse double,"
        " place int, is_best boolean",
    )


def recursive_forecast_fixed(
    spark: SparkSession,
    input_dir: str,
    cutoff: int = CUTOFF,
    horizon: int = HORIZON,
    look_back: int = LOOK_BACK_DAYS,
    predictor: Predictor = smoothed_demand,
) -> DataFrame:
    """Apply a given one-day-ahead predictor recursively, feeding each forecast back as sales."""
    history = features.training_view(RetailData(spark, input_dir).histories(), cutoff)
    days = range(cutoff, cutoff + horizon)
    forecast_df = forecast_recursively(
        history, predictor, features.RECURSIVE_FEATURES, days, look_back
    )
    return forecast_df.select(*ROW_KEY, "forecast")


def direct_forecast_fixed(
    spark: SparkSession,
    input_dir: str,
    cutoff: int = CUTOFF,
    predictors: Sequence[str] = blended_demand_expressions(),
) -> DataFrame:
    """Forecast every day from the cutoff day's features, with an SQL expression per horizon."""
    origins = features.direct_origins(RetailData(spark, input_dir).histories(), cutoff)
    return forecast_directly(origins, predictors)


def poisson_effects_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: int = CUTOFF,
) -> DataFrame:
    """Fit sales as a product of series, weekday, month and year factors, and forecast with them."""
    data = RetailData(spark, input_dir)
    histories = data.histories().checkpointed()
    train_df, holdout_df = time_split(
        histories.dated(histories.rows(), data.calendar), cutoff
    )
    effects = fit_effects(train_df)
    workspace = Workspace(spark, output_dir)
    convergence = (effects.rounds, effects.converged)
    report_df = create_small_dataframe(
        spark, [convergence], "rounds int, converged boolean"
    )
    factors_df, _ = run_concurrently(
        spark,
        lambda: workspace.table("models/effects").save(effects.factors),
        lambda: workspace.table("reports/effects").save(report_df),
    )
    return expected_sales(holdout_df, factors_df).select(*ROW_KEY, "forecast")
