"""Features and targets for the global, direct and recursive forecasting workflows."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, when

from shelfcast.functions.arrays import SeriesBatch
from shelfcast.functions.calendar import NO_EVENT, date_parts, has_event
from shelfcast.operators.histories import Histories, first_sale, first_sale_position
from shelfcast.operators.selection import all_not_null, sample_predicate
from shelfcast.operators.windows import Difference, Feature, Lag, Rolling
from shelfcast.schema import (
    CUTOFF,
    EVENT_COLUMNS,
    FLAG_COLUMNS,
    HIERARCHY_COLUMNS,
    HORIZON,
    ROW_KEY,
    SERIES_COLUMNS,
)

# Window frames of the global model as (window size, shift). Every shift is at least the horizon,
# so the features for every forecast day are known at the cutoff.
GLOBAL_FRAMES = ((7, 28), (28, 28), (183, 28), (365, 28), (365, 183), (365, 365))
GLOBAL_FEATURES = {
    f"{name}_r{window_size}s{shift}mean": Rolling(column, window_size, shift)
    for name, column in (("sold", "sold"), ("price", "sell_price"))
    for window_size, shift in GLOBAL_FRAMES
}
GLOBAL_CATEGORIES = (
    "dept_id",
    "cat_id",
    "store_id",
    "state_id",
    "weekday",
    "month",
    "year",
)
GLOBAL_NUMBERS = ("sell_price", *GLOBAL_FEATURES)


def direct_feature_set(
    offsets: Sequence[int] = (0, 7, 14),
    mean_windows: Sequence[int] = (3, 7, 14, 28, 56, 182),
    diff_periods: Sequence[int] = (3, 7, 28),
) -> dict[str, Feature]:
    """Define recent sales and price features at each row offset before the forecast origin."""
    features: dict[str, Feature] = {}
    for offset in offsets:
        features[f"sold_previous_{offset}"] = Lag("sold", 1 + offset)
        features |= {
            f"sold_mean_{n}_{offset}": Rolling("sold", n, 1 + offset)
            for n in mean_windows
        }
        features[f"price_previous_{offset}"] = Lag("sell_price", 1 + offset)
        features |= {
            f"price_diff_{n}_{offset}": Difference("sell_price", n, offset)
            for n in diff_periods
        }
    return features


DIRECT_FEATURES = direct_feature_set()
DIRECT_CATEGORIES = (*HIERARCHY_COLUMNS, "weekday", *EVENT_COLUMNS, *FLAG_COLUMNS)
DIRECT_NUMBERS = ("sell_price", *DIRECT_FEATURES)
# The per-horizon models train on the three years before the cutoff.
DIRECT_HISTORY_DAYS = 1096
# Window size, in rows, of the recursive model's rolling means.
MEAN_WINDOW = 28


def recursive_feature_set(
    lags: Sequence[int] = (1, 7), mean_windows: Sequence[int] = (MEAN_WINDOW,)
) -> dict[str, Feature]:
    """Define lagged sales, price differences and rolling means of lagged sales for each lag."""
    return {
        **{f"sold_shift_{lag}": Lag("sold", lag) for lag in lags},
        **{f"price_diff_{lag}": Difference("sell_price", lag) for lag in lags},
        **{
            f"rmean_s{lag}_w{n}": Rolling("sold", n, lag)
            for lag in lags
            for n in mean_windows
        },
    }


RECURSIVE_FEATURES = recursive_feature_set()
RECURSIVE_SALES_FEATURES = {
    n: f for n, f in RECURSIVE_FEATURES.items() if f.column == "sold"
}
RECURSIVE_CATEGORIES = (
    *HIERARCHY_COLUMNS,
    *FLAG_COLUMNS,
    *EVENT_COLUMNS,
    *("week", "wday", "month", "mday", "event_tomorrow"),
)
# The recursive model trains on about 18 months of history.
RECURSIVE_HISTORY_DAYS = 533


def horizon_target_set(column: str, horizon: int = HORIZON) -> dict[str, Feature]:
    """Define `target_<h>` as the value h rows ahead, where `target_0` is the current row."""
    return {f"target_{step}": Lag(column, -step) for step in range(horizon)}


def mask_holdout(histories: Histories, cutoff: int = CUTOFF) -> Histories:
    """Copy `sold` to `target_sold`, then set `sold` to null from the cutoff onward.

    Both columns are cast to double so they can hold forecasts.
    """
    masked = expr(
        f"zip_with(d, sold, (day, units) -> double(if(day < {cutoff}, units, null)))"
    )
    columns = {"target_sold": col("sold").cast("array<double>"), "sold": masked}
    return histories.with_series(histories.series.withColumns(columns))


def trim_pre_launch(histories: Histories) -> Histories:
    """Add `first_sale` and drop the days before it. Series with no sales are not trimmed."""
    with_first_sale = histories.with_series(
        histories.series.withColumn("first_sale", first_sale())
    )
    return with_first_sale.skip(greatest(first_sale_position(), lit(0)))


def training_view(histories: Histories, cutoff: int = CUTOFF) -> Histories:
    """Mask the holdout, then trim pre-launch days. This order avoids leaking holdout launches."""
    return trim_pre_launch(mask_holdout(histories, cutoff))


def day_features(calendar_df: DataFrame) -> DataFrame:
    """Return date parts, flags, null-filled events and same- and next-day event flags per day."""
    date_columns = [part.alias(name) for name, part in date_parts(col("date")).items()]
    days_df = (
        calendar_df.select("d", *date_columns, *EVENT_COLUMNS, *FLAG_COLUMNS)
        .fillna(NO_EVENT, list(EVENT_COLUMNS))
        .withColumn("has_event", has_event(col("event_type_1"), col("event_type_2")))
    )
    pre_event_df = days_df.filter("has_event").selectExpr(
        "d - 1 as d", "1 as event_tomorrow"
    )
    return days_df.join(pre_event_df, "d", "left").fillna(0, ["event_tomorrow"])


def global_feature_rows(histories: Histories) -> DataFrame:
    """Return daily sales and prices with the global model's rolling mean features."""
    return histories.feature_rows(GLOBAL_FEATURES, [*ROW_KEY, "sold", "sell_price"])


def direct_origins(histories: Histories, cutoff: int = CUTOFF) -> DataFrame:
    """Return the cutoff-day row of each series whose price and direct features are all non-null."""
    view = training_view(histories, cutoff)
    keep_columns = [*ROW_KEY, "sell_price"]
    features_df = view.feature_rows(
        DIRECT_FEATURES, keep_columns, range(cutoff, cutoff + 1)
    )
    return features_df.filter(all_not_null(DIRECT_NUMBERS))


def direct_training_rows(
    histories: Histories,
    calendar_df: DataFrame,
    cutoff: int = CUTOFF,
    horizon: int = HORIZON,
) -> DataFrame:
    """Return forecast origins with complete features, a target per horizon step and a `subset`.

    Origins on the cutoff day are labelled 'forecast'. Earlier origins are included only if all
    their targets fall before the cutoff. Of those, the last `horizon` days are labelled 'valid' and
    the rest 'train'.
    """
    targets = horizon_target_set("sold", horizon)
    target_count = Rolling("sold", horizon, 1 - horizon, "count")

    def is_origin(batch: SeriesBatch) -> np.ndarray:
        day = batch.values("d")
        is_eligible = (day == cutoff) | ~np.isnan(target_count.evaluate(batch))
        for feature in (Lag("sell_price", 0), *DIRECT_FEATURES.values()):
            is_eligible &= ~np.isnan(feature.evaluate(batch))
        return is_eligible & (day >= cutoff - DIRECT_HISTORY_DAYS) & (day <= cutoff)

    view = training_view(histories, cutoff)
    keep_columns = [*SERIES_COLUMNS, "d", "sell_price"]
    origins_df = view.shifted_rows(DIRECT_FEATURES | targets, keep_columns, is_origin)
    subset = (
        when(col("d") == cutoff, "forecast")
        .when(col("d") > cutoff - 2 * horizon, "valid")
        .otherwise("train")
    )
    columns = [*ROW_KEY, *DIRECT_CATEGORIES, *DIRECT_NUMBERS, *targets]
    return histories.dated(origins_df, calendar_df).select(
        *columns, subset.alias("subset")
    )


def recursive_feature_rows(
    histories: Histories,
    cutoff: int = CUTOFF,
    id_columns: Sequence[str] = ("id",),
    features: Mapping[str, Feature] = RECURSIVE_FEATURES,
) -> DataFrame:
    """Compute features over the recursive model's training window, ignoring earlier history."""
    days = range(cutoff - RECURSIVE_HISTORY_DAYS, cutoff)
    recent_histories = training_view(histories, cutoff).since(days.start)
    return recent_histories.feature_rows(
        features, [*id_columns, "d", "target_sold"], days
    )


def recursive_training_rows(
    histories: Histories,
    days_df: DataFrame,
    cutoff: int = CUTOFF,
    validation_fraction: float = 0.1,
    seed: int = 42,
    features: Mapping[str, Feature] = RECURSIVE_FEATURES,
) -> DataFrame:
    """Return the recursive model's complete rows, sampled into `subset` 'train' or 'valid'.

    `days_df` is the output of `day_features`. Extra `features` add columns without affecting row
    selection.
    """
    required_columns = [*RECURSIVE_FEATURES, "target_sold"]
    features = {**RECURSIVE_FEATURES, **features}
    features_df = recursive_feature_rows(histories, cutoff, SERIES_COLUMNS, features)
    subset = when(sample_predicate(validation_fraction, seed), "valid").otherwise(
        "train"
    )
    complete_df = histories.dated(
        features_df.filter(all_not_null(required_columns)), days_df
    )
    columns = [*ROW_KEY, *RECURSIVE_CATEGORIES, *features, "target_sold"]
    return complete_df.select(*columns, subset.alias("subset"))


def next_sales_features(histories: Histories) -> DataFrame:
    """Return each series' `last_day` and the recursive sales features for the following day."""
    extended_df = histories.series.selectExpr(
        "id",
        "array_max(d) as last_day",
        "d || array(array_max(d) + 1) as d",
        "sold || array(null) as sold",
    )
    keep_columns = [*ROW_KEY, "last_day"]
    features_df = histories.with_series(extended_df).feature_rows(
        RECURSIVE_SALES_FEATURES, keep_columns
    )
    return features_df.filter("d > last_day").drop("d")
