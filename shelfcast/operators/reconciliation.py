"""Hierarchical forecast reconciliation by weighted least squares.

Series values x minimise the sum over all groups of (sum of x - base forecast)^2 / group size if and
only if, for each series, its groups' means of x add up to their base forecasts per series. Taking a
level's group means is a projection, so with a single-series level this system's eigenvalues lie
between 1 and the number of levels. Chebyshev iteration therefore solves it in a few dozen rounds of
grouped means, a count known in advance, without building a matrix. Each iteration shuffles and
materializes one row per series, with columns for each day.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    median,
    struct,
    when,
    xxhash64,
)

from shelfcast.cluster import distinct_values, lookup_join, stage
from shelfcast.operators.hierarchy import Families, level_columns, roll_up, with_groups
from shelfcast.operators.histories import Histories
from shelfcast.operators.windows import DAYS_PER_WEEK
from shelfcast.schema import GROUP_KEY, LEVELS, Level, get_level_columns


def weekday_medians(
    histories: Histories, cutoff: int, weeks: int, levels: Sequence[Level] = LEVELS
) -> DataFrame:
    """Return each group's recent weekday medians as `base_forecast` for the week from `cutoff`.

    Days with no rows or no sales count as 0.
    """
    first_day = cutoff - weeks * DAYS_PER_WEEK
    recent_df = histories.between(first_day, cutoff - 1).series
    df = recent_df.selectExpr(
        *level_columns(levels), "map_from_arrays(d, sold) as cells"
    )
    df = df.selectExpr("*", f"explode(sequence({first_day}, {cutoff - 1})) as d")
    totals_df = roll_up(
        df.selectExpr("*", "cells[d] as sold"), ["sold"], levels, by=["d"]
    )
    forecast_day = (cutoff + (col("d") - first_day) % DAYS_PER_WEEK).alias("d")
    return totals_df.groupBy(*GROUP_KEY, forecast_day).agg(
        median("sold").alias("base_forecast")
    )


def reconcile(
    base: DataFrame,
    series: DataFrame,
    levels: Sequence[Level] = LEVELS,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add `n_series` and the reconciled `forecast` to the `base_forecast` of each group and day `d`.

    Every group's forecast is within `tolerance` of the exact solution.
    """
    families, base = Families.of(levels), stage(base)
    if not families.single or not families.summed:
        raise ValueError("reconciling needs a level of single series and one above it")
    id_cols = level_columns(["id", *levels])
    members_df = with_groups(stage(series.select(id_cols)), levels)
    sized_df = stage(
        base.join(
            members_df.groupBy(*GROUP_KEY).agg(count("*").alias("n")), [*GROUP_KEY]
        )
    )
    days = distinct_values(base.dropna(subset="d"), "d") or [None]
    slots = range(len(days))
    share = col("base_forecast") / col("n")
    shares = [
        F.sum(when(col("d") == days[n], share)).alias(f"share_{n}") for n in slots
    ]
    shares = stage(sized_df.groupBy(*GROUP_KEY).agg(*shares))
    targets = lookup_join(members_df, shares, GROUP_KEY, "id").groupBy(*id_cols)
    targets = targets.agg(*[F.sum(f"share_{n}").alias(f"target_{n}") for n in slots])
    static_cols = [*level_columns(levels), *[f"target_{n}" for n in slots]]
    init_exprs = [
        f"0 * target_{n} as {name}_{n}" for name in ("forecast", "step") for n in slots
    ]
    state_df = stage(targets.selectExpr(*static_cols, *init_exprs))
    num_groups = (
        state_df.select(level_columns(families.coarse.values())).distinct().count()
    )

    eig_min = len(families.single)
    eig_max = len(levels)
    centre = (eig_max + eig_min) / 2
    radius = (eig_max - eig_min) / 2
    error_bounds = [
        f"nvl(sqrt(count(target_{n}) * sum(target_{n} * target_{n})), 0)" for n in slots
    ]
    error_reduction = max(
        max(state_df.selectExpr(*error_bounds).first()) / tolerance, 1
    )
    momentum = 0.0
    step_size = 1 / centre
    ratio = radius / centre
    for _ in range(
        math.ceil(math.acosh(error_reduction) / math.acosh(centre / radius))
    ):
        updates = []
        for n in slots:
            step = f"{momentum}D * step_{n} + {step_size}D * (target_{n} - means_{n})"
            updates += [
                f"forecast_{n} + ({step}) as forecast_{n}",
                f"{step} as step_{n}",
            ]
        state_df = stage(
            _with_level_means(state_df, families, slots, num_groups).selectExpr(
                *static_cols, *updates
            )
        )
        prev_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        momentum = prev_ratio * ratio
        step_size = 2 * ratio / radius
    day_structs = [
        struct(lit(days[n]).alias("d"), expr(f"forecast_{n} as forecast"))
        for n in slots
    ]
    solution_df = state_df.select(*level_columns(levels), inline(array(*day_structs)))
    reconciled_df = sized_df.join(
        roll_up(solution_df, ["forecast"], levels, by=["d"]), [*GROUP_KEY, "d"]
    )
    return reconciled_df.selectExpr(
        *GROUP_KEY, "d", "n as n_series", "base_forecast", "forecast"
    )


def _with_level_means(
    state_df: DataFrame, families: Families, slots: range, cells: int
) -> DataFrame:
    """Add `means_<slot>`: that day's mean forecast in the row's group, summed over all levels.

    `cells` is the number of finest-grain groups that the coarse levels are aggregated from.
    """
    terms = [[f"{len(families.single)} * forecast_{n}"] for n in slots]
    if families.coarse:
        coarse_levels = list(families.coarse.values())
        series_hash = xxhash64(*level_columns(families.single.values()))
        means_df = _coarse_means(state_df, coarse_levels, slots)
        state_df = state_df.withColumn("series", series_hash)
        state_df = lookup_join(
            state_df, means_df, level_columns(coarse_levels), "series", table_rows=cells
        )
        terms = [[*terms[n], f"coarse_{n}"] for n in slots]
    if families.items:
        state_df = state_df.repartition("item_id")
        partition_keys = [
            ", ".join(get_level_columns(level)) for level in families.items.values()
        ]
        for n in slots:
            terms[n] += [
                f"avg(forecast_{n}) over (partition by {key})" for key in partition_keys
            ]
    return state_df.selectExpr(
        "*", *[f"{' + '.join(terms[n])} as means_{n}" for n in slots]
    )


def _coarse_means(
    state_df: DataFrame, levels: Sequence[Level], slots: range
) -> DataFrame:
    """Return `coarse_<slot>`, the sum of the levels' group mean forecasts, at their finest grain."""
    grain_cols = level_columns(levels)
    sum_exprs = [
        f"struct({n} as slot, sum(forecast_{n}) as total, count(forecast_{n}) as n)"
        for n in slots
    ]
    totals_df = state_df.groupBy(grain_cols).agg(
        expr(f"array({', '.join(sum_exprs)}) as days")
    )
    daily_df = totals_df.select(*grain_cols, inline("days")).repartition("slot")
    windows = [
        f"over (partition by slot, {', '.join(get_level_columns(level))})"
        for level in levels
    ]
    means_expr = " + ".join(
        f"sum(total) {window} / sum(n) {window}" for window in windows
    )
    pivot_cols = [
        expr(f"max(if(slot = {n}, means, null)) as coarse_{n}") for n in slots
    ]
    return (
        daily_df.selectExpr(*grain_cols, "slot", f"{means_expr} as means")
        .groupBy(grain_cols)
        .agg(*pivot_cols)
    )
