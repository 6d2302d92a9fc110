"""A multiplicative count model: expected sales are a series' level times calendar factors.

The Poisson maximum-likelihood estimate is computed by iterative proportional fitting. The input is
aggregated once to one row per series, holding its total sales and its day count per calendar cell
(a combination of calendar column values). Each pass over these rows updates the series levels and
returns the exposure per cell, which is used to update the calendar factors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, col, count, expr, lit, when

from shelfcast.cluster import checkpoint, collect_bounded, create_small_dataframe
from shelfcast.functions.days import array_literal

CALENDAR_FACTORS = ("weekday", "month", "year")
# Number of driver-side iterations that rescale the calendar factors between Spark passes.
FITTING_ITERATIONS = 50


@dataclass(frozen=True)
class Effects:
    """Fit result. `factors` has `column_name`, `value` and `factor` for `id` and calendar columns."""

    factors: DataFrame
    rounds: int
    converged: bool


def fit_effects(
    df: DataFrame,
    columns: Sequence[str] = CALENDAR_FACTORS,
    tolerance: float = 1e-10,
    max_rounds: int = 500,
) -> Effects:
    """Fit on rows with non-null sales until cell factors converge within relative `tolerance`."""
    spark = df.sparkSession
    df = df.filter("sold is not null").select("id", "sold", *columns)
    totals_df = df.groupBy(*columns).agg(F.sum("sold").alias("units"))
    cells = sorted(collect_bounded(totals_df, "calendar cells"))
    units = np.array([cell.units for cell in cells], float)
    encodings = [
        np.unique([cell[name] for cell in cells], return_inverse=True)
        for name in columns
    ]
    categories, codes = zip(*encodings)

    cell_index_df = create_small_dataframe(
        spark,
        [(*cell[:-1], index) for index, cell in enumerate(cells)],
        f"{df.select(*columns).schema.toDDL()}, cell int",
    )
    series_df = checkpoint(
        df.join(broadcast(cell_index_df), list(columns))
        .groupBy("id", "cell")
        .agg(count("*").alias("days"), F.sum("sold").alias("units"))
        .groupBy("id")
        .agg(
            F.sum("units").alias("units"),
            expr("collect_list(struct(cell, days)) as cells"),
        )
    )

    factors = [np.ones(len(values)) for values in categories]
    cell_factors = np.ones(len(cells))
    rounds = 0
    converged = not units.any()
    while not converged and rounds < max_rounds:
        _rescale_calendar_factors(
            factors, codes, units, _exposure(series_df, cell_factors)
        )
        previous = cell_factors
        cell_factors = _cell_factors(factors, codes)
        converged = bool(np.allclose(cell_factors, previous, rtol=tolerance, atol=0))
        rounds += 1

    levels_df = series_df.select(lit("id"), "id", _series_level(cell_factors))
    calendar_factors_df = create_small_dataframe(
        spark,
        [
            (name, str(value), factor)
            for name, values, fitted in zip(columns, categories, factors, strict=True)
            for value, factor in zip(values, fitted * units.any(), strict=True)
        ],
        "column_name string, value string, factor double",
    )
    return Effects(calendar_factors_df.union(levels_df), rounds, converged)


def expected_sales(
    df: DataFrame, factors_df: DataFrame, columns: Sequence[str] = CALENDAR_FACTORS
) -> DataFrame:
    """Add `forecast`, the product of a row's factors, or null if any factor was not fitted."""
    joined_df = df
    for name in (*columns, "id"):
        lookup_df = factors_df.filter(col("column_name") == name).select(
            col("value").try_cast(df.schema[name].dataType).alias(name),
            col("factor").alias(f"{name}_factor"),
        )
        joined_df = joined_df.join(
            lookup_df if name == "id" else broadcast(lookup_df), name, "left"
        )
    forecast = prod(col(f"{name}_factor") for name in (*columns, "id"))
    return joined_df.select(*df.columns, forecast.alias("forecast"))


def _series_level(cell_factors: np.ndarray) -> Column:
    """Return the level at which a series' expected total equals its observed total."""
    lookup = array_literal(cell_factors.tolist(), "array<double>")
    exposure = aggregate(
        "cells", lit(0.0), lambda acc, x: acc + x["days"] * lookup[x["cell"]]
    )
    return when(col("units") > 0, col("units") / exposure).otherwise(0.0)


def _exposure(series_df: DataFrame, cell_factors: np.ndarray) -> np.ndarray:
    """Return the sum of series levels per calendar cell, weighted by day count."""
    levels_df = series_df.select(_series_level(cell_factors).alias("level"), "cells")
    by_cell = levels_df.selectExpr("level", "inline(cells)").groupBy("cell")
    exposure_df = by_cell.agg(expr("sum(level * days)"))
    return np.array([total for _, total in sorted(exposure_df.collect())])


def _cell_factors(
    factors: Sequence[np.ndarray], codes: Sequence[np.ndarray]
) -> np.ndarray:
    return prod(factor[indices] for factor, indices in zip(factors, codes, strict=True))


def _rescale_calendar_factors(
    factors: list, codes: Sequence, units: np.ndarray, exposure: np.ndarray
) -> None:
    """Iteratively rescale each calendar factor in place to match expected to observed totals."""
    for _ in range(FITTING_ITERATIONS):
        for factor, indices in zip(factors, codes, strict=True):
            expected = np.bincount(indices, exposure * _cell_factors(factors, codes))
            factor *= np.bincount(indices, units) / np.where(expected > 0, expected, 1)
