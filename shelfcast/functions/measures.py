"""Revenue and scaled error metrics. Arrays hold one value per day, sorted by day."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)


def revenue(units_col: str = "sold") -> Column:
    """Multiply units by price, returning null if either is null."""
    return col(units_col) * col("sell_price")


def mean_squared_difference(left: Column, right: Column) -> Column:
    """Return the mean squared difference of two equal-length arrays, or null if they are empty."""
    differences = zip_with(left, right, lambda a, b: (a - b).cast("double"))
    sum_sq = aggregate(differences, lit(0.0), lambda acc, x: acc + x * x)
    return try_divide(sum_sq, size(left))


def scaled_error(mse: Column, scale: Column) -> Column:
    """Return `sqrt(mse / scale)`: infinity for an error on a constant history, null for 0 / 0."""
    return when((scale == 0) & (mse > 0), float("inf")).otherwise(
        sqrt(try_divide(mse, scale))
    )
