"""Losslessly downcast numeric columns to the narrowest types that hold their values."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

# Spark's signed integer types and their widths in bits, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}
FLOAT_TYPES = ("float", "double")


class ColumnRange(NamedTuple):
    """A numeric column's minimum and maximum, both None if it contains only nulls."""

    name: str
    least: float | None
    greatest: float | None
    narrow_type: str


def profile_numeric_columns(
    df: DataFrame, narrow_doubles: bool = False
) -> list[ColumnRange]:
    """Profile all numeric columns in one pass.

    With `narrow_doubles`, a double column is assigned the float type if the cast is lossless.
    """
    dtypes = {
        name: dtype
        for name, dtype in df.dtypes
        if dtype in (*INTEGER_BITS, *FLOAT_TYPES)
    }
    if not dtypes:
        return []

    def build_summary_expr(name: str):
        is_candidate = narrow_doubles and dtypes[name] == "double"
        fits_float = (
            f"bool_and(float(`{name}`) = `{name}`)" if is_candidate else "false"
        )
        return expr(f"struct(min(`{name}`), max(`{name}`), {fits_float})")

    summaries = df.agg(*map(build_summary_expr, dtypes)).first()
    return [
        ColumnRange(
            name,
            min_val,
            max_val,
            "float" if fits else _narrowest_type(dtype, min_val, max_val),
        )
        for (name, dtype), (min_val, max_val, fits) in zip(
            dtypes.items(), summaries, strict=True
        )
    ]


def downcast_columns(df: DataFrame, profile: Sequence[ColumnRange]) -> DataFrame:
    """Cast each profiled column to its `narrow_type`."""
    return df.withColumns({c.name: col(c.name).cast(c.narrow_type) for c in profile})


def _narrowest_type(dtype: str, min_val: float | None, max_val: float | None) -> str:
    if dtype not in INTEGER_BITS or min_val is None:
        return dtype
    return next(
        name
        for name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= min_val and max_val < 2 ** (bits - 1)
    )
