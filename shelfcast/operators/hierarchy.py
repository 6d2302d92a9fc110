"""Roll up series to every group in the hierarchy.

Exploding each daily row to twelve levels would multiply the panel by twelve, so the levels are
split into three families. Single-series levels need no aggregation. Item levels are aggregated after
one shuffle of the packed series by item. All others derive from one small table at their finest
grain, such as store by department by day, which each task pre-aggregates before the shuffle.

Daily totals are aggregated in strips (fixed-width buckets of consecutive days), with a column per
day. A group key is then hashed, stored and shuffled once per strip instead of once per day. Packed
totals remain arrays throughout: Spark co-locates a group's rows, and the task sums their arrays.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from shelfcast.cluster import union_all
from shelfcast.functions.sums import sum_consecutive_rows
from shelfcast.operators.histories import Histories
from shelfcast.schema import GROUP_KEY, LEVELS, SERIES_KEY, Level, get_level_columns

STRIP_DAYS = 8


class Families(NamedTuple):
    """Hierarchy levels keyed by id, split into single-series, other item and coarse levels."""

    single: dict[int, Level]
    items: dict[int, Level]
    coarse: dict[int, Level]

    @classmethod
    def of(cls, levels: Sequence[Level]) -> "Families":
        families = cls({}, {}, {})
        for level_id, level in enumerate(levels, 1):
            columns = set(get_level_columns(level))
            if "id" in columns or columns >= set(SERIES_KEY):
                families.single[level_id] = level
            else:
                (families.items if "item_id" in columns else families.coarse)[
                    level_id
                ] = level
        return families

    @property
    def summed(self) -> list[dict[int, Level]]:
        """The non-empty families that require aggregation."""
        return [family for family in (self.items, self.coarse) if family]


def level_columns(levels: Iterable[Level]) -> list[str]:
    """Return the distinct grouping columns across all `levels`."""
    return list(
        dict.fromkeys(column for level in levels for column in get_level_columns(level))
    )


def group_key(level: Level) -> str:
    """Build the SQL expression for a level's group key: its column values joined by slashes."""
    return f"concat_ws('/', {', '.join(f'string({column})' for column in get_level_columns(level))})"


def with_groups(df: DataFrame, levels: Sequence[Level] | Mapping[int, Level] = LEVELS):
    """Explode each row into one row per level, adding `level_id` and `group_key`."""
    indexed_levels = (
        levels.items() if isinstance(levels, Mapping) else enumerate(levels, 1)
    )
    groups_sql = ", ".join(
        f"struct({level_id} as level_id, {group_key(level)} as group_key)"
        for level_id, level in indexed_levels
    )
    return df.selectExpr("*", f"inline(array({groups_sql}))")


def roll_up(
    df: DataFrame,
    measures: Sequence[str],
    levels: Sequence[Level] = LEVELS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum `measures` by the `by` columns and each group of every level. Nulls count as 0."""
    return _sum_by_keys(with_groups(df, levels), [*by, *GROUP_KEY], measures)


def daily_totals(
    histories: Histories, measures: Sequence[str], levels: Sequence[Level] = LEVELS
) -> DataFrame:
    """Return `n_series` and the sum of each measure for every group and day with data."""
    families = Families.of(levels)
    strip_dfs = [
        _family_totals(histories, measures, family) for family in families.summed
    ]
    daily_dfs = [
        df.selectExpr(*GROUP_KEY, f"inline({_strip_array_expr(measures)})")
        for df in strip_dfs
    ]
    if families.single:
        daily_dfs.append(
            histories.with_series(
                _as_single_series_groups(histories, measures, families.single)
            ).rows()
        )
    totals_df = union_all(
        df.select(*GROUP_KEY, "d", "n_series", *measures) for df in daily_dfs
    )
    return totals_df.filter("n_series > 0")


def group_histories(
    histories: Histories, measures: Sequence[str], levels: Sequence[Level] = LEVELS
) -> Histories:
    """Return the same sums as `daily_totals`, packed into arrays with one row per group."""
    families = Families.of(levels)
    family_dfs = [
        family_histories(histories, measures, family) for family in families.summed
    ]
    if families.single:
        family_dfs.append(
            _as_single_series_groups(histories, measures, families.single).drop(
                "n_series"
            )
        )
    return histories.with_series(union_all(family_dfs))


def family_histories(
    histories: Histories, measures: Sequence[str], family: Mapping[int, Level]
) -> DataFrame:
    """Compute the packed rows of `group_histories` for one family that requires aggregation.

    Coarse groups are pre-aggregated before each shuffle, so a task emits at most one row per group.
    """
    day_axis = np.array(histories.days, np.int32)
    num_partitions = histories.partitions
    measure_fields = [
        f"{name} array<{'bigint' if _is_integral(histories, name) else 'double'}>"
        for name in measures
    ]

    def sum_within_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        fields = [
            *map(" ".join, df.select(*keys).dtypes),
            "d array<int>",
            *measure_fields,
        ]
        sorted_df = df.select(*keys, "d", *measures).sortWithinPartitions(*keys)
        return sorted_df.mapInArrow(
            lambda batches: sum_consecutive_rows(batches, keys, measures, day_axis),
            ", ".join(fields),
        )

    def sum_across_partitions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return sum_within_partitions(
            sum_within_partitions(df, keys).repartition(num_partitions, *keys), keys
        )

    grain_columns = level_columns(family.values())
    series_df = histories.series.select(*grain_columns, "d", *measures)
    if "item_id" in grain_columns:
        return sum_within_partitions(
            with_groups(series_df.repartition(num_partitions, "item_id"), family),
            GROUP_KEY,
        )
    base_df = (
        sum_across_partitions(series_df, grain_columns)
        if len(family) > 1
        else series_df
    )
    return sum_across_partitions(with_groups(base_df, family), GROUP_KEY)


def single_series_sum_exprs(histories: Histories, measures: Sequence[str]) -> list[str]:
    """Build SQL expressions that convert a single series' arrays to group sums, with nulls as 0."""
    sum_exprs = []
    for name in measures:
        is_integral = _is_integral(histories, name)
        sum_exprs.append(
            f"transform({name}, value -> nvl(value, {'0L' if is_integral else '0D'})) as {name}"
        )
    return sum_exprs


def _is_integral(histories: Histories, measure: str) -> bool:
    return isinstance(
        histories.series.schema[measure].dataType.elementType, IntegralType
    )


def _as_single_series_groups(
    histories: Histories, measures: Sequence[str], family: Mapping[int, Level]
):
    n_series_sql = "array_repeat(1L, size(d)) as n_series"
    groups_df = with_groups(histories.series, family)
    return groups_df.selectExpr(
        *GROUP_KEY, "d", n_series_sql, *single_series_sum_exprs(histories, measures)
    )


def _family_totals(
    histories: Histories, measures: Sequence[str], family: Mapping[int, Level]
):
    """Sum `n_series` and each measure per group and `strip`, into `<name>_<offset>` columns.

    Item levels include `item_id` in the keys of every aggregation, so only packed rows are shuffled.
    """
    grain_columns = level_columns(family.values())
    series_df = histories.series.select(*grain_columns, "d", *measures)
    partition_keys = {"item_id"} & set(grain_columns)
    if partition_keys:
        series_df = series_df.repartition(histories.partitions, *partition_keys)
    value_exprs = {}
    for offset in range(STRIP_DAYS):
        has_day, index = (
            f"bit_get(held, {offset})",
            f"start + bit_count(held & {(1 << offset) - 1})",
        )
        value_exprs[f"n_series_{offset}"] = has_day
        value_exprs |= {
            f"{name}_{offset}": f"if({has_day} = 1, {name}[{index}], null)"
            for name in measures
        }
    sum_exprs = [expr(f"sum({sql}) as {name}") for name, sql in value_exprs.items()]
    subtotals_df = with_groups(
        _explode_strips(series_df).groupBy(*grain_columns, "strip").agg(*sum_exprs),
        family,
    )
    return _sum_by_keys(
        subtotals_df, [*partition_keys, *GROUP_KEY, "strip"], list(value_exprs)
    )


def _explode_strips(series_df: DataFrame) -> DataFrame:
    """Explode each series into one row per `strip`, with array index `start` and day bitmask `held`.

    An empty series produces a null strip so that its groups are not dropped.
    """
    is_strip_start = f"not (get(d, i - 1) div {STRIP_DAYS} <=> day div {STRIP_DAYS})"
    starts_sql = f"array_compact(transform(d, (day, i) -> if({is_strip_start}, i, null))) as starts"
    strips_df = series_df.selectExpr("*", starts_sql).selectExpr(
        "*", "explode_outer(starts) as start"
    )
    strips_df = strips_df.selectExpr(
        "*", f"d[start] - d[start] % {STRIP_DAYS} as strip"
    )
    offsets = [f"get(d, start + {step}) - strip" for step in range(STRIP_DAYS)]
    bitmask_sql = " | ".join(
        f"if({offset} < {STRIP_DAYS}, shiftleft(1, {offset}), 0)" for offset in offsets
    )
    return strips_df.selectExpr("*", f"{bitmask_sql} as held")


def _strip_array_expr(measures: Sequence[str]) -> str:
    """Build SQL for a strip's sums as an array of per-day structs. `strip` holds its first day."""
    structs = []
    for offset in range(STRIP_DAYS):
        fields_sql = ", ".join(
            f"{name}_{offset} as {name}" for name in ("n_series", *measures)
        )
        structs.append(f"struct(strip + {offset} as d, {fields_sql})")
    return f"array({', '.join(structs)})"


def _sum_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *[expr(f"coalesce(sum({m}), 0) as {m}") for m in measures]
    )
