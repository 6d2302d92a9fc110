"""The daily panel: one row per series and priced day, with its calendar fields and price.

Wide sales are joined to weekly prices while each series is still a single row. Daily rows are
exploded only after the join, so they are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.cluster import broadcast_if_small, create_small_dataframe
from shelfcast.functions.days import array_literal, day_label, int_array_literal
from shelfcast.operators.histories import Histories, pack_runs
from shelfcast.operators.reshape import (
    split_into_day_strips,
    assert_unique_day,
    require_days,
)
from shelfcast.operators.selection import filter_calendar_days
from shelfcast.schema import (
    ID_COLUMNS,
    PANEL_COLUMNS,
    PRICE_KEY,
    SERIES_COLUMNS,
    SERIES_KEY,
)

MASK_BITS = 64
RUN_FIELDS = "first int, last int, sell_price double"
PRICED_SLOTS = "flatten(transform(priced, run -> sequence(run.first, run.last)))"


@dataclass(frozen=True)
class PricedSales:
    """Daily sales for every series, including days without a price.

    `series` holds the id columns, `cells` (sales ordered by `days`) and `priced`: the `first` and
    `last` index and the `sell_price` of each run of days with a price row. `in_panel` indicates
    whether a series has any priced day, even before `days`. `weeks` maps calendar days to weeks.
    """

    series: DataFrame
    days: Sequence[int]
    weeks: Mapping[int, int]
    partitions: int

    def with_priced_slots(self) -> DataFrame:
        """Return the series with `slots`, the indices of the `cells` that belong to the panel."""
        return self.series.withColumn("slots", expr(PRICED_SLOTS))

    def histories(self) -> Histories:
        """Return the panel in packed form. Series without gaps are extracted with a single slice."""
        prices_expr = "transform(priced, run -> array_repeat(run.sell_price, run.last - run.first + 1))"
        priced_df = self.series.filter("in_panel").selectExpr(
            "*", f"flatten({prices_expr}) as sell_price"
        )
        first = expr("get(priced, 0).first")
        length = size("sell_price")
        is_contiguous = expr("get(priced, size(priced) - 1).last") - first + 1 == length

        def select_priced_days(values: Column) -> Column:
            gathered = transform(expr(PRICED_SLOTS), lambda slot: values[slot])
            return when(is_contiguous, F.slice(values, first + 1, length)).otherwise(
                gathered
            )

        packed_df = priced_df.select(
            *ID_COLUMNS,
            select_priced_days(int_array_literal(self.days)).alias("d"),
            select_priced_days(col("cells")).alias("sold"),
            "sell_price",
        )
        return Histories(packed_df, sorted(self.weeks), self.partitions)

    def weekly(self) -> DataFrame:
        """Return sales, price and the `in_panel` flag per series and calendar week."""
        weeks = {}
        for slot, day in enumerate(self.days):
            if day in self.weeks:
                week = {"wm_yr_wk": self.weeks[day], "first_day": day, "slots": []}
                weeks.setdefault(week["wm_yr_wk"], week)["slots"].append(slot)
        weeks_schema = "array<struct<wm_yr_wk bigint, first_day int, slots array<int>>>"
        weekly_df = self.series.selectExpr(
            *ID_COLUMNS,
            "cells",
            "map_from_arrays(priced.first, priced.sell_price) as prices",
        ).select("*", inline(array_literal(list(weeks.values()), weeks_schema)))
        return weekly_df.selectExpr(
            *ID_COLUMNS,
            "wm_yr_wk",
            "first_day",
            "size(filter(slots, slot -> cells[slot] is not null)) as known_days",
            "aggregate(slots, 0L, (units, slot) -> units + coalesce(cells[slot], 0)) as units",
            "prices[slots[0]] as sell_price",
            "map_contains_key(prices, slots[0]) as in_panel",
        )


def join_sales_to_prices(
    sales: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    partitions: int,
    first_day: int = 1,
) -> PricedSales:
    """Join wide sales to their prices. Day columns before `first_day` are pruned from the scan.

    Duplicate rows for a series, or conflicting prices for one of its weeks, fail the job.
    """
    days = require_days(sales, first_day)
    calendar_rows = (
        filter_calendar_days(calendar, require_days(sales))
        .select("d", "wm_yr_wk")
        .collect()
    )
    week_by_day = {day: week for day, week in calendar_rows if day >= first_day}
    earlier_weeks = {week for day, week in calendar_rows if day < first_day}
    packed_df = (
        split_into_day_strips(sales, SERIES_COLUMNS, days)
        .repartition(partitions, *SERIES_KEY)
        .groupBy(*SERIES_COLUMNS)
        .agg(
            expr(
                "flatten(sort_array(collect_list(struct(strip, cells))).cells) as cells"
            ),
            expr("count_if(strip = 0) as copies"),
        )
    )
    runs_df = _priced_runs(
        prices, [week_by_day.get(day) for day in days], earlier_weeks, partitions
    )
    is_unique = expr(
        "copies = 1 and size(array_distinct(priced.first)) <=> size(priced)"
    )
    # Avoid broadcasting either side: both are far larger in memory than their file sizes suggest.
    series = (
        packed_df.join(runs_df.hint("merge"), list(SERIES_KEY), "left")
        .filter(assert_unique_day(is_unique, ["id"]))
        .selectExpr(
            "0 as constant_id",
            *SERIES_COLUMNS,
            "cells",
            "nvl(priced, array()) as priced",
            "priced is not null as in_panel",
        )
    )
    return PricedSales(series, days, week_by_day, partitions)


def last_panel_day(
    sales: DataFrame, calendar: DataFrame, prices: DataFrame, before_day: int
) -> int:
    """Return the last panel day before `before_day`, or 0 if none, without reading sales values."""
    matched_prices_df = prices.join(sales.select(*SERIES_KEY), list(SERIES_KEY), "semi")
    days_df = filter_calendar_days(
        calendar, [day for day in require_days(sales) if day < before_day]
    )
    priced_days_df = days_df.join(
        matched_prices_df.select("wm_yr_wk").distinct(), "wm_yr_wk"
    )
    return priced_days_df.agg(F.max("d")).first()[0] or 0


def panel_rows(histories: Histories, calendar: DataFrame) -> DataFrame:
    """Return the panel in long format."""
    return histories.dated(histories.rows(), calendar).selectExpr(*PANEL_COLUMNS)


def extend_histories(
    histories: Histories,
    days: range,
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
) -> Histories:
    """Append the future `days` that have a price to all `series`, including those with no history."""
    null_sales_df = series.selectExpr(
        "*", *[f"int(null) as {day_label(day)}" for day in days]
    )
    future = join_sales_to_prices(
        null_sales_df, calendar, prices, histories.partitions
    ).histories()
    past_df = histories.series.alias("past")
    future_df = future.series.alias("coming")
    joined_df = past_df.join(future_df.hint("merge"), list(ID_COLUMNS), "full")
    concat_exprs = [
        f"nvl(past.{name}, array()) || nvl(coming.{name}, array()) as {name}"
        for name in future.arrays
    ]
    packed_df = joined_df.selectExpr(*ID_COLUMNS, *concat_exprs).repartition(
        histories.partitions, "id"
    )
    return Histories(packed_df, sorted({*histories.days, *days}), histories.partitions)


def join_panel(
    sales: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    partitions: int | None = None,
) -> DataFrame:
    """Build the panel from long-format sales. `prices` must have one row per key.

    Pass `partitions` if the sales are clustered by series. They are then joined to prices in packed
    form across that many partitions, which avoids shuffling the daily rows.
    """
    days_df = broadcast_if_small(calendar)
    if partitions is None or days_df is calendar:
        return (
            sales.join(days_df, "d")
            .join(prices, list(PRICE_KEY))
            .selectExpr(*PANEL_COLUMNS)
        )
    weekly_prices_df = (
        prices.join(days_df, "wm_yr_wk", "semi")
        .repartition(partitions, *SERIES_KEY)
        .groupBy(*SERIES_KEY)
        .agg(collect_list(struct("wm_yr_wk", "sell_price")).alias("listed"))
        .selectExpr(
            *SERIES_KEY, "listed.wm_yr_wk as weeks", "listed.sell_price as prices"
        )
    )
    return (
        pack_runs(sales, ID_COLUMNS, ["d", "sold"])
        .repartition(partitions, *SERIES_KEY)
        .join(weekly_prices_df.hint("merge"), list(SERIES_KEY))
        .selectExpr(*ID_COLUMNS, "weeks", "prices", "inline(arrays_zip(d, sold))")
        .join(days_df, "d")
        .filter("array_contains(weeks, wm_yr_wk)")
        .withColumn(
            "sell_price", expr("get(prices, int(array_position(weeks, wm_yr_wk)) - 1)")
        )
        .selectExpr(*PANEL_COLUMNS)
    )


def _priced_runs(
    prices: DataFrame,
    week_by_slot: Sequence[int | None],
    earlier_weeks: set[int],
    partitions: int,
) -> DataFrame:
    """Compute `priced` per store and item: the runs of day indices whose week has a price row.

    Prices usually stay constant for many weeks, so their rows, including duplicates, are aggregated
    before the shuffle into one bitmask per 64 runs. Prices in `earlier_weeks` share a final mask
    that has no runs.
    """
    runs = []
    for week, week_slots in groupby(range(len(week_by_slot)), week_by_slot.__getitem__):
        slots = list(week_slots)
        word, bit = divmod(len(runs), MASK_BITS)
        runs.append(
            {
                "week": week,
                "word": word,
                "bit": bit,
                "first": slots[0],
                "last": slots[-1],
            }
        )
    runs_by_word = [*batched(runs, MASK_BITS), ()]
    bit_positions = [(run["week"], run["word"], run["bit"]) for run in runs]
    bit_positions += [(week, len(runs_by_word) - 1, 0) for week in earlier_weeks]
    bits_df = create_small_dataframe(
        prices.sparkSession, bit_positions, "wm_yr_wk bigint, word int, bit int"
    )
    masks_df = (
        prices.join(broadcast(bits_df), "wm_yr_wk")
        .groupBy(*SERIES_KEY, "sell_price", "word")
        .agg(expr("bit_or(shiftleft(1L, bit)) as mask"))
    )
    run_lookup = array_literal(
        runs_by_word, "array<array<struct<bit int, first int, last int>>>"
    )
    matched_runs = F.filter(
        run_lookup[col("word")], lambda run: bit_get("mask", run["bit"]) == 1
    )
    priced_runs = transform(
        matched_runs, lambda run: struct(run["first"], run["last"], "sell_price")
    )
    sorted_runs = sort_array(flatten(collect_list(priced_runs)))
    by_series = masks_df.repartition(partitions, *SERIES_KEY).groupBy(*SERIES_KEY)
    return by_series.agg(
        sorted_runs.cast(f"array<struct<{RUN_FIELDS}>>").alias("priced")
    )
