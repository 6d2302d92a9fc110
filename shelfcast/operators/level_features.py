"""Compute rolling statistics of each hierarchy group's daily sums and join them to the panel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from shelfcast.cluster import BROADCAST_BYTES, salted_join, stage
from shelfcast.functions.arrays import SeriesBatch, to_list_array
from shelfcast.operators.hierarchy import (
    Families,
    family_histories,
    group_histories,
    group_key,
    level_columns,
    single_series_sum_exprs,
)
from shelfcast.operators.histories import Histories
from shelfcast.operators.windows import Feature, Rolling
from shelfcast.schema import GROUP_KEY, HORIZON, LEVELS, Level, get_level_columns

# Groups with more packed series than this are salted across multiple tasks.
SERIES_PER_SALT = 1000
# Delta-encode each group's days: unlike raw days, deltas compress to almost nothing in a shuffle.
DAY_DELTAS_EXPR = "transform(d, (day, i) -> day - nvl(get(d, i - 1), 0)) as steps"


@dataclass(frozen=True)
class LevelWindows:
    """Rolling feature configuration: summed inputs, statistics, hierarchy levels and windows."""

    inputs: Sequence[str] = ("sold", "sell_price")
    statistics: Sequence[str] = ("mean", "std", "min", "max")
    levels: Sequence[Level] = LEVELS
    shift: int = HORIZON
    frames: Sequence[int] = (3, 7, 28)

    def features(self, level: Level = ()) -> dict[str, Rolling]:
        """Build the rolling features, named `<input>_<level>_<statistic>_r<window_size>s<shift>`."""
        return {
            "_".join(
                [
                    column,
                    *get_level_columns(level),
                    statistic,
                    f"r{window_size}s{self.shift}",
                ]
            ): Rolling(column, window_size, self.shift, statistic)
            for window_size in self.frames
            for column in self.inputs
            for statistic in self.statistics
        }


def level_statistics(histories: Histories, windows: LevelWindows) -> DataFrame:
    """Compute each group's features for every day on which it has rows."""
    groups = group_histories(histories, windows.inputs, windows.levels)
    return groups.feature_rows(windows.features(), [*GROUP_KEY, "d"])


def attach_levels(
    histories: Histories, windows: LevelWindows
) -> tuple[Histories, dict[str, Feature]]:
    """Return the series joined to their groups, and the features for the daily group statistics.

    A group link is a struct of the group's packed sums, joined once per series rather than per day.
    Levels within the broadcast limit are broadcast. A family's remaining levels are combined into
    one salted join, so the series are shuffled at most twice. Series in the same coarse groups end
    up adjacent.
    """
    families = Families.of(windows.levels)
    series = histories.series
    broadcast_links = []
    group_bytes = 8 * (1 + len(windows.inputs)) * len(histories.days)
    for family in families.summed:
        groups_df = stage(family_histories(histories, windows.inputs, family))
        group_counts = dict(groups_df.groupBy("level_id").count().collect())
        join_keys = {
            f"key_{level_id}": expr(group_key(level))
            for level_id, level in family.items()
        }
        series = series.withColumns(join_keys)
        shuffle_links = {}
        for level_id, key in zip(family, join_keys):
            link = struct("group_key", expr(DAY_DELTAS_EXPR), *windows.inputs).alias(
                f"level_{level_id}"
            )
            links_df = groups_df.filter(col("level_id") == level_id)
            links_df = links_df.select(col("group_key").alias(key), link)
            if group_counts.get(level_id, 0) * group_bytes <= BROADCAST_BYTES:
                broadcast_links.append((key, links_df))
            else:
                shuffle_links[key] = links_df
        if shuffle_links:
            combined_df = _combine_group_links(
                histories.series.withColumns(join_keys), shuffle_links
            )
            series = salted_join(
                series, combined_df, list(shuffle_links), "id", "left", SERIES_PER_SALT
            )
        elif family is families.coarse and max(group_counts.values(), default=0) > 1:
            series = series.sortWithinPartitions(level_columns(family.values()))
    for key, links_df in broadcast_links:
        series = series.join(broadcast(links_df), key, "left")
    self_link = expr(
        f"struct(id as group_key, d, {', '.join(single_series_sum_exprs(histories, windows.inputs))})"
    )
    series = series.withColumns(
        {f"level_{level_id}": self_link for level_id in families.single}
    )

    day_axis = np.array(histories.days, np.int32)
    features = {
        name: _GroupStatistic(f"level_{level_id}", statistic, day_axis)
        for level_id, level in enumerate(windows.levels, 1)
        for name, statistic in windows.features(level).items()
    }
    return histories.with_series(series), features


def _combine_group_links(
    series: DataFrame, links_by_key: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each distinct join key combination in `series`, with the group link for each key."""
    keys_df = series.select(*links_by_key).distinct()
    keys_df = stage(keys_df.withColumn("bundle", xxhash64(*links_by_key)))
    combined_df = keys_df
    for key, links_df in links_by_key.items():
        level_df = salted_join(
            keys_df, links_df, [key], "bundle", "left", SERIES_PER_SALT
        )
        combined_df = combined_df.join(level_df.hint("merge"), keys_df.columns)
    return combined_df.drop("bundle")


def _cumulative_sums(lists: pa.ListArray) -> pa.ListArray:
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    totals = np.append(0, np.cumsum(lists.flatten().to_numpy()))
    return to_list_array(
        totals[1:] - np.repeat(totals[np.cumsum(lengths) - lengths], lengths), lengths
    )


@dataclass(frozen=True)
class _GroupStatistic:
    """A rolling statistic of the group sums in `column`, aligned to each series' days."""

    column: str
    statistic: Rolling
    axis: np.ndarray

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        groups, positions = series.once(self.column, lambda: self._groups(series))
        return self.statistic.evaluate(groups).take(positions)

    def _groups(self, series: SeriesBatch) -> tuple[SeriesBatch, np.ndarray]:
        """Return the batch's distinct groups and the position of each series entry within them."""
        links = series.columns[self.column]
        group_codes = (
            links.flatten()[0].fill_null("").dictionary_encode().indices.to_numpy()
        )
        distinct_links = links.take(np.unique(group_codes, return_index=True)[1])
        columns = dict(zip(distinct_links.type.names, distinct_links.flatten()))
        if "steps" in columns:
            columns["d"] = _cumulative_sums(columns.pop("steps"))
        lengths = columns["d"].value_lengths().fill_null(0).to_numpy()
        groups = SeriesBatch(lengths, pa.record_batch(columns))
        positions = np.zeros(len(distinct_links) * len(self.axis), np.intp)
        positions[groups.slots(self.axis)] = np.arange(len(groups.owner))
        series_slots = series.once("slots", lambda: series.slots(self.axis))
        return (
            groups,
            positions[
                series_slots
                + (group_codes[series.owner] - series.owner) * len(self.axis)
            ],
        )
