"""Lag, difference and rolling window features over a time series.

Offsets are row-based, so missing days are skipped, and a feature is null unless all of its input
values exist. `reach` is the lookback, in rows, to the earliest of those values. A feature with an
`unshifted` form equals that form lagged by `shift` rows.
"""

from dataclasses import dataclass, replace
from typing import Protocol

import numpy as np

from shelfcast.functions.arrays import STATISTICS, SeriesBatch

DAYS_PER_WEEK = 7


class Feature(Protocol):
    """A value for every day of a series, computed from one of its columns."""

    column: str

    def evaluate(self, series: SeriesBatch) -> np.ndarray: ...


@dataclass(frozen=True)
class Lag:
    """The value lagged by `rows` rows. A negative offset gives a lead."""

    column: str
    rows: int

    @property
    def reach(self) -> int:
        return self.rows

    @property
    def shift(self) -> int:
        return self.rows

    @property
    def unshifted(self) -> "Lag":
        return replace(self, rows=0)

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        return series.shifted(series.values(self.column), self.rows)


@dataclass(frozen=True)
class Difference:
    """The difference over `rows` rows, lagged by `shift` rows."""

    column: str
    rows: int
    shift: int = 0

    @property
    def reach(self) -> int:
        return self.shift + self.rows

    @property
    def unshifted(self) -> "Difference":
        return replace(self, shift=0)

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        values = series.values(self.column)
        return series.shifted(values, self.shift) - series.shifted(values, self.reach)


@dataclass(frozen=True)
class Rolling:
    """One of `STATISTICS` over a rolling window of `rows` rows, lagged by `shift` rows."""

    column: str
    rows: int
    shift: int
    statistic: str = "mean"

    def __post_init__(self):
        if self.statistic not in STATISTICS:
            raise ValueError(
                f"unknown statistic {self.statistic}; use {', '.join(STATISTICS)}"
            )
        if self.rows < 1:
            raise ValueError("a rolling frame needs at least one row")

    @property
    def reach(self) -> int:
        return self.shift + self.rows - 1

    @property
    def unshifted(self) -> "Rolling":
        return replace(self, shift=0)

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        return series.shifted(
            series.trailing(self.column, self.rows, self.statistic), self.shift
        )


@dataclass(frozen=True)
class WeekdayMean:
    """The mean over the same weekday of the previous `weeks` weeks. Offsets are days, not rows."""

    column: str
    weeks: int

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        values = series.values(self.column)
        lagged = (
            series.days_ago(values, DAYS_PER_WEEK * week)
            for week in range(1, self.weeks + 1)
        )
        return sum(lagged) / self.weeks


@dataclass(frozen=True)
class DayLookup:
    """A numeric value looked up by day. `days` must be sorted and cover every day in the data."""

    days: np.ndarray
    values: np.ndarray
    column: str = "d"

    def evaluate(self, series: SeriesBatch) -> np.ndarray:
        return self.values[self.days.searchsorted(series.values(self.column))]
