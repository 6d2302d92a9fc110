"""Helpers for day labels such as `d_17`, used as wide-table column names and calendar keys."""

import json
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, substring, when

DAY_LABEL = "d_[1-9][0-9]{0,8}"


def day_label(day: int) -> str:
    """Format a day number as a label."""
    return f"d_{day}"


def days_of(columns: Iterable[str]) -> list[int]:
    """Return the sorted day numbers of the day labels in `columns`."""
    return sorted(int(name[2:]) for name in columns if re.fullmatch(DAY_LABEL, name))


def day_number(label: Column) -> Column:
    """Parse the day number from a label, returning null if the label is invalid."""
    return when(
        label.rlike(rf"\A{DAY_LABEL}\z"), substring(label, 3, 9).try_cast("int")
    )


def array_literal(values: Iterable, data_type: str) -> Column:
    """Build an array literal of `data_type` from JSON to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), data_type)


def int_array_literal(values: Sequence[int]) -> Column:
    """Build an integer array literal."""
    return array_literal(values, "array<int>")
