"""Helpers for running the DuckDB statements and comparing tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, folder) -> pa.Table:
    """Run a statement with every Parquet table of the folder as a view."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Equal names, types and rows in any order. Doubles may differ by rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, rtol=1e-8, atol=1e-8, err_msg=name)
        else:
            assert left.equals(right), f"values differ in {name}"


def list_files_recursively(folder) -> set[Path]:
    """Every file below a folder, to show that a rerun wrote nothing."""
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def get_operator_row_counts(
    frame: DataFrame, operator: str, metric: str = "numOutputRows"
) -> list[int]:
    """Run a frame, and give a row count of each operator of this name in its final plan."""

    def counts(node) -> list[int]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return counts(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return counts(node.plan())
        own = (
            [node.metrics().apply(metric).value()]
            if node.nodeName() == operator
            else []
        )
        below = node.children()
        return own + [
            count for n in range(below.size()) for count in counts(below.apply(n))
        ]

    frame.collect()
    return counts(frame._jdf.queryExecution().executedPlan())


def count_shuffled_rows(frame: DataFrame) -> int:
    """Run a frame, and count the rows of all its shuffles."""
    return sum(get_operator_row_counts(frame, "Exchange", "shuffleRecordsWritten"))


def _to_sorted_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    flat = [field for field in table.schema if not pa.types.is_list(field.type)]
    exact_first = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in exact_first])
