"""Test writing tables directly from the tasks that unpack their rows."""

from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfcast.sources import packed
from shelfcast.sources.packed import PackedRows
from shelfcast.sources.tables import Workspace
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    columns = [
        "int(id) as d",
        "'é' || nullif(id % 3, 0) as name",
        "nullif(id % 5, 0) / 4 as mean",
    ]
    return spark.range(0, 50, 1, 4).filter("id > 20").selectExpr(*columns)


@pytest.mark.parametrize("condition", ["true", "false"])
def test_saved_rows_round_trip(spark, rows, tmp_path, monkeypatch, condition):
    monkeypatch.setattr(packed, "ROW_GROUP_BYTES", 1)
    rows = rows.filter(condition)
    table = Workspace(spark, f"{tmp_path}/a b%20c").table("rows")
    assert_same_rows(table.save(PackedRows(rows, iter, rows.schema)), rows)


def test_falls_back_to_spark_writer_for_unmounted_path(spark, rows, tmp_path):
    folder = SimpleNamespace(uri="hdfs://made-up-host/rows", path=f"{tmp_path}/rows")
    PackedRows(rows, lambda batches: batches, rows.schema).write_parquet(folder)
    assert_same_rows(spark.read.parquet(folder.path), rows)


def test_task_retries_write_each_row_exactly_once(tmp_path, monkeypatch):
    task_context = SimpleNamespace(
        partitionId=lambda: 3, taskAttemptId=Mock(side_effect=range(3))
    )
    monkeypatch.setattr(
        packed, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    monkeypatch.setattr(packed, "ROW_GROUP_BYTES", 32)
    batch = pa.record_batch({"d": [1, 2]})

    def yield_batches_then_fail():
        yield from [batch] * 2
        raise RuntimeError("power cut")

    with pytest.raises(RuntimeError, match="power cut"):
        packed._write_part_file(yield_batches_then_fail(), batch.schema, str(tmp_path))
    for _ in range(2):
        packed._write_part_file([batch] * 3, batch.schema, str(tmp_path))
    saved_days = pq.read_table(tmp_path)["d"]
    assert saved_days.to_pylist() == [1, 2] * 3 and saved_days.num_chunks == 2
