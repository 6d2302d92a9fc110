"""Unpack rows into Arrow batches and write them to Parquet within the same Spark task."""

import os
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import Location

# Approximate number of bytes a task buffers before flushing a row group.
ROW_GROUP_BYTES = 96 << 20


class PackedRows(NamedTuple):
    """A packed `table` and the `unpack` function that expands its batches into rows of `schema`."""

    table: DataFrame
    unpack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    schema: StructType

    def write_parquet(self, output_dir: Location) -> None:
        """Write the unpacked rows to a new directory, one file per task.

        Spark's writer converts columnar data to rows and back, value by value, which dominates the
        write time for wide tables. It is only used when the output is not on a mounted filesystem.
        """
        scheme, _, path = output_dir.uri.partition(":")
        if scheme != "file":
            self.table.mapInArrow(self.unpack, self.schema).write.parquet(
                output_dir.path
            )
            return
        unpack = self.unpack
        arrow_schema = to_arrow_schema(self.schema)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            _write_part_file(unpack(batches), arrow_schema, path)
            return iter(())

        os.makedirs(path)
        self.table.mapInArrow(write_partition, self.schema).write.format("noop").mode(
            "append"
        ).save()


def _write_part_file(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema, output_dir: str
) -> None:
    """Write a hidden temporary file, then rename it. All task attempts use the same final name."""
    task_context = TaskContext.get()
    temp_path = f"{output_dir}/.attempt-{task_context.taskAttemptId()}"
    with open(temp_path, "xb") as file, pq.ParquetWriter(
        file, schema, compression="zstd"
    ) as writer:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= ROW_GROUP_BYTES:
                writer.write_table(pa.Table.from_batches(buffer).cast(schema))
                buffer, buffered_bytes = [], 0
        if buffer:
            writer.write_table(pa.Table.from_batches(buffer).cast(schema))
    os.replace(
        temp_path, f"{output_dir}/part-{task_context.partitionId():05d}.zstd.parquet"
    )
