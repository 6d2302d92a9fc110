"""Helpers for UDFs that process Arrow batches in slices of bounded size."""

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shelfcast.cluster import PickledByValue
from shelfcast.llm.words import counts_to_offsets

# Sized so that the intermediate arrays for a slice of text fit in the CPU cache.
SLICE_SIZE = 1 << 19
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once for all its tasks.

    Also lowers the session's Arrow batch size limit unless it is already set, because default-sized
    text batches use several hundred megabytes of off-heap memory per task.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    return spark.sparkContext.broadcast(PickledByValue(model))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of about `size` string bytes or list elements, without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = counts_to_offsets(length_func(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    for start, end in pairwise([0, *split_points, len(values)]):
        yield values[start:end]


def make_batch_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Wrap an array-to-array function in an Arrow UDF that applies it slice by slice."""
    bc_func = broadcast_model(spark, func)

    def apply_in_slices(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [bc_func.value(part) for part in iter_slices(values, slice_size)]
        )

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF per reference.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting any with the same names."""
    temp_col = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the length of each list. The input must have no nulls."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists), np.int64
    )
