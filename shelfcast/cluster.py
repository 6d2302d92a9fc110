"""Spark utilities for shared storage, checkpointing, join strategies and bounded collects."""

import atexit
import os
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import RDD, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.schema import InputError

BROADCAST_BYTES = 32 << 20
# Equivalent row limit for narrow tables with a few key and numeric columns.
BROADCAST_ROWS = BROADCAST_BYTES // 128
# Collect limit for results that do not grow with the number of series, such as calendar days.
MAX_COLLECT_ROWS = 100_000
CONCURRENT_JOBS = 4
# A stored cell takes about a byte, so this much of a wide table yields a few million daily rows.
WIDE_BYTES_PER_TASK = 4 << 20
# Join keys with more rows than this are salted across multiple tasks.
ROWS_PER_SALT = 50_000
# Thread-local Spark property that holds the staging directory set by `temporary_stages`.
STAGE_PROPERTY = "shelfcast.stage.folder"


class PickledByValue:
    """Wrapper that pickles a value once and unpickles to it, even without this library."""

    def __init__(self, value):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def build_session(master: str | None = None, settings: dict[str, str] | None = None):
    """Get or create a SparkSession. Resource sizing is left to `settings` or spark-submit."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording Python call sites and formatting plans for the UI slow down wide plans.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shelfcast-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def release_checkpoint(rows: RDD) -> None:
    """Delete the checkpoint directory of `rows`. The RDD must not be read afterwards."""
    if checkpoint_dir := rows.getCheckpointFile():
        path = rows.context._jvm.org.apache.hadoop.fs.Path(checkpoint_dir)
        path.getFileSystem(rows.context._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but write Parquet to allow pruning and accurate planner size estimates."""
    temp_dir = df.sparkSession.sparkContext.getLocalProperty(STAGE_PROPERTY)
    path = (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_staging_path(df.sparkSession)
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that `stage` created inside this context."""
    staging_dir = new_staging_path(spark)
    spark.sparkContext.setLocalProperty(STAGE_PROPERTY, staging_dir)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(STAGE_PROPERTY, None)
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def mounted_temp_dir(spark: SparkSession) -> Iterator[str | None]:
    """Yield a new shared directory that tasks can open as a local path, and delete it on exit.

    Yields None if the shared directory is on HDFS or an object store rather than a local mount.
    """
    scheme, _, path = new_staging_path(spark).partition(":")
    if scheme != "file":
        yield None
        return
    os.mkdir(path)
    try:
        yield path
    finally:
        shutil.rmtree(path, ignore_errors=True)


def estimate_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the tasks needed to unpivot a stored wide table, as a multiple of the core count.

    Spark would size partitions by the wide rows, which are far smaller than the daily rows they
    expand to.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * (1 + stored_bytes // (cores * WIDE_BYTES_PER_TASK))


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if `df` is within `BROADCAST_ROWS`, else leave it for a shuffle join."""
    rows = df.count() if rows is None else rows
    return broadcast(df) if rows <= BROADCAST_ROWS else df


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Run an inner or left sort-merge join, salting the hot keys of `rows` to mitigate skew.

    Rows with a hot key are salted by a hash of the `salt_by` column, and matching `lookup_df` rows
    are replicated for each salt. Only a bounded list of the most frequent keys is broadcast.
    """
    salts_needed = ceil(count("*") / (rows_per_salt or ROWS_PER_SALT))
    hot_keys = rows.groupBy(*keys).agg(salts_needed.alias("_salts")).where("_salts > 1")
    hot_keys = broadcast(hot_keys.orderBy(desc("_salts"), *keys).limit(BROADCAST_ROWS))
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted_df = add_salt(rows, pmod(xxhash64(salt_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    table_rows: int | None = None,
) -> DataFrame:
    """Join skewed rows to a narrow lookup table: broadcast it if small, else use a salted join."""
    if (lookup_df.count() if table_rows is None else table_rows) <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), list(keys), how)
    return salted_join(rows, lookup_df, keys, salt_by, how)


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising `InputError` if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise InputError(f"found more than {limit} {description}")
    return rows


def distinct_values(df: DataFrame, column: str, limit: int = MAX_COLLECT_ROWS) -> list:
    """Return the sorted distinct values of a low-cardinality column."""
    rows = collect_bounded(df.select(column).distinct(), f"values of {column}", limit)
    return sorted(row[0] for row in rows)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid a Python worker job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, frames)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
