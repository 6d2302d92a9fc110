"""The packed panel: one row per series, with daily values stored in array columns.

A series has at most one entry per calendar day, so its row stays at tens of kilobytes regardless of
the size of the retail chain. Joins and shuffles move these rows instead of a thousand times as many
daily rows, and a lag is an array lookup that needs no sort or window.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    broadcast,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    sort_array,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from shelfcast.cluster import checkpoint, distinct_values
from shelfcast.functions.arrays import (
    SeriesBatch,
    split_batches,
    dilate_mask,
    to_list_array,
    to_nullable_array,
)
from shelfcast.operators.reshape import assert_unique_day
from shelfcast.operators.selection import filter_calendar_days
from shelfcast.operators.windows import DayLookup, Difference, Feature, Lag, Rolling
from shelfcast.schema import ID_COLUMNS, ROW_KEY


@dataclass(frozen=True)
class Histories:
    """Packed time series: `series` has scalar id columns and equal-length arrays ordered by `d`.

    `days` is the sorted list of all possible days. `partitions` is the number of tasks needed for
    the daily rows; Spark would otherwise size tasks from the much smaller packed rows. `is_stored`
    indicates that the packed rows are materialized and can be reread without recomputation.
    """

    series: DataFrame
    days: Sequence[int]
    partitions: int
    is_stored: bool = False

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        values: Sequence[str] = ("sold", "sell_price"),
        ids: Sequence[str] = ID_COLUMNS,
        days: Sequence[int] | None = None,
        in_runs: bool = False,
    ) -> "Histories":
        """Pack a long-format table, such as a saved panel. Duplicate days in a series fail the job.

        If each series' rows are mostly contiguous, set `in_runs` to pack them before the shuffle.
        """
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if in_runs:
            input_df = pack_runs(rows, ids, ["d", *values])
            entries = flatten(collect_list(arrays_zip("d", *values)))
        else:
            input_df = rows.select(*ids, "d", *values)
            entries = collect_list(struct("d", *values))
        series = (
            input_df.repartition("id")
            .groupBy(*ids)
            .agg(sort_array(entries).alias("entries"))
        )
        days = distinct_values(rows, "d") if days is None else days
        return cls.from_entries(series, days, partitions)

    @classmethod
    def from_entries(
        cls, series: DataFrame, days: Sequence[int], partitions: int
    ) -> "Histories":
        """Build histories from `entries`, a sorted struct array. Duplicate days fail the job."""
        fields = series.schema["entries"].dataType.elementType.names
        has_unique_days = F.size(array_distinct("entries.d")) == F.size("entries")
        validated_df = series.filter(assert_unique_day(has_unique_days, ["id"]))
        packed_df = validated_df.select(
            "*", *[f"entries.{name}" for name in fields]
        ).drop("entries")
        return cls(packed_df, days, partitions)

    @property
    def arrays(self) -> list[str]:
        return [name for name, dtype in self.series.dtypes if dtype.startswith("array")]

    def with_series(self, series: DataFrame) -> "Histories":
        return replace(self, series=series, is_stored=False)

    def checkpointed(self) -> "Histories":
        """Materialize the packed rows for jobs that read them multiple times."""
        if self.is_stored:
            return self
        return replace(self, series=checkpoint(self.series), is_stored=True)

    def skip(self, num_entries: Column) -> "Histories":
        """Drop the first `num_entries` days of each series, also excluding them from features."""
        counted_df = self.series.withColumn("_skip", num_entries)
        slices = {
            name: expr(f"slice({name}, _skip + 1, size(d))") for name in self.arrays
        }
        return self.with_series(counted_df.withColumns(slices).drop("_skip"))

    def since(self, first_day: int) -> "Histories":
        """Drop the days before `first_day`."""
        return self.skip(F.size(F.filter("d", lambda day: day < first_day)))

    def between(self, first_day: int, last_day: int) -> "Histories":
        """Keep only the days from `first_day` to `last_day`, inclusive."""
        trimmed_df = self.since(first_day).series
        counted_df = trimmed_df.withColumn(
            "_keep", F.size(F.filter("d", lambda day: day <= last_day))
        )
        slices = {name: expr(f"slice({name}, 1, _keep)") for name in self.arrays}
        return self.with_series(counted_df.withColumns(slices).drop("_keep"))

    def rows(self) -> DataFrame:
        """Explode the arrays into one row per series and day."""
        columns = self.series.columns
        array_cols = self.arrays
        # With a plain explode or a nullable array, Spark would infer filters, push them down and
        # recompute every array to evaluate them.
        null_safe = [
            f"nvl({name}, array()) as {name}" if name in array_cols else name
            for name in columns
        ]
        exploded_df = self.series.selectExpr(*null_safe).selectExpr(
            "*", "posexplode_outer(d) as (_row, _day)"
        )
        exprs = [
            f"{name}[_row] as {name}" if name in array_cols else name
            for name in columns
        ]
        return exploded_df.filter("_row is not null").selectExpr(*exprs)

    def feature_rows(
        self,
        features: Mapping[str, Feature],
        keep: Sequence[str] = ROW_KEY,
        days: range | None = None,
        by_day: bool = False,
    ) -> DataFrame:
        """Return the `keep` columns and features for each daily row, optionally limited to `days`.

        Features are always computed over the full series. Spark's window functions would sort the
        daily rows and re-aggregate every frame, which is several times slower.

        With `by_day`, rows of adjacent series are interleaved by day. Shared values then form
        runs, which Parquet can run-length encode.
        """
        packed_df, unpack = self.feature_batches(features, keep, days, by_day)
        return packed_df.mapInArrow(unpack, self.feature_schema(features, keep))

    def feature_schema(
        self, features: Iterable[str], keep: Sequence[str]
    ) -> StructType:
        """Return the output schema of `feature_rows`."""
        array_cols = self.arrays
        schema = self.series.schema
        fields = [
            (
                StructField(name, schema[name].dataType.elementType)
                if name in array_cols
                else schema[name]
            )
            for name in keep
        ]
        output_schema = StructType(
            [*fields, *(StructField(name, DoubleType()) for name in features)]
        )
        return output_schema.toNullable()

    def feature_batches(
        self,
        features: Mapping[str, Feature],
        keep: Sequence[str],
        days: range | None,
        by_day: bool = False,
    ) -> tuple[DataFrame, Callable]:
        """Return the input DataFrame and `mapInArrow` function used by `feature_rows`.

        This lets callers chain further processing within the same task.
        """
        array_cols = self.arrays

        def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                series, day = SeriesBatch.of(chunk), np.asarray(chunk["d"].flatten())
                selector = (
                    slice(None)
                    if days is None
                    else (day >= days.start) & (day < days.stop)
                )
                indices = np.arange(len(day))[selector]
                if by_day:
                    selector = indices = indices[day[selector].argsort(kind="stable")]
                series_idx = series.owner[selector]
                passthrough = {
                    n: (
                        chunk[n].flatten().take(indices)
                        if n in array_cols
                        else chunk[n].take(series_idx)
                    )
                    for n in keep
                }
                computed = {
                    n: to_nullable_array(f.evaluate(series)[selector])
                    for n, f in features.items()
                }
                yield pa.record_batch(passthrough | computed)

        input_cols = dict.fromkeys(
            ["d", *keep, *(feature.column for feature in features.values())]
        )
        return self.series.selectExpr(*input_cols), unpack

    def shifted_rows(
        self,
        features: Mapping[str, Lag | Difference | Rolling],
        keep: Sequence[str],
        row_filter: Callable[[SeriesBatch], np.ndarray],
    ) -> DataFrame:
        """Return the `feature_rows` matching `row_filter`, optimized for many shifts of a feature.

        Python returns one array for all shifts of a feature, and Spark indexes into it for each
        shift. This is much faster than transferring every value through Arrow. `row_filter` can
        access the `keep` columns and the features' input columns.
        """
        array_cols = self.arrays
        sources = {}
        lead_sizes = {}
        lead_exprs = {}
        exprs = [
            f"get({name}, _row) as {name}" if name in array_cols else name
            for name in keep
        ]
        for name, feature in features.items():
            source = sources.setdefault(feature.unshifted, f"_source_{len(sources)}")
            if feature.shift >= 0:
                exprs.append(f"get({source}, _row - {feature.shift}) as {name}")
            else:
                lead_sizes[source] = max(lead_sizes.get(source, 0), 1 - feature.shift)
                lead_exprs[name] = f"get({source}, {-feature.shift}) as {name}"
        exprs += [
            f"slice({source}, _row + 1, {size}) as {source}"
            for source, size in lead_sizes.items()
        ]
        shifts = [0, *(feature.shift for feature in features.values())]
        base_features = {source: feature for feature, source in sources.items()}
        packed_df = self._stretches(
            base_features, keep, row_filter, max(shifts), -min(shifts)
        )
        rows = packed_df.withColumn("_row", explode("_rows")).selectExpr(*exprs)
        # A single method with all lookups is too large for the JVM to compile; coalesce splits it in two.
        return rows.coalesce(self.partitions).selectExpr(
            *keep, *(lead_exprs.get(n, n) for n in features)
        )

    def _stretches(
        self,
        features: Mapping[str, Feature],
        keep: Sequence[str],
        row_filter: Callable[[SeriesBatch], np.ndarray],
        lookback: int,
        lookahead: int,
    ) -> DataFrame:
        """Compute packed features for the selected entries, padded by `lookback` and `lookahead`.

        `_rows` holds the positions of the selected entries in the output arrays.
        """
        array_cols = self.arrays

        def compute_features(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                series = SeriesBatch.of(chunk)
                mask = row_filter(series)
                indices = np.flatnonzero(dilate_mask(mask, lookback, lookahead))
                series_idx = series.owner[indices]
                row_idx = np.flatnonzero(mask[indices])
                offsets = series_idx.searchsorted(np.arange(len(chunk) + 1)).astype(
                    np.int32
                )
                counts = np.bincount(series_idx[row_idx], minlength=len(chunk))
                flat = {
                    n: chunk[n].flatten().take(indices) for n in keep if n in array_cols
                }
                flat |= {
                    n: to_nullable_array(f.evaluate(series)[indices])
                    for n, f in features.items()
                }
                list_arrays = {
                    name: pa.ListArray.from_arrays(offsets, flat[name]) for name in flat
                }
                positions = to_list_array(
                    (row_idx - offsets[series_idx[row_idx]]).astype(np.int32), counts
                )
                yield pa.record_batch(
                    {name: chunk[name] for name in keep}
                    | list_arrays
                    | {"_rows": positions}
                )

        input_cols = dict.fromkeys(
            ["d", *keep, *(feature.column for feature in features.values())]
        )
        feature_fields = [
            StructField(name, ArrayType(DoubleType())) for name in features
        ]
        output_schema = StructType(
            [*(self.series.schema[name] for name in keep), *feature_fields]
        )
        output_schema = output_schema.add(
            "_rows", ArrayType(IntegerType())
        ).toNullable()
        return self.series.select(*input_cols).mapInArrow(
            compute_features, output_schema
        )

    def day_values(self, calendar: DataFrame) -> dict[str, Feature]:
        """Build lookup features from the numeric columns of a table with one row per day."""
        cast_exprs = [f"double({name}) as {name}" for name in calendar.columns]
        table = (
            filter_calendar_days(calendar, self.days)
            .selectExpr(*cast_exprs)
            .toArrow()
            .sort_by("d")
        )
        columns = {name: table[name].to_numpy() for name in table.column_names}
        days = columns.pop("d")
        return {name: DayLookup(days, values) for name, values in columns.items()}

    def dated(self, rows: DataFrame, calendar: DataFrame) -> DataFrame:
        """Join daily rows of these series to a broadcast table keyed by day."""
        return rows.join(broadcast(filter_calendar_days(calendar, self.days)), "d")


def pack_runs(rows: DataFrame, ids: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Collapse each run of consecutive rows with equal `ids` into one row with `values` as arrays.

    Saved tables are clustered by series, so this avoids shuffling their daily rows. Any other order
    just produces more runs. A partial `collect_list` would sort the rows first.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = [
                batch[name].dictionary_encode("encode").indices.to_numpy()
                for name in ids
            ]
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0))
            offsets = pa.array(np.append(starts, len(batch)), pa.int32())
            list_arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name]) for name in values
            }
            yield pa.record_batch(
                {name: batch[name].take(starts) for name in ids} | list_arrays
            )

    array_fields = [
        StructField(name, ArrayType(rows.schema[name].dataType)) for name in values
    ]
    schema = StructType([*(rows.schema[name] for name in ids), *array_fields])
    return rows.select(*ids, *values).mapInArrow(pack, schema.toNullable())


def first_sale_position() -> Column:
    """Return the zero-based index of a packed series' first positive sale, or -1 if there is none."""
    return expr("int(array_position(transform(sold, units -> units > 0), true)) - 1")


def first_sale() -> Column:
    """Return the first day with positive sales in a packed series, or null if there is none."""
    return get("d", first_sale_position())
