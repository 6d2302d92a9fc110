"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and ends with a small commit file listing the active directories.
An interrupted job therefore leaves the previous version readable, and nothing is ever overwritten.
Changes are stored as patches over the base data (merge-on-read), so merges write only changed rows.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from shelfcast.cluster import new_staging_path, union_all
from shelfcast.operators.matching import anti_join, semi_join
from shelfcast.operators.selection import get_latest_records, build_pushdown_filter
from shelfcast.sources.files import Location, fingerprint
from shelfcast.sources.packed import PackedRows

# Compact the patches into one when their count exceeds this limit.
MAX_PATCHES = 8
# Compaction rewrites the base once the patches reach this fraction of its size.
REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class Commit:
    """Metadata for one table snapshot. Directory paths are relative to the workspace."""

    base: str
    built_from: str = ""
    schema: dict | None = None
    key: Sequence[str] = ()
    patches: Sequence[str] = ()
    last_change: str | None = None
    patch_rows: int | None = None


class Workspace:
    """An output directory. If `rebuild` is set, tables saved by earlier runs are not reused."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None = None, rebuild: bool = False
    ):
        self.spark = spark
        self.root = Location(spark, output_dir or new_staging_path(spark))
        self.rebuild = rebuild
        self._used: set[str] = set()

    def table(self, name: str, key: Sequence[str] = (), sorted_by: str | None = None):
        """Return the named table. Row-level changes require a primary `key`."""
        return SavedTable(self.root, name, key, sorted_by)

    def materialize(
        self, name: str, inputs, build: Callable[[], DataFrame | PackedRows]
    ) -> DataFrame:
        """Read the table if it was built from the same `inputs`, else build and save it first."""
        table = self.table(name)
        input_fingerprint = fingerprint(inputs)
        if self._is_stale(table, input_fingerprint):
            table.save(build(), input_fingerprint)
        return table.read()

    def folder(self, name: str, inputs) -> Location:
        """Return a directory for caller-managed files, reused while `inputs` are unchanged."""
        table = self.table(name)
        input_fingerprint = fingerprint(inputs)
        if self._is_stale(table, input_fingerprint):
            table.commit(Commit(table.new_folder(), input_fingerprint))
        return table.folder()

    def branch(self, name: str, source: str, key: Sequence[str]) -> "SavedTable":
        """Return a shallow clone of `source`, reset when the source's input fingerprint changes."""
        table = self.table(name, key)
        source_snapshot = self.table(source).head()
        if self._is_stale(table, source_snapshot.built_from):
            table.commit(source_snapshot)
        return table

    def holds(self, df: DataFrame) -> bool:
        """Return whether `df` reads exclusively from this workspace's tables."""
        input_dirs = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
        uris = [Location(self.spark, input_dir).uri for input_dir in input_dirs]
        return bool(uris) and all(uri.startswith(f"{self.root.uri}/") for uri in uris)

    def _is_stale(self, table: "SavedTable", input_fingerprint: str) -> bool:
        is_first_use = table.name not in self._used
        self._used.add(table.name)
        head = table.head()
        return (
            head is None
            or head.built_from != input_fingerprint
            or (self.rebuild and is_first_use)
        )


class SavedTable:
    """A workspace table that supports a single writer and concurrent readers.

    Files may be `sorted_by` a day or week column that is functionally dependent on the key. Lookups
    then push down a filter on that column so that Parquet can skip non-matching pages.
    """

    def __init__(
        self,
        root: Location,
        name: str,
        key: Sequence[str] = (),
        sorted_by: str | None = None,
    ):
        self.root = root
        self.name = name
        self.key = list(key)
        self.sorted_by = sorted_by

    def version(self) -> int:
        """Return the latest version. Commit numbers are contiguous, allowing exponential search."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        versions = range(1, upper_bound)
        return bisect_left(
            versions, True, key=lambda version: not self._commit_file(version).exists()
        )

    def head(self) -> Commit | None:
        """Return the current snapshot, or None if the table has never been saved."""
        return self._state(self.version())

    def commit(self, snapshot: Commit) -> None:
        """Commit `snapshot` as the next table version."""
        self._commit_file(self.version() + 1).write_json(asdict(snapshot))

    def folder(self) -> Location:
        """Return the directory containing the current base files."""
        return self.root / self._require_head().base

    def has_applied(self, change: str | None) -> bool:
        """Return whether `change` is the ID of the most recently applied change."""
        head = self.head()
        return change is not None and head is not None and head.last_change == change

    def new_folder(self) -> str:
        """Generate a unique data directory name for this table."""
        return f"{self.name}/data-{uuid.uuid4().hex[:16]}"

    def save(
        self,
        data: DataFrame | PackedRows,
        input_fingerprint: str = "",
        change: str | None = None,
    ) -> DataFrame:
        """Replace the table's contents and return the saved data. Packed rows keep their order."""
        snapshot = Commit(
            self._write(data),
            input_fingerprint,
            data.schema.jsonValue(),
            last_change=change,
        )
        self.commit(snapshot)
        return self._rows(snapshot)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self._rows(self._require_head())

    def lookup(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str] | None = None,
        sparse: bool = False,
    ) -> DataFrame:
        """Return the current rows matching `lookup_df` on `join_keys` (default: the primary key).

        Set `sparse` when few rows match: extra passes over `lookup_df` avoid shuffling the rest.
        """
        if self.head() is None:
            return lookup_df.limit(0)
        join_keys = list(join_keys or self.key)
        df = self.read()
        if self.sorted_by in lookup_df.columns:
            df = df.filter(build_pushdown_filter(lookup_df, self.sorted_by))
        keys_df = lookup_df.select(join_keys)
        return semi_join(df, keys_df) if sparse else df.join(keys_df, join_keys, "semi")

    def written_since(self, version: int) -> DataFrame:
        """Return rows upserted after `version`, or all rows if the table was rewritten since."""
        previous = self._state(version)
        current = self._require_head()
        if previous is None or previous.base != current.base:
            return self._rows(current)
        new_patches = [path for path in current.patches if path not in previous.patches]
        if not new_patches:
            return self._rows(current).limit(0)
        return (
            self._net_patch(replace(current, patches=new_patches))
            .filter("not _deleted")
            .drop("_deleted")
        )

    def absent(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose key is not in the table."""
        return df.join(self.lookup(df).select(self.key), self.key, "anti")

    def apply(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        change: str | None = None,
    ) -> None:
        """Atomically apply `upserts` and delete the keys in `deletes`.

        Keys must be unique across both inputs. Pass a `change` ID to make retries idempotent.
        """
        head = self.head()
        if head is None:
            self.save(upserts, change=change)
        elif not self.has_applied(change):
            schema = StructType.fromJson(head.schema)
            patch_df = upserts.select(
                *[col(field.name).cast(field.dataType) for field in schema],
                lit(False).alias("_deleted"),
            )
            if deletes is not None:
                tombstones_df = deletes.select(*self.key, lit(True).alias("_deleted"))
                patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
            patches = [*head.patches, self._write(patch_df)]
            snapshot = Commit(
                head.base, head.built_from, head.schema, self.key, patches, change
            )
            snapshot = (
                self._folded(snapshot)
                if len(snapshot.patches) > MAX_PATCHES
                else snapshot
            )
            patch_row_count = (
                self._patched_keys(snapshot).count() if snapshot.patches else 0
            )
            self.commit(replace(snapshot, patch_rows=patch_row_count))

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        change: str | None = None,
    ) -> None:
        """Union `source_df` with the existing rows for its keys, apply `merge_fn` and upsert."""
        self.apply(
            merge_fn(source_df.unionByName(self.lookup(source_df))), change=change
        )

    def _require_head(self) -> Commit:
        head = self.head()
        if head is None:
            raise FileNotFoundError(
                f"no table {self.name} was saved in {self.root.path}"
            )
        return head

    def _commit_file(self, version: int) -> Location:
        return self.root / f"{self.name}/_commits/{version:010d}.json"

    def _state(self, version: int) -> Commit | None:
        return Commit(**self._commit_file(version).read_json()) if version else None

    def _write(self, data: DataFrame | PackedRows) -> str:
        data_dir = self.new_folder()
        if isinstance(data, PackedRows):
            data.write_parquet(self.root / data_dir)
            return data_dir
        data = data.sortWithinPartitions(self.sorted_by) if self.sorted_by else data
        data.write.parquet(f"{self.root.path}/{data_dir}")
        return data_dir

    def _scan(self, data_dir: str, schema: StructType) -> DataFrame:
        return self.root.spark.read.schema(schema).parquet(
            f"{self.root.path}/{data_dir}"
        )

    def _rows(self, snapshot: Commit) -> DataFrame:
        base_df = self._scan(snapshot.base, StructType.fromJson(snapshot.schema))
        if not snapshot.patches:
            return base_df
        unchanged_df = anti_join(
            base_df, self._patched_keys(snapshot), snapshot.patch_rows
        )
        return unchanged_df.unionByName(
            self._net_patch(snapshot).filter("not _deleted").drop("_deleted")
        )

    def _patched_keys(self, snapshot: Commit) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema)
        return union_all(
            self._scan(path, schema).select(snapshot.key) for path in snapshot.patches
        )

    def _net_patch(self, snapshot: Commit) -> DataFrame:
        schema = StructType.fromJson(snapshot.schema).add("_deleted", "boolean")
        patch_dfs = [self._scan(path, schema) for path in snapshot.patches]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        indexed_df = union_all(
            df.withColumn("_patch", lit(i)) for i, df in enumerate(patch_dfs)
        )
        return get_latest_records(indexed_df, snapshot.key, ["_patch"]).drop("_patch")

    def _folded(self, snapshot: Commit) -> Commit:
        patch_bytes = sum((self.root / path).size() for path in snapshot.patches)
        if patch_bytes < REWRITE_THRESHOLD * (self.root / snapshot.base).size():
            return replace(snapshot, patches=[self._write(self._net_patch(snapshot))])
        return replace(snapshot, base=self._write(self._rows(snapshot)), patches=())
