"""A versioned table store with atomic multi-table commits.

Jobs first *stage* tables by writing them to new folders that are not visible to readers. They then
*commit* by writing a small, sequentially numbered JSON manifest that lists each table's folders.
A job that fails before committing has no effect, readers never see a partial load, and files are
never overwritten or deleted.

    <root>/commits/000002.json
    <root>/version=000002/table=customer.1f0c9a2e/part-*.parquet
    <root>/version=000003/table=customer.77b01d4c/customer_id_from=5000/part-*.parquet

A store supports one writer at a time; a commit fails if another writer has committed first.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from martwright.operators.frames import union_all, filter_to_value_range
from martwright.operators.joins import join_lookup
from martwright.sources import key_ranges
from martwright.sources.files import Folder
from martwright.sources.scratch import materialize, new_scratch_path

# A merge tracks the files it supersedes in folders that are not range-partitioned. Above this
# limit it rewrites those folders as key ranges instead, which leaves no files to track.
MAX_SUPERSEDED_FILES = 20_000


class StoreError(Exception):
    """Raised when an operation is invalid for the store's current state."""


class MissingTableError(StoreError):
    """Raised when reading a table that does not exist."""


class TableExistsError(StoreError):
    """Raised when creating a table that already exists."""


class ConcurrentWriteError(StoreError):
    """Raised when another writer has committed to the store since it was opened."""


@dataclass(frozen=True)
class TableFiles:
    """File manifest for one table version. Paths inside the store are relative, so it can be moved.

    ``superseded`` maps each path to the files whose rows a merge has rewritten elsewhere.
    """

    name: str
    schema: str
    paths: list[str]
    partition_by: list[str] = field(default_factory=list)
    superseded: dict[str, list[str]] = field(default_factory=dict)

    def only(self, paths: Collection[str]) -> TableFiles:
        superseded = {
            path: file_names
            for path, file_names in self.superseded.items()
            if path in paths
        }
        return replace(self, paths=list(paths), superseded=superseded)

    def without(self, paths: Collection[str]) -> TableFiles:
        excluded = set(paths)
        return self.only([path for path in self.paths if path not in excluded])


class TableStore:
    """The tables under ``root`` as of its latest commit. Defaults to a new store in scratch space.

    ``notes`` holds small JSON metadata values committed with the tables, such as job progress.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_path(spark))
        self.version = 0
        self.tables: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        self.refresh()

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def refresh(self) -> None:
        """Load the latest commit, picking up changes made through other instances."""
        self.version = self._latest_version()
        if self.version:
            state = json.loads(self.folder.read_text(_commit_file(self.version)))
            for entry in state["tables"]:
                # Stores written before version 0.2 record the format, which is now always Parquet.
                entry.pop("file_format", None)
            self.tables = {
                entry["name"]: TableFiles(**entry) for entry in state["tables"]
            }
            self.notes = state["notes"]

    def locate(self, table: str | TableFiles) -> list[str]:
        """Return the fully qualified paths of a table's folders and files."""
        return [
            path if ":/" in path else self.folder / path
            for path in self._files(table).paths
        ]

    def read(self, table: str | TableFiles) -> DataFrame:
        """Read a committed table by name, or a staged one. Later commits do not affect the result."""
        files = self._files(table)
        schema = StructType.fromJson(json.loads(files.schema))
        reader = self.spark.read.schema(schema)
        if files.partition_by:
            reader = reader.option("basePath", self.folder.path)
        df = reader.load(self.locate(files), "parquet")
        if files.superseded:
            df = df.where(~_in_files(files.superseded))
        return df.select(*schema.fieldNames())

    def read_keys(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching ``keys_df``. Unmatched key ranges are pruned before file listing."""
        files = self._files(name)
        range_key = keys_df.columns[0]
        ranges = key_ranges.get_range_folders(files.paths, range_key)
        skipped_starts = ranges.keys() - key_ranges.find_affected_range_starts(
            keys_df, range_key, list(ranges)
        )
        candidates_df = filter_to_value_range(
            self.read(files.without([ranges[start] for start in skipped_starts])),
            keys_df,
            range_key,
        )
        return join_lookup(
            candidates_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )

    def read_between(
        self, table: str | TableFiles, key: str, low: int, high: int
    ) -> DataFrame:
        """Read the rows whose integer ``key`` is in ``[low, high]``, pruning other key ranges."""
        files = self._files(table)
        ranges = key_ranges.get_range_folders(files.paths, key)
        first, last = (
            max(bisect_right(list(ranges), bound) - 1, 0) for bound in (low, high)
        )
        folders = list(ranges.values())
        candidates_df = self.read(files.without(folders[:first] + folders[last + 1 :]))
        return candidates_df.where(col(key).between(low, high))

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableFiles:
        """Stage ``df`` as a full overwrite of a table."""
        paths = self._write(name, df, partition_by)
        return TableFiles(name, df.schema.json(), paths, list(partition_by))

    def stage_append(self, name: str, df: DataFrame) -> TableFiles:
        """Stage an append of ``df`` to a table. Only the new rows are written."""
        if name not in self:
            return self.stage(name, df)
        return self._stage_beside(self.tables[name], df)

    def stage_merge(
        self, name: str, df: DataFrame, delete_keys_df: DataFrame
    ) -> TableFiles:
        """Stage an upsert that deletes the rows matching ``delete_keys_df`` and inserts ``df``.

        The columns of ``delete_keys_df`` form the merge key. Output is range-partitioned by the
        first key column and sorted by key. Only the affected ranges are rewritten, plus any files
        in other folders that contain a matching key. A table with its own partition columns keeps
        that partitioning instead.
        """
        existing_files = self.tables.get(name) or TableFiles(name, df.schema.json(), [])
        keys_df = (
            materialize(delete_keys_df.distinct())
            if existing_files.paths
            else delete_keys_df
        )
        ranges = key_ranges.get_range_folders(existing_files.paths, keys_df.columns[0])
        retained_files, rewrite_dfs = self._take_holders(
            existing_files.without(ranges.values()), keys_df
        )
        df = union_all(
            [
                df.select(_get_column_names(existing_files)),
                *(_exclude_keys(old_df, keys_df) for old_df in rewrite_dfs),
            ]
        )
        if existing_files.partition_by:
            return self._stage_beside(retained_files, df)
        range_paths = self._merge_ranges(
            existing_files, ranges, materialize(df), keys_df
        )
        return replace(retained_files, paths=[*retained_files.paths, *range_paths])

    def stage_existing(self, name: str, path: str, schema: StructType) -> TableFiles:
        """Stage external Parquet files by reference. They are never modified and must not move."""
        return TableFiles(name, schema.json(), [Folder(self.spark, path).path])

    def share(self, name: str) -> TableFiles:
        """Return a manifest with absolute paths, which another store can commit without copying."""
        files = self._files(name)
        absolute_paths = dict(zip(files.paths, self.locate(files)))
        superseded = {
            absolute_paths[path]: file_names
            for path, file_names in files.superseded.items()
        }
        return replace(
            files, paths=list(absolute_paths.values()), superseded=superseded
        )

    def commit(
        self, *staged: TableFiles, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the staged tables and notes."""
        tables = {**self.tables, **{files.name: files for files in staged}}
        notes = {**self.notes, **(notes or {})}
        temp_file = f"commits/.{uuid4().hex}"
        self.folder.write_text(temp_file, _serialize_state(tables, notes))
        if not self.folder.rename(temp_file, _commit_file(self.version + 1)):
            raise ConcurrentWriteError(
                f"{self.folder.path} has moved past version {self.version}"
            )
        self.version, self.tables, self.notes = self.version + 1, tables, notes

    def create(
        self,
        name: str,
        df: DataFrame,
        schema: StructType | None = None,
        replace: bool = False,
    ) -> DataFrame:
        """Bulk-load a table and read it back. ``schema`` selects and casts the columns."""
        if name in self and not replace:
            raise TableExistsError(
                f"{self.folder.path} already has a table named {name}"
            )
        self.commit(self.stage(name, df if schema is None else df.to(schema)))
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List the folders not referenced by any table or note, for a retention job to delete."""
        state = _serialize_state(self.tables, self.notes)
        table_folders = self.folder.find("version=*/table=*")
        return [self.folder / folder for folder in table_folders if folder not in state]

    def _files(self, table: str | TableFiles) -> TableFiles:
        if isinstance(table, TableFiles):
            return table
        if table not in self:
            raise MissingTableError(f"{self.folder.path} has no table named {table}")
        return self.tables[table]

    def _entry(self, uri: str) -> str:
        """Convert a Spark file URI to the path format used in commit manifests."""
        return unquote(uri).replace(":///", ":/", 1).removeprefix(self.folder / "")

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> list[str]:
        """Write to a new folder and return its path, or its partition paths if partitioned."""
        path = f"version={self.version + 1:06d}/table={name}.{uuid4().hex[:8]}"
        if partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
            df = df.sortWithinPartitions(*partition_by, *order_by)
        df.write.partitionBy(*partition_by).parquet(self.folder / path)
        return (
            self.folder.find(path + "/*=*" * len(partition_by))
            if partition_by
            else [path]
        )

    def _stage_beside(self, existing_files: TableFiles, df: DataFrame) -> TableFiles:
        new_paths = self._write(
            existing_files.name,
            df.select(_get_column_names(existing_files)),
            existing_files.partition_by,
        )
        return replace(existing_files, paths=[*existing_files.paths, *new_paths])

    def _merge_ranges(
        self,
        existing_files: TableFiles,
        ranges: Mapping[int, str],
        df: DataFrame,
        keys_df: DataFrame,
    ) -> list[str]:
        """Rewrite the key ranges affected by ``df`` or ``keys_df`` and return all range paths."""
        range_key = keys_df.columns[0]
        starts = list(ranges)
        affected = key_ranges.find_affected_range_starts(
            df.select(keys_df.columns).union(keys_df), range_key, starts
        )
        if affected:
            old_df = self.read(
                existing_files.only([ranges[start] for start in affected])
            )
            df = df.unionByName(_exclude_keys(old_df, keys_df))
        # Each contiguous run of rewritten ranges keeps its lower bound and is then re-split.
        run_starts = {
            start
            for prev, start in pairwise(starts)
            if start in affected and prev not in affected
        }
        boundaries = sorted(
            {
                key_ranges.MIN_LONG,
                *run_starts,
                *key_ranges.sample_range_starts(df, range_key),
            }
        )
        start_col = key_ranges.start_column(range_key)
        ranged_df = df.withColumn(
            start_col,
            key_ranges.range_start_for(key_ranges.position(df, range_key), boundaries),
        )
        new_paths = self._write(
            existing_files.name, ranged_df, [start_col], keys_df.columns
        )
        return [
            path for start, path in ranges.items() if start not in affected
        ] + new_paths

    def _take_holders(
        self, files: TableFiles, keys_df: DataFrame
    ) -> tuple[TableFiles, list[DataFrame]]:
        """Return the manifest without the files that contain a matching key, and those files' rows."""
        matched_files = self._holders(files, keys_df) if files.paths else {}
        if matched_files is None:
            return files.only([]), [self.read(files)]
        # File names repeat across the partitions of one write, so partitions are rewritten in full.
        full_rewrites = [
            path for path in matched_files if re.search("/table=[^/]+/", path)
        ]
        partial_rewrites = {
            path: file_names
            for path, file_names in matched_files.items()
            if path not in full_rewrites
        }
        rewrite_dfs = [self.read(files.only(full_rewrites))] if full_rewrites else []
        if partial_rewrites:
            rewrite_dfs.append(
                self.read(files.only(partial_rewrites)).where(
                    _in_files(partial_rewrites)
                )
            )
        superseded = {
            path: sorted(partial_rewrites[path] + files.superseded.get(path, []))
            for path in partial_rewrites
        }
        files = replace(files, superseded={**files.superseded, **superseded})
        obsolete_paths = [
            path for path in partial_rewrites if self._is_spent(files.only([path]))
        ]
        return files.without(full_rewrites + obsolete_paths), rewrite_dfs

    def _holders(
        self, files: TableFiles, keys_df: DataFrame
    ) -> dict[str, list[str]] | None:
        """Map each path to its files that contain a matching key, or return None if over the limit."""
        key_cols = keys_df.columns
        file_metadata = struct("_metadata.file_path", "_metadata.file_name").alias(
            "_file"
        )
        candidates_df = filter_to_value_range(
            self.read(files).select(*key_cols, file_metadata), keys_df, key_cols[0]
        )
        matches_df = (
            join_lookup(candidates_df, keys_df, key_cols, "left_semi")
            .select("_file.*")
            .distinct()
        )
        remaining_capacity = MAX_SUPERSEDED_FILES - sum(
            map(len, files.superseded.values())
        )
        if len(matches := matches_df.take(remaining_capacity + 1)) > remaining_capacity:
            return None
        paths = set(files.paths)
        matched_files = defaultdict(list)
        for uri, file_name in matches:
            path = self._entry(uri)
            while path not in paths:
                if not (path := path.rpartition("/")[0]):
                    raise StoreError(
                        f"{uri} lies in none of the folders of {files.name}"
                    )
            matched_files[path].append(file_name)
        return matched_files

    def _is_spent(self, folder: TableFiles) -> bool:
        """Return whether all files are superseded. Comparing counts first usually avoids a scan."""
        (location,), (superseded_names,) = (
            self.locate(folder),
            folder.superseded.values(),
        )
        entry_count = Folder(self.spark, location).count("[^_.]*")
        return len(superseded_names) >= entry_count and self.read(folder).isEmpty()

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, relying on gap-free commit numbers."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(_commit_file(version))

        upper_bound = self.version + 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, lo=self.version + 1, key=is_missing)
            - 1
        )


def _commit_file(version: int) -> str:
    return f"commits/{version:06d}.json"


def _serialize_state(tables: Mapping[str, TableFiles], notes: Mapping[str, Any]) -> str:
    state = {"tables": [asdict(files) for files in tables.values()], "notes": notes}
    return json.dumps(state, indent=1, ensure_ascii=False)


def _get_column_names(files: TableFiles) -> list[str]:
    return StructType.fromJson(json.loads(files.schema)).fieldNames()


def _in_files(files_by_path: Mapping[str, list[str]]) -> Column:
    """Build a file name predicate. Spark applies it to the file listing and opens only matches."""
    return col("_metadata.file_name").isin(
        [name for file_names in files_by_path.values() for name in file_names]
    )


def _exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return join_lookup(df, keys_df, keys_df.columns, "left_anti")
