"""Atomic, exactly-once commits across multiple tables.

Spark writes each changed table to a new directory. The change is committed by renaming a small
manifest, which lists the directories of all tables, into place::

    <root>/_versions/0000000003.json
    <root>/_changes/<change id>/3
    <root>/<table>/0000000003-<change id>/<attempt>/part-....parquet

Files are immutable, so readers never see a partial commit and earlier versions stay readable.
Looking up a version or change does not list the others. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tablewright.sources import files

# Appended directories are compacted once this many of a similar size have accumulated.
COMPACTED_FOLDERS = 8
FILE_BYTES = 256 * 2**20

_PARTITION_COLUMN = "partition_of_version"

Folders = dict[str, int]


class Version:
    """A snapshot of a store's tables after a commit. Version 0 is the empty store."""

    def __init__(
        self,
        store: VersionStore,
        number: int,
        change_id: str | None,
        manifest: dict[str, dict],
    ) -> None:
        self.store = store
        self.number = number
        self.change_id = change_id
        self.manifest = manifest

    def __contains__(self, name: str) -> bool:
        return name in self.manifest

    def folders(self, name: str) -> Folders:
        """Return the table's data directories, relative to the store root, with sizes in bytes."""
        return self.manifest[name]["folders"] if name in self else {}

    def notes(self, name: str) -> dict:
        """Return the custom metadata attached to the table when it was last written."""
        return self.manifest.get(name, {}).get("notes", {})

    def size_in_bytes(self, name: str) -> int:
        """Return the total size of the table's files, or 0 if the table does not exist."""
        return sum(self.folders(name).values())

    def read(
        self, name: str, partitions: Collection[str | None] | None = None
    ) -> DataFrame:
        """Read table ``name``, optionally pruned to ``partitions`` (values given as strings)."""
        if name not in self:
            raise KeyError(
                f"version {self.number} of {self.store.root} has no table {name}"
            )
        folders = list(self.folders(name))
        if partitions is not None:
            catalog = self.store.spark._jvm.org.apache.spark.sql.catalyst.catalog
            get_partition_path = catalog.ExternalCatalogUtils.getPartitionPathString
            partition_paths = {
                get_partition_path(_PARTITION_COLUMN, value) for value in partitions
            }
            folders = [
                folder for folder in folders if _basename(folder) in partition_paths
            ]
        return self._read_folders(name, folders)

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables, keyed by name."""
        return {name: self.read(name) for name in self.manifest}

    def _read_folders(self, name: str, folders: Collection[str]) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType.fromJson(self.manifest[name]["schema"])
        )
        paths = (f"{self.store.root}/{folder}" for folder in folders)
        return reader.parquet(*paths, recursiveFileLookup=True)


class DraftVersion(Version):
    """An uncommitted version whose writes are visible only to itself.

    A draft writes each table at most once. If an earlier attempt at the same change failed after
    writing a table, that output is reused instead of recomputed. A change id must therefore
    always identify the same change to the same input.
    """

    def __init__(self, base: Version, change_id: str) -> None:
        if not re.fullmatch(r"[\w-]+", change_id):
            raise ValueError(
                f"change id {change_id!r} may hold only letters, digits, '_' and '-'"
            )
        super().__init__(base.store, base.number + 1, change_id, dict(base.manifest))
        self._label = f"{self.number:010d}-{change_id}"
        self._saved: set[str] = set()

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._record(name, df, self._save(name, df))

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._extend(name, df, self._save(name, df))

    def append_split(
        self, name: str, flagged_table: str, df: DataFrame, flag_column: str
    ) -> None:
        """Append ``df`` to two tables in a single write.

        Rows where ``flag_column`` is null go to ``name``; the rest go to ``flagged_table``.
        """
        written = self._save(
            name, df.withColumn(_PARTITION_COLUMN, col(flag_column).isNull())
        )
        for table, table_df, suffix in [
            (name, df.drop(flag_column), "=true"),
            (flagged_table, df, "=false"),
        ]:
            folders = {
                folder: size
                for folder, size in written.items()
                if folder.endswith(suffix)
            }
            self._extend(table, table_df, folders)

    def replace_partitions(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        # Keep the partition value in the files too, so any set of directories reads as a table.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, col(partition_by))
        written = self._save(name, partitioned_df.hint("rebalance", _PARTITION_COLUMN))
        replaced = set(map(_basename, written))
        existing = self.folders(name)
        unchanged = {
            folder: existing[folder]
            for folder in existing
            if _basename(folder) not in replaced
        }
        self._record(name, df, unchanged | written)

    def note(self, name: str, metadata: Mapping[str, object]) -> None:
        """Attach a small amount of JSON metadata to a table that this draft has written."""
        self.manifest[name] = {**self.manifest[name], "notes": dict(metadata)}

    def forget(self, name: str) -> None:
        """Drop the table from this version. Earlier versions are unaffected."""
        self.manifest.pop(name, None)

    def publish(self) -> Version:
        """Atomically commit all changes in this draft."""
        store = self.store
        if store.has_version(self.number):
            raise RuntimeError(f"{store.root} was changed since this draft was begun")
        pointer_path = f"{store.root}/_changes/{self.change_id}/{self.number}"
        if not files.exists(store.spark, pointer_path):
            files.write_text(store.spark, pointer_path, "")
        content = json.dumps({"change": self.change_id, "tables": self.manifest})
        files.write_text(store.spark, store.manifest_path(self.number), content)
        return Version(store, self.number, self.change_id, dict(self.manifest))

    def _record(self, name: str, df: DataFrame, folders: Folders) -> None:
        self.manifest[name] = {"schema": df.schema.jsonValue(), "folders": folders}

    def _extend(self, name: str, df: DataFrame, new_folders: Folders) -> None:
        """Add directories to the table and apply size-tiered compaction.

        The newest directories are compacted if none exceeds a quarter of their total size. A row
        is thus rewritten only into a directory at least four times as large, so both write
        amplification and the directory count grow logarithmically with the number of appends.
        """
        folders = self.folders(name) | new_folders
        self._record(name, df, folders)
        paths = list(folders)
        sizes = list(folders.values())
        for start in range(len(paths) - COMPACTED_FOLDERS + 1):
            if 4 * max(sizes[start:]) <= sum(sizes[start:]):
                compacted_df = self._read_folders(name, paths[start:])
                compacted_df = compacted_df.coalesce(
                    sum(sizes[start:]) // FILE_BYTES + 1
                )
                unchanged = dict(zip(paths[:start], sizes))
                self._record(
                    name, df, unchanged | self._save(f"{name}/compacted", compacted_df)
                )
                return

    def _save(self, name: str, df: DataFrame) -> Folders:
        if name in self._saved:
            raise ValueError(f"{name} was already saved in this draft")
        self._saved.add(name)
        spark, root = self.store.spark, self.store.root
        partition_columns = [
            column for column in df.columns if column == _PARTITION_COLUMN
        ]
        folder = self._finished_attempt(name)
        if folder is None:
            folder = f"{name}/{self._label}/{uuid.uuid4().hex}"
            df.write.partitionBy(*partition_columns).parquet(f"{root}/{folder}")
        folders = [folder]
        if partition_columns:
            entries = files.list_names(spark, f"{root}/{folder}")
            folders = [
                f"{folder}/{entry}"
                for entry in entries
                if entry.startswith(_PARTITION_COLUMN)
            ]
        return {path: files.size_in_bytes(spark, f"{root}/{path}") for path in folders}

    def _finished_attempt(self, name: str) -> str | None:
        spark, root = self.store.spark, self.store.root
        for attempt in files.list_names(spark, f"{root}/{name}/{self._label}"):
            folder = f"{name}/{self._label}/{attempt}"
            if files.exists(spark, f"{root}/{folder}/_SUCCESS"):
                return folder
        return None


class VersionStore:
    """A directory of versioned tables, updated by atomic commits that each have a change id."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._known = 0

    def change_ids(self) -> list[str]:
        """Return the committed change ids, oldest first. This reads every manifest."""
        return [self.version(number + 1).change_id for number in range(self._latest())]

    def version(self, number: int | None = None) -> Version:
        """Return the snapshot at version ``number``, defaulting to the latest."""
        number = self._latest() if number is None else number
        if number == 0:
            return Version(self, 0, None, {})
        if not self.has_version(number):
            raise KeyError(f"{self.root} has no version {number}")
        content = json.loads(files.read_text(self.spark, self.manifest_path(number)))
        return Version(self, number, content["change"], content["tables"])

    def version_of(self, change_id: str) -> Version | None:
        """Return the version committed for ``change_id``, or ``None`` if there is none."""
        pointers = files.list_names(self.spark, f"{self.root}/_changes/{change_id}")
        attempts = map(int, filter(str.isdigit, pointers))
        versions = (
            self.version(number) for number in attempts if self.has_version(number)
        )
        return next(
            (version for version in versions if version.change_id == change_id), None
        )

    def begin(self, change_id: str) -> DraftVersion | None:
        """Return a draft based on the latest version, or ``None`` if the change is committed."""
        draft = DraftVersion(self.version(), change_id)
        return None if self.version_of(change_id) else draft

    def has_version(self, number: int) -> bool:
        return files.exists(self.spark, self.manifest_path(number))

    def manifest_path(self, number: int) -> str:
        return f"{self.root}/_versions/{number:010d}.json"

    def _latest(self) -> int:
        """Find the latest version number by exponential search from the last known version."""
        step = 1
        while step:
            if self.has_version(self._known + step):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self._known


def _basename(folder: str) -> str:
    return folder.rsplit("/", 1)[1]
