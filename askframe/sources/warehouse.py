"""Versioned Parquet tables with atomic multi-table commits.

Overwriting Parquet in place loses the table if the job fails midway, and cannot replace multiple tables
atomically. Instead, every write goes to a new folder, and a small JSON manifest, written last, lists the folders
that make up each table::

    <root>/orders/table_version=3-5f2c09aa/...parquet
    <root>/_versions/0000000003.json

A job only deletes folders that it wrote itself and has since superseded; ``obsolete_folders`` lists what else is safe
to delete. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from askframe.sources.files import Folder
from askframe.sources.scratch import scratch_path

REJECT_REASON_COLUMN = "problem"
_REJECTED_COLUMN = "is_rejected"
_VERSIONS_DIR = "_versions"


def rejects_table_name(table: str) -> str:
    """Return the name of the table that stores rows rejected from ``table``."""
    return f"{table}_rejected"


def get_latest_rows(df: DataFrame, key: Sequence[str], sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` per key. Each task deduplicates locally before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(desc(sequence)))
    return df.withColumn("_age", row_number).filter("_age = 1").drop("_age")


class Version:
    """A point-in-time view of a warehouse's tables and job metadata (``notes``)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        number: int,
        tables: dict,
        notes: dict,
    ):
        self.spark = spark
        self.number = number
        self.notes = notes
        self._folder = folder
        self._tables = tables

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise KeyError(f"No table {table!r} in {self._folder.location}")
        return self._current(self._tables[table])

    def partitioning(self, table: str) -> list[str]:
        return self._tables[table]["partition_by"]

    def keying(self, table: str) -> dict:
        """Return the ``key`` and ``sequence`` columns used to deduplicate a table, or an empty dict if it is unkeyed."""
        return self._tables[table].get("keying", {})

    def _current(self, entry: dict) -> DataFrame:
        df = self._scan(entry)
        return (
            get_latest_rows(df, **entry["keying"])
            if "keying" in entry and len(_folders_by_write(entry)) > 1
            else df
        )

    def _scan(self, entry: dict) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        base_path = f"{self._folder.location}/{entry['base']}"
        paths = [f"{base_path}/{folder}" for folder in entry["folders"]]
        reader = self.spark.read.schema(schema)
        if not (entry["partition_by"] and paths):
            return reader.parquet(*paths)
        # Checked writes have an extra partition level, and a single scan cannot mix directory depths.
        depths = sorted({path.count("/") for path in paths})
        reader = reader.option("basePath", base_path)
        scans = [
            reader.parquet(*(path for path in paths if path.count("/") == depth))
            for depth in depths
        ]
        return functools.reduce(
            DataFrame.union, (scan.select(*schema.names) for scan in scans)
        )


class Draft(Version):
    """An uncommitted version. It reads its own writes, which become visible to others only once it is published.

    The append and replace methods return the written rows, read back from storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Folder,
        number: int,
        tables: dict,
        notes: dict,
    ):
        super().__init__(spark, folder, number, tables, notes)
        self._written: set[str] = set()

    def drop(self, table: str) -> None:
        """Drop a table and its rejects table from this version."""
        self._tables.pop(table, None)
        self._tables.pop(rejects_table_name(table), None)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        folders = self._write(table, df, partition_by)
        return self._add(
            table, _build_table_entry(table, df.schema, partition_by, folders)
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        self._tables.pop(table, None)
        return self.append(table, df, partition_by)

    def set_keying(self, table: str, key: Sequence[str], sequence: str) -> None:
        """Deduplicate a table on read with ``get_latest_rows``. Keys must be unique within each write."""
        self._tables[table]["keying"] = {"key": list(key), "sequence": sequence}

    def write_sizes(self, table: str) -> list[int]:
        """Return the size in bytes of each of a table's writes, oldest first. Sizes are cached in the manifest."""
        entry = self._tables[table]
        cached_sizes = entry.get("sizes", {})
        base = entry["base"]
        entry["sizes"] = {
            write_dir: cached_sizes.get(write_dir)
            or sum(self._folder.size(f"{base}/{folder}") for folder in folders)
            for write_dir, folders in _folders_by_write(entry).items()
        }
        return list(entry["sizes"].values())

    def merge_writes(
        self,
        table: str,
        start_index: int,
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Compact a table's writes from ``start_index`` onward into a single write without changing its contents."""
        entry = self._tables[table]
        writes = list(_folders_by_write(entry).values())
        df = self._current({**entry, "folders": sum(writes[start_index:], [])})
        entry["folders"] = sum(writes[:start_index], []) + self._write(
            entry["base"], apply_layout(df), entry["partition_by"]
        )

    def append_checked(
        self,
        table: str,
        checked_df: DataFrame,
        partition_by: Sequence[str] = (),
        evidence: Sequence[str] = (),
    ) -> DataFrame:
        """Append valid rows (null ``problem``) to a table and invalid rows to its rejects table in a single pass.

        ``problem`` and the diagnostic ``evidence`` columns appear only in the rejects table. Returns the valid rows.
        """
        flagged_df = checked_df.withColumn(
            _REJECTED_COLUMN, col(REJECT_REASON_COLUMN).isNotNull()
        )
        folders = self._write(table, flagged_df, [_REJECTED_COLUMN, *partition_by])
        rejected_folders = [
            folder
            for folder in folders
            if _partition_of(folder).startswith(f"{_REJECTED_COLUMN}=true")
        ]
        valid_folders = sorted(set(folders) - set(rejected_folders))
        self._add(
            rejects_table_name(table),
            _build_table_entry(
                table, checked_df.schema, partition_by, rejected_folders
            ),
        )
        return self._add(
            table,
            _build_table_entry(
                table,
                checked_df.drop(REJECT_REASON_COLUMN, *evidence).schema,
                partition_by,
                valid_folders,
            ),
        )

    def replace_checked(
        self,
        table: str,
        checked_df: DataFrame,
        partition_by: Sequence[str] = (),
        evidence: Sequence[str] = (),
    ) -> DataFrame:
        self.drop(table)
        return self.append_checked(table, checked_df, partition_by, evidence)

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str]
    ) -> list[str]:
        """Write ``df`` to a new folder and return its leaf partition folders."""
        folders = [f"table_version={self.number}-{uuid.uuid4().hex[:8]}"]
        df.write.parquet(
            f"{self._folder.location}/{table}/{folders[0]}",
            partitionBy=list(partition_by),
        )
        self._written.add(f"{table}/{folders[0]}")
        for column in partition_by:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in self._folder.names(f"{table}/{folder}")
                if name.startswith(f"{column}=")
            ]
        return folders

    def _add(self, table: str, entry: dict) -> DataFrame:
        existing = self._tables.get(table, {**entry, "folders": []})
        if _layout(existing) != _layout(entry):
            raise ValueError(
                f"Cannot add {_layout(entry)} to {table!r}, which holds {_layout(existing)}"
            )
        self._tables[table] = {
            **existing,
            **entry,
            "folders": existing["folders"] + entry["folders"],
        }
        return self._scan(entry)

    def _commit(self) -> None:
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self._folder.create_text(_version_file(self.number), manifest)


class Warehouse:
    """Versioned tables under ``root``, which defaults to a scratch directory deleted when the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else scratch_path(spark, "warehouse")
        self._folder = Folder(spark, self.root)
        self._last_seen = 0
        self._published_here: set[str] = set()

    def version(self, number: int | None = None) -> Version:
        """Return a published version, by default the latest. Version 0 has no tables."""
        number = self._latest_number() if number is None else number
        return Version(self.spark, self._folder, number, **self._listing(number))

    def read(self, table: str) -> DataFrame:
        return self.version().read(table)

    @contextmanager
    def publish(self) -> Iterator[Draft]:
        """Yield a draft and commit its changes atomically if the ``with`` block exits without an error."""
        latest = self._latest_number()
        draft = Draft(self.spark, self._folder, latest + 1, **self._listing(latest))
        yield draft
        draft._commit()
        self._published_here |= draft._written

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table in a new version and return the stored rows."""
        with self.publish() as draft:
            return draft.replace(table, df, partition_by)

    def materialize(self, view: str, df: DataFrame) -> DataFrame:
        """Store ``df`` as a table and register it as a temporary view. Call again to refresh it."""
        self.replace(view, df).createOrReplaceTempView(view)
        return self.spark.table(view)

    def obsolete_folders(self, keep_versions: int = 1) -> list[str]:
        """List table folders not referenced by the retained versions, excluding in-progress writes."""
        latest = self._latest_number()
        referenced_folders = self._needed_folders(keep_versions)
        return [
            f"{self._folder.location}/{table}/{folder}"
            for table in self._folder.names()
            for folder in self._folder.names(table)
            if (version_match := re.fullmatch(r"table_version=(\d+)-\w+", folder))
            and int(version_match[1]) <= latest
            and f"{table}/{folder}" not in referenced_folders
        ]

    def remove_superseded(self, keep_versions: int) -> None:
        """Delete obsolete folders written by this instance. Long-running jobs should call this regularly."""
        for folder in self._published_here - self._needed_folders(keep_versions):
            self._folder.remove_own(folder)
            self._published_here.remove(folder)

    def _needed_folders(self, keep_versions: int) -> set[str]:
        if keep_versions < 1:
            raise ValueError("keep_versions must be at least 1")
        latest = self._latest_number()
        return {
            f"{entry['base']}/{write_dir}"
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
            for entry in self._listing(number)["tables"].values()
            for write_dir in _folders_by_write(entry)
        }

    def _latest_number(self) -> int:
        """Return the latest version number. After the initial directory listing, only probe for newer manifests."""
        if not self._last_seen:
            manifests = [
                name
                for name in self._folder.names(_VERSIONS_DIR)
                if name.endswith(".json")
            ]
            self._last_seen = (
                int(manifests[-1].removesuffix(".json")) if manifests else 0
            )
        while self._folder.exists(_version_file(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _listing(self, number: int) -> dict:
        if number == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._folder.read_text(_version_file(number)))


def _version_file(number: int) -> str:
    return f"{_VERSIONS_DIR}/{number:010d}.json"


def _build_table_entry(
    base: str, schema: StructType, partition_by: Sequence[str], folders: list[str]
) -> dict:
    return {
        "base": base,
        "schema": schema.jsonValue(),
        "partition_by": [*partition_by],
        "folders": folders,
    }


def _layout(entry: dict) -> tuple[str, list[str]]:
    return StructType.fromJson(entry["schema"]).simpleString(), entry["partition_by"]


def _folders_by_write(entry: dict) -> dict[str, list[str]]:
    """Group a table's folders by the write that created them, oldest first."""
    groups = itertools.groupby(
        entry["folders"], lambda folder: folder.partition("/")[0]
    )
    return {write_dir: list(folders) for write_dir, folders in groups}


def _partition_of(folder: str) -> str:
    return folder.partition("/")[2]
