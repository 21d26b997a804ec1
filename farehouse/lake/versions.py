"""Versioned Parquet tables with atomic commits.

Rows are written to a new folder, validated, and only then published by a numbered commit marker. A
job that fails midway leaves the table unchanged. This module never deletes old versions; see
:meth:`VersionLog.superseded`.
"""

import json
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from farehouse.errors import CheckFailed
from farehouse.lake.writing import write_partitioned
from farehouse.operators.frames import create_local_df, run_concurrently, union_all
from farehouse.operators.picking import get_last_per_key
from farehouse.storage import Location


class Version(NamedTuple):
    """A published folder and the commit metadata (``notes``) recorded for later runs."""

    number: int
    folder: str
    notes: dict


class VersionLog:
    """A commit log that records which folders under ``root`` were published, and in what order."""

    def __init__(self, root: Location):
        self.spark = root.spark
        self._root = root
        self._markers = root / "_versions"

    def numbers(self) -> list[int]:
        return sorted(int(name) for name in self._markers.children() if name.isdigit())

    def version(self, number: int) -> Version:
        marker = json.loads(self._marker(number).read_text())
        name, notes = marker["folder"], marker["notes"]
        return Version(number, name if "/" in name else f"{self._root}/{name}", notes)

    def latest(self) -> Version | None:
        numbers = self.numbers()
        return self.version(numbers[-1]) if numbers else None

    def current(self) -> Version:
        """Return the latest version, or raise ``FileNotFoundError`` if there is none."""
        latest = self.latest()
        if latest is None:
            raise FileNotFoundError(f"nothing has been published in {self._root}")
        return latest

    def superseded(self) -> list[str]:
        """Return this table's version folders no longer in use, for a retention policy to expire."""
        latest = self.latest()
        in_use = (
            {latest.number, *map(int, latest.notes.get("kept", ()))} if latest else ()
        )
        folders = (
            self.version(number).folder
            for number in self.numbers()
            if number not in in_use
        )
        return [folder for folder in folders if folder.startswith(f"{self._root}/")]

    def add(self, write_fn: Callable[[str], None], **notes: object) -> Version:
        """Call ``write_fn`` to populate a new folder, then publish it as the next version.

        Raises ``FileExistsError`` if a concurrent writer publishes first.
        """
        version = Version(
            self._next_number(), str(self._root.new_child("version")), notes
        )
        write_fn(version.folder)
        return self._publish(version)

    def add_existing(self, folder: str, **notes: object) -> Version:
        """Publish an external folder as the next version without copying its files."""
        return self._publish(
            Version(self._next_number(), str(Location(self.spark, folder)), notes)
        )

    def _next_number(self) -> int:
        return max(self.numbers(), default=0) + 1

    def _publish(self, version: Version) -> Version:
        # Store paths under the table root as relative paths so the lake can be moved or copied.
        payload = {
            "folder": version.folder.removeprefix(f"{self._root}/"),
            "notes": version.notes,
        }
        self._marker(version.number).create(json.dumps(payload).encode())
        return version

    def _marker(self, number: int) -> Location:
        return self._markers / f"{number:09d}"


class VersionedRecord(VersionLog):
    """A small key-value record, updated atomically and stored entirely in the commit markers."""

    def read(self) -> dict:
        latest = self.latest()
        return latest.notes if latest else {}

    def write(self, values: Mapping[str, object]) -> None:
        self._publish(Version(self._next_number(), "", dict(values)))


class VersionedTable(VersionLog):
    """A versioned table stored as Parquet."""

    def read(self, *versions: Version) -> DataFrame:
        """Read the union of the given versions, defaulting to the current version."""
        versions = versions or (self.current(),)
        schema = StructType.fromJson(versions[-1].notes["schema"])
        dfs = [self._read(schema, *(version.folder for version in versions))]
        for number, partitions in versions[-1].notes.get("kept", {}).items():
            folder = self.version(int(number)).folder
            reader = self.spark.read.schema(schema).option("basePath", folder)
            dfs.append(reader.parquet(*(f"{folder}/{name}" for name in partitions)))
        return union_all(dfs)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame with ``schema`` if none exists."""
        latest = self.latest()
        return self.read(latest) if latest else create_local_df(self.spark, [], schema)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys`` and publish the result. Key matching is null-safe."""
        combined_df = union_all(
            [self.read_or_empty(df.schema), df.withColumn("is_new", lit(True))]
        )
        self.write(get_last_per_key(combined_df, keys, ["is_new"]).drop("is_new"))

    def write(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        **notes: object,
    ) -> DataFrame:
        """Publish ``df`` as the next version and return the rows read back from storage.

        ``check`` validates the written rows first and can raise to abort the commit.
        """
        write_fn = partial(self._store, df, partition_by, check)
        return self.read(self.add(write_fn, schema=df.schema.jsonValue(), **notes))

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        values: Collection[str],
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` and those listed in ``values``.

        Other partitions are retained without being rewritten. ``check`` receives only the new rows.
        """
        latest = self.latest()
        folder = str(self._root.new_child("version"))
        number = latest.number + 1 if latest else 1
        self._store(df, [column], check, folder)
        existing = {}
        if latest:
            existing = latest.notes.get("kept", {}) | {
                latest.number: self._partitions(latest.folder)
            }
        partition_names = [name for names in existing.values() for name in names]
        if not all(name.startswith(f"{column}=") for name in partition_names):
            raise CheckFailed(
                f"{self._root} is not partitioned by {column}; rebuild it first"
            )
        replaced = {
            *self._partitions(folder),
            *(f"{column}={value}" for value in values),
        }
        retained = {
            n: remaining
            for n, names in existing.items()
            if (remaining := sorted(set(names) - replaced))
        }
        self._publish(
            Version(number, folder, {"schema": df.schema.jsonValue(), "kept": retained})
        )

    def adopt(self, path: str, schema: StructType, **notes: object) -> None:
        """Register the Parquet table at ``path`` as the next version. It is never modified."""
        self.add_existing(path, schema=schema.jsonValue(), **notes)

    def _store(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        check: Callable[[DataFrame], None] | None,
        folder: str,
    ) -> None:
        write_partitioned(df, folder, partition_by)
        if check:
            check(self._read(df.schema, folder))

    def _partitions(self, folder: str) -> list[str]:
        return [name for name in Location(self.spark, folder).children() if "=" in name]

    def _read(self, schema: StructType, *folders: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)


class Release(VersionLog):
    """A versioned set of named tables, published together in one atomic commit."""

    def read(self, name: str) -> DataFrame:
        version = self.current()
        schema = StructType.fromJson(version.notes["schemas"][name])
        return self.spark.read.schema(schema).parquet(f"{version.folder}/{name}")

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        def write_tables(folder: str) -> None:
            run_concurrently(
                self.spark,
                lambda name: tables[name].write.parquet(f"{folder}/{name}"),
                tables,
            )

        self.add(
            write_tables,
            schemas={name: df.schema.jsonValue() for name, df in tables.items()},
        )
