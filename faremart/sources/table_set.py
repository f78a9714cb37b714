"""Parquet tables published together atomically, so readers never see a partial load.

Every write goes to a new folder, and a small manifest lists the active folders. A job that stops
before publishing has no visible effect. Files are never overwritten or deleted, so running queries
are unaffected; `superseded` lists the folders that an external cleanup job can expire.
"""

import re
from collections.abc import Callable, Collection
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faremart.sources import files
from faremart.sources.tables import empty_table, write_and_count

_MANIFESTS = "manifests"
_PART_NAME = re.compile(r"[/=]v(?P<version>\d+)-[0-9a-f]{32}$")


class Part(NamedTuple):
    """Metadata for one write: its folder, relative to the table set root, and its row count.

    For a partitioned table, `values` lists the partition values not replaced by a later write.
    """

    folder: str
    rows: int
    values: list[int] | None = None


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality calendar column, such as day or month."""
    return [value for [value] in df.select(column).distinct().collect()]


class TableSet:
    """The latest published tables in a folder, plus this instance's unpublished writes.

    A folder supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        latest_manifest_path = files.last_glob_path(
            spark, files.join(folder, _MANIFESTS, "*.json")
        )
        manifest = (
            files.read_record(spark, latest_manifest_path)
            if latest_manifest_path
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def parts(self, name: str) -> list[Part]:
        """Return a table's parts, oldest first, or an empty list if the table does not exist."""
        return (
            [Part(*part) for part in self._tables[name]["parts"]]
            if name in self
            else []
        )

    def partition_column(self, name: str) -> str | None:
        """Return a table's partition column, or None if it is unpartitioned."""
        return self._tables[name].get("partition_by")

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, relative to the table set root."""
        return self._folders(name, self.parts(name))

    def row_count(self, name: str) -> int:
        """Return a table's row count, using the manifest unless the table is partitioned."""
        if name in self and self.partition_column(name):
            return self.read(name).count()
        return sum(part.rows for part in self.parts(name))

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a whole table, or only the given partitions without listing files in the others."""
        if name not in self:
            raise LookupError(f"No table {name} has been published in {self.folder}")
        parts = self.parts(name)
        return self._scan(
            name,
            (
                parts
                if partitions is None
                else _filter_partitions(parts, partitions.__contains__)
            ),
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return a scan of the written rows."""
        return self._write(name, df, kept_parts=[])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return a scan of only the appended rows."""
        return self._write(name, df, kept_parts=self.parts(name))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        column: str,
        replaced_values: Collection[int] = (),
    ) -> DataFrame:
        """Drop the partitions in `replaced_values` and append `df`, partitioned by `column`.

        The partition column must be a non-null integer. Returns a scan of the appended rows.
        """
        kept_parts = _filter_partitions(
            self.parts(name), lambda value: value not in replaced_values
        )
        return self._write(name, df, kept_parts, column)

    def rewrite(
        self, name: str, num_parts: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply `transform` to the latest `num_parts` parts and rewrite them as a single part."""
        parts = self.parts(name)
        self._write(
            name,
            transform(self._scan(name, parts[-num_parts:])),
            kept_parts=parts[:-num_parts],
        )

    def drop(self, name: str) -> None:
        """Drop a table from the next version, if it exists."""
        self._tables.pop(name, None)

    def start_over(self) -> None:
        """Drop all current tables from the next version."""
        self._tables = {}

    def publish(self, **notes: Any) -> None:
        """Atomically commit all pending writes as the next version and update its `notes`."""
        version = self.version + 1
        notes = {**self.notes, **notes}
        manifest = {"version": version, "notes": notes, "tables": self._tables}
        files.create_record(self.spark, self._manifest(version), manifest)
        self.version, self.notes = version, notes

    def superseded(self, keep_versions: int = 2) -> list[str]:
        """List folders not needed by the last `keep_versions` versions or an in-progress load."""
        min_retained_version = min(self.version - keep_versions + 1, self.version)
        if min_retained_version < 1:
            return []
        tables = files.read_record(self.spark, self._manifest(min_retained_version))[
            "tables"
        ]
        referenced_parts = {
            Part(*part).folder: Part(*part)
            for t in tables.values()
            for part in t["parts"]
        }
        unused_paths = []
        for location in files.glob_paths(
            self.spark, files.join(self.folder, "*", "*v*")
        ):
            version_match = _PART_NAME.search(location)
            if (
                not version_match
                or int(version_match["version"]) > min_retained_version
            ):
                continue
            part = referenced_parts.get("/".join(location.split("/")[-2:]))
            if part is None:
                unused_paths.append(location)
            elif part.values is not None:
                partition_paths = self._subfolders(location)
                unused_paths += [
                    path
                    for value, path in partition_paths.items()
                    if value not in part.values
                ]
        return unused_paths

    def _subfolders(self, location: str) -> dict[int, str]:
        partition_paths = files.glob_paths(self.spark, files.join(location, "*=*"))
        return {int(path.rpartition("=")[2]): path for path in partition_paths}

    def _manifest(self, version: int) -> str:
        return files.join(self.folder, _MANIFESTS, f"{version:012d}.json")

    def _write(
        self,
        name: str,
        df: DataFrame,
        kept_parts: list[Part],
        column: str | None = None,
    ) -> DataFrame:
        # Spark's partition discovery needs every folder under the table root to be named key=value.
        folder = (
            f"{name}/{'_write=' if column else ''}v{self.version + 1}-{uuid4().hex}"
        )
        location = files.join(self.folder, folder)
        # These tables consist largely of sequential keys, which Snappy compresses poorly.
        part = Part(folder, write_and_count(df, location, column, compression="zstd"))
        if column:
            part = part._replace(values=list(self._subfolders(location)))
        schema = df.schema.jsonValue()
        self._tables[name] = {
            "parts": [*kept_parts, part],
            "schema": schema,
            "partition_by": column,
        }
        return self._scan(name, [part])

    def _folders(self, name: str, parts: list[Part]) -> list[str]:
        if column := self.partition_column(name):
            return [
                f"{part.folder}/{column}={value}"
                for part in parts
                for value in part.values
            ]
        return [part.folder for part in parts]

    def _scan(self, name: str, parts: list[Part]) -> DataFrame:
        schema = StructType.fromJson(self._tables[name]["schema"])
        locations = [
            files.join(self.folder, folder) for folder in self._folders(name, parts)
        ]
        if not locations:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema)
        if self.partition_column(name):
            reader = reader.option("basePath", files.join(self.folder, name))
        return reader.parquet(*locations).select(schema.names)


def _filter_partitions(
    parts: list[Part], predicate: Callable[[int], bool]
) -> list[Part]:
    filtered_parts = (
        part._replace(values=[*filter(predicate, part.values)]) for part in parts
    )
    return [part for part in filtered_parts if part.values]
