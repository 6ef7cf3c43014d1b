"""A versioned table of Spark-written Parquet files, with a manifest listing the active files for each version.

    <path>/data/table_write=<id>/      one immutable directory per write
    <path>/versions/<version>.json     manifest of the directories and files in that version

Spark cannot overwrite Parquet atomically or while reading it. Each change is therefore written to a new directory
and committed by creating its manifest; a job that stops earlier leaves the table unchanged. The listed files hold
exactly the table's rows, so every read is a plain scan. Only one writer at a time is supported; nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import dropwhile, takewhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.catalog import is_qualified, register_files
from ordermart.files import Location
from ordermart.operators.audits import require_unique_key
from ordermart.operators.membership import selective_anti_join, semi_join, anti_join
from ordermart.sources.schemas import SchemaError

_WRITE = "table_write"


@dataclass(frozen=True)
class Staged:
    """A batch that is written but not yet committed. ``paths`` are three levels below the table's parent directory."""

    paths: list[str]
    rows: DataFrame


@dataclass(frozen=True)
class _Version:
    number: int
    label: str | None
    schema: dict
    partition_by: str | None
    paths: list[str]
    batch: list[str]


class Table:
    """A versioned Parquet table at ``path``. Writers specify its ``key`` or ``partition_by`` column, if any.

    Each commit may have a ``label`` identifying its run or batch. The label and data are committed
    atomically, so a restarted job can determine exactly where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = partition_by
        self._parent, _, self._name = path.rpartition("/")

    def exists(self) -> bool:
        return any(self._history())

    def label(self) -> str | None:
        """Return the label of the latest commit."""
        return next((version.label for version in self._history()), None)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        latest = self._latest()
        return self._scan(latest.paths, latest.schema, latest.partition_by)

    def read_before(self, label: str) -> DataFrame | None:
        """Read the latest snapshot whose label differs from ``label``, or return None if there is none."""
        version = next(
            dropwhile(lambda version: version.label == label, self._history()), None
        )
        return version and self._scan(
            version.paths, version.schema, version.partition_by
        )

    def last_batch(self) -> DataFrame:
        """Read the batch added by the latest commit."""
        latest = self._latest()
        return self._scan(latest.batch, latest.schema, latest.partition_by)

    def batches_since(self, label: str | None) -> DataFrame:
        """Read all batches added after the latest commit with ``label``."""
        latest = self._latest()
        newer_versions = takewhile(
            lambda version: version.label != label, self._history()
        )
        return self._scan(
            [path for version in newer_versions for path in version.batch],
            latest.schema,
            latest.partition_by,
        )

    def read_appends(self) -> DataFrame:
        """Stream all appended rows, excluding existing writes that were never committed."""
        latest = self._latest()
        data_dir = f"{self.path}/data"
        committed_dirs = {path.rpartition("/")[2] for path in latest.paths}
        orphaned_write_ids = [
            name.partition("=")[2]
            for name in Location(self.spark, data_dir).names()
            if name not in committed_dirs
        ]
        stream = self.spark.readStream.schema(
            StructType.fromJson(latest.schema).add(_WRITE, "string")
        ).parquet(data_dir)
        return stream.filter(~F.col(_WRITE).isin(orphaned_write_ids)).drop(_WRITE)

    def give_name(self, name: str) -> None:
        """Register the table for SQL queries as ``catalog.schema.table``, refreshing it on every later commit."""
        if self._latest().partition_by or not is_qualified(name):
            raise ValueError(
                "Only a table without partitions can be named, and only as catalog.schema.table."
            )
        if not (
            name_file := Location(self.spark, f"{self.path}/names/{name}.name")
        ).is_file():
            name_file.create_text(name)
        self._point_names_at(self._latest())

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist, without running a Spark job."""
        if not self.exists():
            self._commit(
                _Version(1, None, schema.jsonValue(), self.partition_by, [], [])
            )

    def stage(self, data: DataFrame | Staged) -> Staged:
        """Write ``data`` to a new directory in this table without committing it."""
        if isinstance(data, Staged):
            return data
        write_dir = f"{self._name}/data/{_WRITE}={uuid.uuid4().hex}"
        writer = data.write
        if self.partition_by:
            # Rebalancing coalesces small partitions into fewer files and splits large ones across tasks.
            writer = data.hint("rebalance", self.partition_by).write.partitionBy(
                self.partition_by
            )
        writer.parquet(f"{self._parent}/{write_dir}")
        return Staged(
            [write_dir],
            self._scan([write_dir], data.schema.jsonValue(), self.partition_by),
        )

    def replace(self, data: DataFrame | Staged, label: str | None = None) -> None:
        """Overwrite the entire table with ``data``."""
        batch = self.stage(data)
        self._publish(batch, batch.paths, label)

    def append(self, data: DataFrame | Staged, label: str | None = None) -> None:
        """Append ``data`` to a table that has no key."""
        if self.key:
            raise ValueError("A table with a key takes upserts, not appends.")
        batch = self.stage(data)
        self._publish(batch, self._paths_that_fit(batch) + batch.paths, label)

    def replace_partitions(
        self, df: DataFrame, values: Iterable[object], label: str | None = None
    ) -> None:
        """Overwrite only the partitions in ``values`` (dates or numbers), clearing any with no rows in ``df``."""
        batch = self.stage(df)
        partition_suffixes = tuple(f"/{self.partition_by}={value}" for value in values)
        old_paths = self._partitions(self._paths_that_fit(batch))
        new_paths = self._partitions(batch.paths)
        if not all(path.endswith(partition_suffixes) for path in new_paths):
            raise ValueError(
                "The rows reach beyond the partitions that they are to replace."
            )
        self._publish(
            batch,
            [path for path in old_paths if not path.endswith(partition_suffixes)]
            + new_paths,
            label,
        )

    def upsert(
        self,
        data: DataFrame | Staged,
        label: str | None = None,
        remove: DataFrame | None = None,
        unique: bool = True,
        most_keys: bool = False,
    ) -> None:
        """Upsert ``data`` by key and delete existing rows whose keys are in ``remove``.

        With ``unique``, a null or duplicate key raises ``AuditError`` and nothing is committed. Only files with
        matching keys are rewritten, and only likely matches are shuffled. Set ``most_keys`` when few existing rows
        will remain, as after a rebuild: the result is the same, but only the retained rows are shuffled and copied.
        """
        if not self.key or self.partition_by:
            raise ValueError(
                "An upsert needs a table with a key and without partitions."
            )
        batch = self.stage(data)
        if unique:
            require_unique_key(batch.rows, self.key)
        paths = self._paths_that_fit(batch)
        schema = batch.rows.schema.jsonValue()
        if paths:
            keys_df = batch.rows.select(*self.key)
            existing_df = self._scan(paths, schema)
            keys_df = (
                keys_df if remove is None else keys_df.union(remove.select(*self.key))
            )
            if most_keys:
                paths = self.stage(selective_anti_join(existing_df, keys_df)).paths
            elif files_to_rewrite := self._files_with(existing_df, keys_df):
                retained_batch = self.stage(
                    anti_join(self._scan(sorted(files_to_rewrite), schema), keys_df)
                )
                paths = (
                    sorted(
                        set(map(_relative_path, existing_df.inputFiles()))
                        - files_to_rewrite
                    )
                    + retained_batch.paths
                )
        self._publish(batch, paths + batch.paths, label)

    def _files_with(self, existing_df: DataFrame, keys_df: DataFrame) -> set[str]:
        matching_files = (
            semi_join(existing_df.select(*self.key, "_metadata.file_path"), keys_df)
            .select("file_path")
            .distinct()
        )
        return {_relative_path(file_uri) for (file_uri,) in matching_files.collect()}

    def _scan(
        self, paths: Sequence[str], schema: dict, partition_by: str | None = None
    ) -> DataFrame:
        spark_schema = StructType.fromJson(schema)
        full_paths = [f"{self._parent}/{path}" for path in paths]
        if not paths:
            return self.spark.range(0).to(spark_schema.toNullable())
        if not partition_by:
            return self.spark.read.schema(spark_schema).parquet(*full_paths)
        reader = self.spark.read.schema(
            StructType([*spark_schema]).add(_WRITE, "string")
        )
        return (
            reader.option("basePath", f"{self.path}/data")
            .parquet(*full_paths)
            .select(*spark_schema.names)
        )

    def _partitions(self, paths: Sequence[str]) -> list[str]:
        """Return ``paths`` with each write directory expanded into its partition directories."""
        write_dirs = [
            path for path in paths if path.rpartition("/")[2].startswith(_WRITE)
        ]
        partitions_by_dir = {
            write_dir: Location(self.spark, f"{self._parent}/{write_dir}").names("*=*")
            for write_dir in write_dirs
        }
        return [path for path in paths if path not in partitions_by_dir] + [
            f"{write_dir}/{name}"
            for write_dir in partitions_by_dir
            for name in partitions_by_dir[write_dir]
        ]

    def _paths_that_fit(self, batch: Staged) -> list[str]:
        """Validate ``batch`` against the table schema and return the table's current paths."""
        latest = next(self._history(), None)
        if latest and _column_types(
            StructType.fromJson(latest.schema)
        ) != _column_types(batch.rows.schema):
            raise SchemaError(
                f"Rows of {batch.rows.schema.simpleString()} do not fit the table at {self.path}."
            )
        return latest.paths if latest else []

    def _publish(self, batch: Staged, paths: list[str], label: str | None) -> None:
        version_number = next((version.number for version in self._history()), 0) + 1
        self._commit(
            _Version(
                version_number,
                label,
                batch.rows.schema.jsonValue(),
                self.partition_by,
                paths,
                batch.paths,
            )
        )

    def _commit(self, version: _Version) -> None:
        self._version_file(version.number).create_text(
            json.dumps(asdict(version), indent=1)
        )
        self._point_names_at(version)

    def _point_names_at(self, version: _Version) -> None:
        for filename in Location(self.spark, f"{self.path}/names").names("*.name"):
            schema = StructType.fromJson(version.schema)
            register_files(
                self.spark,
                filename.removesuffix(".name"),
                self._parent,
                version.paths,
                schema,
            )

    def _latest(self) -> _Version:
        if not (version := next(self._history(), None)):
            raise FileNotFoundError(f"No table has been published at {self.path}.")
        return version

    def _history(self) -> Iterator[_Version]:
        """Yield versions from newest to oldest, reading each manifest lazily."""
        latest_manifest = (
            Location(self.spark, f"{self.path}/versions").last_name("*.json") or "0"
        )
        for version_number in range(int(latest_manifest.removesuffix(".json")), 0, -1):
            yield _Version(**json.loads(self._version_file(version_number).read_text()))

    def _version_file(self, version_number: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version_number:010d}.json")


def _relative_path(file_uri: str) -> str:
    return "/".join(unquote(file_uri).split("/")[-4:])


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
