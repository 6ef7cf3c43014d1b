"""Register Parquet data in the Spark catalog so it can be queried in SQL without this library."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def get_schema_name(directory: str) -> str:
    """Return a session catalog schema name unique to ``directory``, to avoid table name collisions."""
    return (
        f"spark_catalog.ordermart_{hashlib.sha256(directory.encode()).hexdigest()[:12]}"
    )


def is_qualified(name: str) -> bool:
    return bool(re.fullmatch(r"\w+(\.\w+)+", name))


def register_external_table(spark: SparkSession, name: str, path: str) -> None:
    """Register the Parquet file or directory at ``path`` as external table ``name`` if absent, then refresh it."""
    _create_parent_schema(spark, name)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path, "parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def register_files(
    spark: SparkSession,
    name: str,
    base_dir: str,
    paths: Sequence[str],
    schema: StructType,
) -> None:
    """Create or replace view ``name`` over exactly the given Parquet ``paths``, relative to ``base_dir``."""
    _create_parent_schema(spark, name)
    if paths:
        base, *escaped_paths = (
            re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path).replace("`", "``")
            for path in (base_dir, *paths)
        )
        columns = [f"`{field.name}`" for field in schema]
        clause = f"FROM parquet.`{base}/{{{','.join(escaped_paths)}}}`"
    else:
        columns = [
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        clause = "WHERE false"
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(columns)} {clause}")


def _create_parent_schema(spark: SparkSession, name: str) -> None:
    if not is_qualified(name):
        raise ValueError(
            f"{name!r} is not a qualified name such as catalog.schema.table."
        )
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rpartition('.')[0]}")
