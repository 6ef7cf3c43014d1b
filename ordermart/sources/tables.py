"""Resolve source tables by name and read them with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.catalog import register_external_table, get_schema_name
from ordermart.files import Location
from ordermart.functions import row_hash
from ordermart.operators.stacking import union_by_name
from ordermart.sources.schemas import SCHEMAS, SchemaError, conform_to_schema

# Source table locations: a directory containing ``<name>.parquet`` for each table, or a mapping from table name to
# a Parquet path (any string with a slash), a catalog table such as ``lake.sales.orders``, or a DataFrame.
Source = str | Mapping[str, str | DataFrame]


def resolve_source(source: Source, name: str) -> str | DataFrame:
    """Return the path, catalog name or DataFrame for table ``name`` in ``source``."""
    if not isinstance(source, Mapping):
        return f"{str(source).rstrip('/')}/{name}.parquet"
    if name not in source:
        raise SchemaError(f"No location is given for source table {name}.")
    return source[name] if isinstance(source[name], DataFrame) else str(source[name])


def is_path(location: str) -> bool:
    """Return whether ``location`` is a path rather than a catalog table name."""
    return "/" in location


def read_parquet_schema(spark: SparkSession, path: str) -> StructType:
    """Return the Parquet schema at ``path``. The result is cached because schema inference runs a Spark job."""
    return _read_schema_cached(spark, path, Location(spark, path).modified_at())


@lru_cache(maxsize=64)
def _read_schema_cached(
    spark: SparkSession, path: str, modified_at: int | None
) -> StructType:
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a full source table and conform it to its declared schema."""
    resolved = resolve_source(source, name)
    if isinstance(resolved, DataFrame):
        return conform_to_schema(resolved, name)
    if is_path(resolved):
        return conform_to_schema(
            spark.read.schema(read_parquet_schema(spark, resolved)).parquet(resolved),
            name,
        )
    return conform_to_schema(spark.table(resolved), name)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple source tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def register_tables(
    spark: SparkSession, source: Source, *names: str, schema: str | None = None
) -> dict[str, str | DataFrame]:
    """Register Parquet sources (all by default) as external tables and return a source that uses their catalog names.

    ``schema`` has the form ``catalog.schema``. By default, each path gets its own schema in the session catalog.
    """
    sources = {name: resolve_source(source, name) for name in names or SCHEMAS}
    for name, resolved in sources.items():
        if isinstance(resolved, str) and is_path(resolved):
            sources[name] = f"{schema or get_schema_name(resolved)}.{name}"
            register_external_table(spark, sources[name], resolved)
    return sources


def source_state(spark: SparkSession, source: Source, *names: str) -> str:
    """Return a digest for detecting changes to the named tables. For paths, only file metadata is read."""

    def read_digest_input(name: str) -> DataFrame:
        resolved = resolve_source(source, name)
        if isinstance(resolved, str) and is_path(resolved):
            return spark.read.load(
                resolved, "binaryFile", recursiveFileLookup=True
            ).drop("content")
        if name in SCHEMAS:
            return read_table(spark, source, name)
        # Serialize to JSON because a table without a declared schema may have unhashable column types.
        df = resolved if isinstance(resolved, DataFrame) else spark.table(resolved)
        return df.select(F.to_json(F.struct("*")).alias("row"))

    tables = {name: read_digest_input(name) for name in names}
    hashes = (
        df.select(F.lit(name), row_hash(*df.columns)).toDF("name", "hash")
        for name, df in tables.items()
    )
    return row_digest(union_by_name(*hashes)).first().digest


def row_digest(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count (``rows``) and an order-independent ``digest`` of ``df``."""
    hash_sum = F.coalesce(F.sum(row_hash(*df.columns).cast("decimal(20)")), F.lit(0))
    return df.agg(F.count("*").alias("rows"), hash_sum.cast("string").alias("digest"))
