"""Read a source table as a stream."""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.files import Location
from ordermart.sources.schemas import SCHEMAS, conform_to_schema
from ordermart.sources.tables import (
    Source,
    is_path,
    resolve_source,
    read_table,
    row_digest,
    read_parquet_schema,
)

# Process the initial backlog in roughly this many micro-batches, so that an interruption loses
# only part of the work. Batch size is capped at _MAX_BATCH_BYTES.
_BACKLOG_BATCHES = 3
_MAX_BATCH_BYTES = 1 << 40

# By default Spark skips files modified over a week before the newest one, which can affect copied files.
_UNLIMITED_FILE_AGE = "36500d"


def read_stream(
    spark: SparkSession, source: Source, name: str, folder: str
) -> DataFrame:
    """Read a source table as a stream with its declared schema.

    A Parquet directory is monitored in place. A single file is treated as a static export: it is split once,
    with its rows unchanged, into several files in a staging directory under ``folder``. A catalog table is
    streamed by name, and a streaming DataFrame is used directly.
    """
    resolved_source = resolve_source(source, name)
    if isinstance(resolved_source, DataFrame):
        if resolved_source.isStreaming:
            return conform_to_schema(resolved_source, name)
    elif not is_path(resolved_source):
        return conform_to_schema(spark.readStream.table(resolved_source), name)
    elif not Location(spark, resolved_source).is_file():
        return conform_to_schema(
            _read_file_stream(
                spark,
                resolved_source,
                _infer_folder_schema(spark, resolved_source, name),
            ),
            name,
        )
    export_df = read_table(spark, source, name)
    return _read_file_stream(
        spark,
        _get_or_create_staging_folder(export_df, f"{folder}/inbox/{name}"),
        export_df.schema,
    )


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    # Micro-batches read whole files and stay under the limit, so set it slightly above an even split of the backlog.
    batch_bytes = int(Location(spark, path).size() / (_BACKLOG_BATCHES - 0.5))
    max_bytes = min(max(1, batch_bytes), _MAX_BATCH_BYTES)
    return (
        spark.readStream.schema(schema)
        .options(maxBytesPerTrigger=max_bytes, maxFileAge=_UNLIMITED_FILE_AGE)
        .parquet(path)
    )


def _infer_folder_schema(spark: SparkSession, path: str, name: str) -> StructType | str:
    """Return the files' schema for validation, or the declared schema if there are no files yet."""
    if Location(spark, path).last_name("[!._]*") is None:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in SCHEMAS[name].items()
        )
    return read_parquet_schema(spark, path)


def _get_or_create_staging_folder(export_df: DataFrame, folder: str) -> str:
    """Return the export's staging directory. It is recorded only once fully written, and reused after a restart."""
    completion_marker, (row_count, digest) = (
        Location(export_df.sparkSession, f"{folder}/complete.json"),
        row_digest(export_df).first(),
    )
    if not completion_marker.is_file():
        dir_name = uuid.uuid4().hex
        export_df.write.option(
            "maxRecordsPerFile", math.ceil(row_count / _BACKLOG_BATCHES)
        ).parquet(f"{folder}/{dir_name}")
        completion_marker.create_text(json.dumps({"name": dir_name, "digest": digest}))
    staging_metadata = json.loads(completion_marker.read_text())
    if staging_metadata["digest"] != digest:
        raise ValueError(
            f"The export behind {folder} has changed. A source that grows must be a folder of files."
        )
    return f"{folder}/{staging_metadata['name']}"
