"""Read corpus tables, materialize intermediate results, and sample labelled training data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import target_folder
from ordermart.sources.tables import Source, is_path, resolve_source

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read all rows and columns of ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    resolved = resolve_source(source, name)
    if isinstance(resolved, DataFrame):
        return resolved
    return spark.read.parquet(resolved) if is_path(resolved) else spark.table(resolved)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as compressed Parquet in shared storage, so that it survives executor loss.

    The upstream shuffle files are never read again, so Spark is configured to clean them up immediately.
    """
    spark = df.sparkSession
    path = target_folder(spark, None)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name with a random suffix to avoid collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` documents, sampled by a hash of the id.

    Labels other than 0 and 1 are ignored. An id with both labels gets 1, and an id with several texts gets the
    lexicographically greatest.
    """
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
