"""Build keys for documents with null or duplicate ids, and join detected spans back to their source rows."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.llm.tables import temp_column_name, stored
from ordermart.operators.membership import prefilter_by_keys

DOC_KEY = ("doc_id", "text_hash")
SPAN_ARROW_SCHEMA = pa.schema(dict.fromkeys([*DOC_KEY, "start", "end"], pa.int64()))
SPAN_SPARK_SCHEMA = from_arrow_schema(SPAN_ARROW_SCHEMA)

_NULL_ID_SENTINEL = 2**63 - 1


def document_key() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns, which sort documents by id (nulls last) and distinguish texts."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("doc_id"), F.xxhash64("text").alias("text_hash")]


def merged(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent ``spans`` into sorted, disjoint intervals."""
    intervals = []
    for start, end in sorted(spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1][1] = max(intervals[-1][1], end)
        else:
            intervals.append([start, end])
    return intervals


def with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's merged ``spans`` as ``output_col``, a sorted array of (start, end).

    Most documents have no spans and bypass the shuffle.
    """
    span_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_spans = (
        spans.withColumn(
            "opening",
            F.when(
                prev_max_end.isNull() | (prev_max_end < F.col("start")), F.col("start")
            ),
        )
        .withColumn(
            "start",
            F.max("opening").over(
                span_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*DOC_KEY, "start")
        .agg(F.max("end").alias("end"))
    )
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    doc_spans = merged_spans.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_col)
    )
    # Reading both sides from tables lets Spark split join partitions skewed by a heavily duplicated row. The arrays
    # take far more memory than their file size suggests, so Spark must not choose a broadcast join.
    doc_spans = stored(doc_spans).select(F.struct(*DOC_KEY).alias(key_col), spans_col)
    docs = docs.withColumn(key_col, F.struct(*document_key()))
    candidates, unmatched = (
        prefilter_by_keys(docs, doc_spans.select(key_col), how)
        for how in ("left_semi", "left_anti")
    )
    joined = candidates.join(doc_spans.hint("merge"), key_col, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    return joined.withColumn(output_col, F.coalesce(spans_col, F.array())).drop(
        key_col, spans_col
    )
