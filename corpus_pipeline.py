"""Preprocessing pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, mask PII, resample sources by weight, then tokenise and
pack the result. Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last preserve the document schema.

``run`` returns each chunk's token ids and position in a sequence. ``publish_sequences`` persists each stage's output
and assembles the chunks into one row per sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.mixing import mix_sources, round_robin_weights
from ordermart.llm.packing import assemble_sequences, pack_pieces
from ordermart.llm.queries import SOURCE_WEIGHTS, TOXICITY_THRESHOLD, is_held_out
from ordermart.llm.sanitising import sanitise
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.tables import read_corpus_table, temp_column_name, stored
from ordermart.llm.tokens import tokenize_documents, get_tokenizer_path
from ordermart.llm.toxicity import drop_toxic, train_toxicity_model
from ordermart.session import target_folder
from ordermart.sinks import Table
from ordermart.sources import source_state


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on ``labels``.

    If there are no labels, all documents are kept, including those with null text.
    """
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, train_toxicity_model(docs, labels), TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster. Exact duplicates share a cluster, as do all null and blank texts."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in ``text`` without dropping rows. If ``n_chars`` exists, recompute it where the text changed."""
    spans_column = temp_column_name("spans")
    masked = sanitise(docs, text_column="text", spans_column=spans_column)
    if dtype := dict(docs.dtypes).get("n_chars"):
        masked_length = F.when(F.size(spans_column) > 0, F.length("text").cast(dtype))
        masked = masked.withColumn("n_chars", F.coalesce(masked_length, "n_chars"))
    return masked.drop(spans_column)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0 to 3 times to match round-robin source weights of 1, 2 and 3. Drop texts with no words."""
    return mix_sources(docs, round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents and assign their chunks to sequences, with each chunk's token ``ids`` and checksum.

    Duplicate rows are packed separately, and null text is treated as empty.
    """
    return pack_pieces(tokenize_documents(docs, get_tokenizer_path())).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def fill_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Like ``pack``, but return one row per sequence with its token ``ids`` and chunk start ``offsets``."""
    return assemble_sequences(pack(spark, docs, sf_dir))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def publish_sequences(
    spark: SparkSession, sf_dir: str, target: str | None = None
) -> DataFrame:
    """Write each stage's output to a table of the same name under ``target`` and return the last, ``sequences``.

    An interrupted run resumes after the last completed stage, unless ``documents`` or ``labels`` have changed.
    """
    target_dir = target_folder(spark, target)
    state = source_state(spark, sf_dir, "documents", "labels")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in [*STAGES[:-1], ("sequences", fill_sequences)]:
        table = Table(spark, f"{target_dir}/{name}")
        if table.label() != state:
            table.replace(stage(spark, docs, sf_dir), state)
        docs = table.read()
    return docs
