"""Reports that apply each operator to a whole corpus table and return counts and digests instead of large outputs.

Store them alongside a corpus, or use them to compare two runs. To get the texts, token ids or files themselves,
call the operators directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.embeddings import group_similar_vectors
from ordermart.llm.identifiers import PII_KINDS
from ordermart.llm.mixing import round_robin_weights, with_mix_copies
from ordermart.llm.packing import pack_pieces
from ordermart.llm.quality import train_quality_model, with_quality
from ordermart.llm.sanitising import sanitise
from ordermart.llm.simhash import near_duplicate_groups
from ordermart.llm.substrings import remove_repeated_words
from ordermart.llm.suffixes import remove_repeated_bytes
from ordermart.llm.tables import read_corpus_table
from ordermart.llm.tokens import tokenize_documents, get_tokenizer_path
from ordermart.llm.toxicity import train_toxicity_model, with_toxicity
from ordermart.llm.warc import read_archive, write_archive
from ordermart.llm.words import WORD_PATTERN, word_count
from ordermart.session import target_folder
from ordermart.sources.tables import Source

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7


def repeated_word_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's word count in previously seen 20-grams, and a digest of the rest joined by spaces."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    words = F.regexp_extract_all("kept_text", F.lit(WORD_PATTERN), 0)
    remaining_words = deduplicated.select(
        "doc_id", _total_removed_length().alias("n_removed"), words.alias("words")
    )
    return remaining_words.select(
        "doc_id",
        (F.coalesce(F.array_size("words"), F.lit(0)) + F.col("n_removed")).alias(
            "n_words"
        ),
        "n_removed",
        F.sha2(F.concat_ws(" ", "words"), 256).alias("kept_sha256"),
    )


def packing_report(
    spark: SparkSession, source: Source, tokenizer_path: str | None = None
) -> DataFrame:
    """Report each document piece's position in the 2,048-token sequences, with a checksum of its token ids."""
    return packed_layout(read_corpus_table(spark, source, "documents"), tokenizer_path)


def packed_layout(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Build the ``packing_report`` for any DataFrame of documents."""
    pieces = tokenize_documents(docs, tokenizer_path or get_tokenizer_path())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def archive_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all pages to an archive in ``target``, then read it back and report each page's record metadata."""
    folder = target_folder(spark, target)
    write_archive(read_corpus_table(spark, source, "pages"), folder)
    return read_archive(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_vector_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each embedding's same-label matches at a cosine threshold of 0.93, its group, and whether it is kept."""
    return group_similar_vectors(read_corpus_table(spark, source, "embeddings"))


def quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's basic statistics, and whether it passes the fixed rules and the trained model."""
    docs = read_corpus_table(spark, source, "documents")
    model = train_quality_model(docs, read_corpus_table(spark, source, "labels"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return with_quality(docs, model).select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_score"
    )


def toxicity_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's toxicity score. A third of the labels are held out for model evaluation."""
    docs = read_corpus_table(spark, source, "documents")
    model = train_toxicity_model(
        docs, read_corpus_table(spark, source, "labels").filter(~is_held_out())
    )
    return with_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def is_held_out() -> Column:
    """Return whether a document's label is held out from training. Always false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def mixing_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report the words sampled per document, using round-robin source weights of 1, 2 and 3 and up to three copies."""
    docs = read_corpus_table(spark, source, "documents")
    doc_sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mixed = with_mix_copies(
        doc_sizes, round_robin_weights(docs, SOURCE_WEIGHTS), size=F.col("size")
    )
    sampled_words = F.col("copies") * F.col("size")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def personal_data_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's PII counts by kind, a digest of those spans, and all spans including revealing terms."""
    sanitised = sanitise(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def repeated_byte_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's byte count in duplicated 400-byte substrings, and a digest of the remaining bytes."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, source, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each document's SimHash over three-word shingles, and its group at a Hamming distance of up to 2."""
    groups = near_duplicate_groups(read_corpus_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _total_removed_length() -> Column:
    return F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
