"""Small test corpora. All words, insults and identifiers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INSULTS = ["grubwick", "snarfle", "pockmire", "dungleby", "flitchet"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "no\xa0break here\x1c",
    "É ß 𝒳 \x00 🚙 İ",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key start end row count text_hash size number fingerprint doc rank label _word _bits".split()

_SYLLABLES = [
    "ta",
    "ren",
    "mo",
    "lis",
    "ke",
    "dun",
    "sa",
    "vel",
    "ori",
    "né",
    "bu",
    "the",
]


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic words of one to four syllables, with occasional punctuation and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def insert_insults(rng: random.Random, text: str, count: int = 3) -> str:
    words = text.split(" ")
    for insult in rng.choices(INSULTS, k=count):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def documents(
    spark, texts: Iterable[str | None], ids: Iterable[int | None] | None = None
) -> DataFrame:
    """Create a DataFrame of documents in up to three partitions. IDs default to a sequence starting at 0."""
    texts = list(texts)
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    random.Random(0).shuffle(rows)
    return table(spark, rows, "doc_id bigint, text string")


def table(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("mine")
            for name in (*CONFLICTING_COLUMNS, "odd.name")
            if name not in df.columns
        }
    )


def keeps_clashing_columns(row) -> bool:
    return all(row[name] == "mine" for name in (*CONFLICTING_COLUMNS, "odd.name"))
