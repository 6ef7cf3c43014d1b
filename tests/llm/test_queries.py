"""Test the reports on the sample corpus plus edge-case rows, and on empty tables."""

from __future__ import annotations

import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordermart.llm import queries
from ordermart.plain_sql import load_reference_sql
from tests.llm import brute_force as plain
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan, sorted_rows

# Expected column types for each report.
REPORTS = {
    queries.repeated_word_report: "bigint bigint bigint string",
    queries.packing_report: "bigint int bigint bigint bigint bigint bigint",
    queries.archive_report: "bigint bigint string string bigint",
    queries.similar_vector_report: "bigint bigint bigint boolean",
    queries.quality_report: "bigint bigint bigint bigint bigint bigint boolean boolean double",
    queries.toxicity_report: "bigint boolean double int",
    queries.mixing_report: "bigint bigint bigint double bigint string bigint",
    queries.personal_data_report: "bigint bigint bigint bigint bigint string string",
    queries.repeated_byte_report: "bigint bigint bigint bigint string",
    queries.near_duplicate_report: "bigint string bigint",
}


@pytest.fixture(scope="module")
def tables(small) -> dict[str, pa.Table]:
    sample_tables = {
        name: pq.read_table(f"{small}/{name}.parquet")
        for name in ("documents", "labels", "pages", "embeddings")
    }
    docs = sample_tables["documents"].sort_by("doc_id")
    edge_case_docs = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, len(docs))
    ]
    extra_pages = [
        {**page, "page_id": -1 - page["page_id"]}
        for page in sample_tables["pages"][:3].to_pylist()
    ] + [{"page_id": -9}]
    return sample_tables | {
        "documents": pa.concat_tables(
            [docs, pa.Table.from_pylist(edge_case_docs, docs.schema)]
        ),
        "pages": pa.concat_tables(
            [
                sample_tables["pages"],
                pa.Table.from_pylist(extra_pages, sample_tables["pages"].schema),
            ]
        ),
    }


@pytest.fixture(scope="module")
def texts(tables) -> list[str | None]:
    return tables["documents"]["text"].to_pylist()


@pytest.fixture(scope="module")
def results(spark, tables, tmp_path_factory):
    """Yield a function that returns a report's rows. Reports run in a thread pool, as planning dominates small jobs."""

    def run_report(report, corpus_dir) -> list[tuple]:
        report_df = report(spark.newSession(), str(corpus_dir))
        assert " ".join(dtype for _, dtype in report_df.dtypes) == REPORTS[report]
        assert "CartesianProduct" not in get_physical_plan(
            report_df
        ) and "NestedLoop" not in get_physical_plan(report_df)
        return sorted_rows(report_df)

    corpus_dirs = {
        is_empty: tmp_path_factory.mktemp("corpus") for is_empty in (False, True)
    }
    for name, table in tables.items():
        pq.write_table(table, corpus_dirs[False] / f"{name}.parquet")
        pq.write_table(table[:0], corpus_dirs[True] / f"{name}.parquet")
    pool = ThreadPoolExecutor(4)
    futures = {
        (report, is_empty): pool.submit(run_report, report, path)
        for is_empty, path in corpus_dirs.items()
        for report in REPORTS
    }
    yield lambda report, is_empty=False: futures[report, is_empty].result()
    pool.shutdown(cancel_futures=True)


def test_repeated_words(results, texts):
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            plain.sha256(" ".join(plain.without(plain.words_of(texts[doc_id]), mask))),
        )
        for doc_id, mask in enumerate(plain.repeated_words(texts))
    ]
    assert results(queries.repeated_word_report) == expected


def test_repeated_bytes(results, texts):
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(plain.find_true_spans(mask)),
            plain.sha256(bytes(plain.without(data, mask))),
        )
        for doc_id, (data, mask) in enumerate(zip(encoded, plain.repeated_bytes(texts)))
    ]
    assert results(queries.repeated_byte_report) == expected


def test_near_duplicates(results, texts):
    fingerprints = list(map(plain.simhash, texts))
    group_ids = plain.component_labels(plain.fingerprint_adjacency(fingerprints, 2))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in enumerate(group_ids)
    ]
    assert results(queries.near_duplicate_report) == expected


def test_packed_pieces(results, texts):
    expected = []
    for doc_id, ids in enumerate(plain.token_ids(texts)):
        ids = np.array([*ids, 0], "<u4")
        starts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids), 2048)]
        for piece_index, piece in enumerate(np.split(ids, starts[1:])):
            expected.append(
                (
                    doc_id,
                    piece_index,
                    starts[piece_index],
                    len(piece),
                    zlib.crc32(piece),
                )
            )
    assert [row[:5] for row in results(queries.packing_report)] == expected


@pytest.mark.parametrize(
    "report", [queries.repeated_word_report, queries.archive_report]
)
def test_report_matches_reference_sql(results, tables, report):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        assert_same_rows(
            results(report), connection.sql(load_reference_sql(report)).to_arrow_table()
        )


def test_similar_vector_counts(results, tables):
    embeddings = tables["embeddings"].sort_by("vec_id")
    adjacency = plain.cosine_adjacency(
        np.array(embeddings["embedding"].to_pylist()),
        embeddings["label"].to_numpy(),
        0.93,
    )
    assert [row[1] for row in results(queries.similar_vector_report)] == adjacency.sum(
        axis=1
    ).tolist()


def test_quality_statistics(results, texts):
    assert [row[1:6] for row in results(queries.quality_report)] == list(
        map(plain.base_statistics, texts)
    )


def test_toxicity_holdout_split_and_predictions(results, texts):
    rows = results(queries.toxicity_report)
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 3 == 1) for doc_id in range(len(texts))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )


def test_mixing_targets(results, tables, texts):
    sources = tables["documents"]["source"].to_pylist()
    word_counts = [len(plain.words_of(text)) for text in texts]
    weights = {
        source: i % 3 + 1
        for i, source in enumerate([*sorted(set(sources) - {None}), None])
    }
    totals = {
        source: sum(
            count
            for doc_source, count in zip(sources, word_counts)
            if doc_source == source
        )
        for source in weights
    }
    targets = plain.mix_targets(totals, weights)
    expected = [
        (doc_id, word_counts[doc_id], totals[source], float(targets[source]))
        for doc_id, source in enumerate(sources)
    ]
    assert_same_rows((row[:4] for row in results(queries.mixing_report)), expected)


def test_personal_data(results, texts):
    for row, spans in zip(
        results(queries.personal_data_report),
        map(plain.identifiers, texts),
        strict=True,
    ):
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [kind for kind, _, _ in spans]
        assert row[1:6] == (
            *map(kinds.count, ("email", "ip", "card", "phone")),
            plain.sha256(serialised_spans),
        )
        assert row[6].startswith(serialised_spans) and (spans or not row[6])


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_no_rows_for_empty_tables(results, report):
    assert results(report, is_empty=True) == []
