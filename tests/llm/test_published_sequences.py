"""Test the pipeline as a resumable job that publishes its output tables."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pytest

import corpus_pipeline
from ordermart.llm.tables import read_corpus_table
from ordermart.sinks import Table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_same_rows


def test_published_sequences_match_pieces_of_mixed_documents(spark, small, target):
    sequences = corpus_pipeline.publish_sequences(spark, small, target).collect()
    pieces = [
        row.ids[4 * start : 4 * end]
        for row in sequences
        for start, end in pairwise([*row.offsets, 2048])
    ]
    layout_df = corpus_pipeline.pack(
        spark, Table(spark, f"{target}/mixing").read(), small
    )
    assert sequences and all(len(row.ids) <= 4 * 2048 for row in sequences)
    assert_same_rows(
        layout_df.select("length", "ids_crc32"),
        [(len(ids) // 4, zlib.crc32(ids)) for ids in pieces],
    )


def test_interrupted_job_resumes_unless_input_changed(
    spark, small, target, monkeypatch
):
    calls = []

    def make_spy_stage(name: str):
        def stage(session, docs_df, source):
            calls.append(name)
            if calls == ["first", "second"]:
                raise InterruptedError
            return docs_df

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_spy_stage("first"), make_spy_stage("second"), corpus_pipeline.STAGES[-1]],
    )
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS))
    source = {"documents": docs_df, "labels": read_corpus_table(spark, small, "labels")}
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish_sequences(spark, source, target)
    (sequence,) = corpus_pipeline.publish_sequences(spark, source, target).collect()
    assert len(sequence.offsets) == len(EDGE_CASE_TEXTS) and calls == [
        "first",
        "second",
        "second",
    ]
    assert corpus_pipeline.publish_sequences(
        spark, source | {"documents": docs_df.limit(0)}, target
    ).isEmpty()
    assert calls[3:] == ["first", "second"]
