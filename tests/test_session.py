"""Tests for the shared checkpoint directory, streaming defaults and concurrent steps."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ordermart.session import (
    DISK_STATE_SETTINGS,
    shared_folder,
    run_concurrently,
    stream_settings,
    target_folder,
)


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert target_folder(configured_session, None).startswith(
        "hdfs:///shared/ordermart-"
    )


def test_run_concurrently_finishes_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_cluster_streams_default_to_rocksdb_and_respect_session_overrides(
    spark, monkeypatch
):
    session = spark.newSession()
    provider_key, changelog_key = DISK_STATE_SETTINGS
    session.conf.set(changelog_key, "false")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with stream_settings(session):
        assert (
            "RocksDB" in session.conf.get(provider_key)
            and session.conf.get(changelog_key) == "false"
        )
    assert (
        session.conf.get(provider_key, None) is None
        and session.conf.get(changelog_key) == "false"
    )


def test_only_local_session_falls_back_to_temp_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    ] == checkpoint_dirs
    context.master = "local-cluster[2,1,1024]"
    with pytest.raises(RuntimeError):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
