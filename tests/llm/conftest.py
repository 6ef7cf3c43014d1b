from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that uses small Arrow batches and shuffle joins instead of automatic broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    return session
