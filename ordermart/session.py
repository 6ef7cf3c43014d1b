"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Batches and daily backfills reuse the same plans, which generate more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Tuned for one JVM that plans and runs many short jobs. Clusters use their own memory and class loading settings.
_LOCAL_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Each sort and aggregate in each task first zeroes a memory page, which can be up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Local task startup is cheap, so even a shuffle of a few megabytes benefits from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # No job adds its own classes. A single class loader lets the planner and tasks share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
_PREFERRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when partitions fit within this size, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Streaming state has an entry per user, customer or order. The default state store would keep it all on the heap.
DISK_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_stream_start_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session configured for ordermart jobs. ``master`` defaults to the ``spark-submit`` value."""
    defaults = _STARTUP_SETTINGS | (
        _LOCAL_STARTUP_SETTINGS if _is_local_master(master or "") else {}
    )
    builder = SparkSession.builder.appName("ordermart").config(
        map={**defaults, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_default_settings(
        spark,
        _PREFERRED_SETTINGS
        | (_default_shuffle_settings(spark) if _is_local(spark) else {}),
    )
    return spark


@contextmanager
def stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for streams started in this block, preserving existing settings.

    On a cluster, state is stored on disk. A local session gets one state partition per core instead of Spark's
    default 200, since state partitions are never coalesced at runtime.
    """
    with _stream_start_lock:
        applied_keys = _apply_default_settings(
            spark,
            (
                _default_shuffle_settings(spark)
                if _is_local(spark)
                else DISK_STATE_SETTINGS
            ),
        )
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may go without one; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ordermart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def target_folder(spark: SparkSession, target: str | None) -> str:
    """Return the output directory for a job's tables: ``target``, or a new path under the shared directory."""
    return (
        str(target).rstrip("/")
        if target
        else f"{shared_folder(spark)}/ordermart-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to improve executor utilization.

    Every step runs to completion even if another fails; the first failure in step order is then raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return _is_local_master(spark.sparkContext.master)


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def _default_shuffle_settings(spark: SparkSession) -> dict[str, str]:
    return {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}


def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
