"""Write streams to published tables with exactly-once semantics.

Each micro-batch updates Spark's state store and appends its changes, so its cost depends on the batch size rather
than the full history. Those changes are merged into the keyed tables once per call. Spark may replay a batch after
a restart, so each write is labelled with its batch ID and skipped if the table already has that label.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.latest import top_n_per_key
from ordermart.operators.membership import prefilter_by_keys
from ordermart.session import checkpoint, stream_settings
from ordermart.sinks import Table

_BATCH_TIME = "batch_time"


def run_available_now(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, str], None],
    mode: str = "append",
) -> None:
    """Call ``write_batch(batch_df, label)`` on all available data, then stop. Checkpoints go under ``table.path``."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(availableNow=True)
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch {batch_id}")
        )
    )
    with stream_settings(stream_df.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream(
    stream_df: DataFrame,
    table: Table,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    mode: str = "append",
) -> None:
    """Apply ``transform`` to each micro-batch and append the result to ``table`` exactly once."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if table.label() != label:
            table.append(transform(batch_df), label)
        else:
            _update_state_only(batch_df)

    table.create(transform(stream_df).schema)
    run_available_now(stream_df, table, append_batch, mode)


def append_distinct(stream_df: DataFrame, table: Table) -> None:
    """Append each distinct row once. Unlike ``dropDuplicates``, this combines duplicates before the shuffle."""
    is_first_seen = F.min(_BATCH_TIME) == F.max(_BATCH_TIME)
    distinct_df = (
        _with_batch_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_first_seen.alias("is_new"))
    )
    append_stream(distinct_df.filter("is_new").drop("is_new"), table, mode="update")


def upsert_stream(
    agg_df: DataFrame, table: Table, remove_where: Column | None = None
) -> None:
    """Upsert a streaming aggregate grouped by ``table.key`` into ``table``, deleting rows matching ``remove_where``."""
    changelog = Table(table.spark, f"{table.path}/changes")
    table.create(agg_df.schema)
    append_stream(_with_batch_time(agg_df), changelog, mode="update")
    if table.label() == changelog.label():
        return
    latest_df = top_n_per_key(
        changelog.batches_since(table.label()),
        table.key,
        [F.desc(_BATCH_TIME)],
        1,
        "_rank",
    )
    latest_df = latest_df.select(*agg_df.columns)
    deletes_df = None
    if remove_where is not None:
        latest_df = checkpoint(latest_df)
        latest_df, deletes_df = latest_df.filter(
            ~remove_where.eqNullSafe(True)
        ), latest_df.filter(remove_where)
    table.upsert(latest_df, changelog.label(), deletes_df, unique=False)


def aggregate_stream_incrementally(
    facts_df: DataFrame,
    table: Table,
    group_keys: Sequence[Column | str],
    preaggregate: Callable[[DataFrame], DataFrame],
    compute_metrics: Callable[[DataFrame], DataFrame],
    merges: Mapping[str, Callable[[Column, Column], Column]],
) -> None:
    """Incrementally maintain metrics in ``table`` that a native streaming aggregation cannot express.

    The result equals ``compute_metrics`` over all pre-aggregated facts. Use it for metrics that are additive across
    the groups defined by ``group_keys``, such as a customer's distinct order count and total paid across orders.
    One stream pre-aggregates each batch, collapsing duplicates into counts. A second holds each group's
    pre-aggregated facts in the state store and emits only updated groups. Their metrics are computed with and
    without the new facts, and the delta is added to the stored row. ``merges`` maps non-additive columns to
    ``(stored, new)`` merge functions.
    """
    preagg_table = Table(table.spark, f"{table.path}/condensed")
    append_stream(facts_df, preagg_table, preaggregate)
    if not table.exists():
        table.create(compute_metrics(preagg_table.read()).schema)

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        if table.label() == label:
            _update_state_only(batch_df)
            return
        current_batch_time = F.array_max(f"facts.{_BATCH_TIME}")
        history_df = checkpoint(
            batch_df.select(current_batch_time.alias("now"), "facts").select(
                "now", F.inline("facts")
            )
        )
        before_df = compute_metrics(
            history_df.filter(F.col(_BATCH_TIME) < F.col("now"))
        )
        after_df = compute_metrics(history_df)
        stored_df = prefilter_by_keys(table.read(), history_df.select(*table.key))
        table.upsert(
            _apply_delta(stored_df, before_df, after_df, table.key, merges),
            label,
            unique=False,
        )

    if preagg_table.label():
        grouped = _with_batch_time(preagg_table.read_appends()).groupBy(*group_keys)
        run_available_now(
            grouped.agg(F.collect_list(F.struct("*")).alias("facts")),
            table,
            merge_batch,
            "update",
        )


def _with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark keeps constant within a batch and across replays."""
    return stream_df.withColumn(_BATCH_TIME, F.current_timestamp())


def _update_state_only(batch_df: DataFrame) -> None:
    """Run an already written batch through the no-op sink. Spark only commits state for batches it evaluates."""
    batch_df.write.format("noop").mode("append").save()


def _apply_delta(
    stored_df: DataFrame,
    before_df: DataFrame,
    after_df: DataFrame,
    join_keys: list[str],
    merges: Mapping[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    def merge_column(column: str) -> Column:
        stored, old, new = (
            F.col(f"{alias}.{column}") for alias in ("stored", "before", "after")
        )
        if column in merges:
            return merges[column](stored, new)
        return F.coalesce(stored, F.lit(0)) + new - F.coalesce(old, F.lit(0))

    return (
        after_df.alias("after")
        .join(before_df.alias("before"), join_keys, "left")
        .join(stored_df.alias("stored"), join_keys, "left")
        .select(
            *join_keys,
            *(
                merge_column(name).cast(dtype).alias(name)
                for name, dtype in after_df.drop(*join_keys).dtypes
            ),
        )
    )
