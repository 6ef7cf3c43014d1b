"""Persisted per-user totals, used to re-rank all users after an incremental refresh."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from ordermart.models.lifetime_value import USER_ORDER_AUDIT, user_totals
from ordermart.operators.audits import AUDIT_COUNTS_COLUMN, require_audits_passed
from ordermart.operators.membership import prefilter_by_keys
from ordermart.sinks import Table


def published_user_totals(spark: SparkSession, folder: str) -> Table:
    """Return the totals table backing the lifetime value model. Unlike the model, it includes the last order time."""
    return Table(spark, f"{folder}/customer_lifetime_value_totals", ["user_id"])


def upsert_user_totals(
    totals_table: Table,
    orders: DataFrame,
    run_id: str | None,
    metadata_columns: Mapping[str, Column] | None = None,
    all_orders: DataFrame | None = None,
    users: DataFrame | None = None,
) -> DataFrame:
    """Aggregate and audit ``orders`` in one pass, then upsert and return the totals with ``metadata_columns`` added.

    If ``users`` is given, only their totals are upserted. The exact filter runs after aggregation, since users with
    new data tend to have the most orders. If ``orders`` is a subset of ``all_orders``, an empty batch is not an audit
    failure as long as ``all_orders`` has rows.
    """
    per_user = user_totals(
        orders if users is None else prefilter_by_keys(orders, users),
        USER_ORDER_AUDIT.tally(),
    )
    if users is not None:
        per_user = per_user.join(users, "user_id", "left_semi")
    batch = totals_table.stage(per_user.withColumns(dict(metadata_columns or {})))
    audit_counts = batch.rows.select(AUDIT_COUNTS_COLUMN)
    if all_orders is not None and audit_counts.isEmpty():
        audit_counts = all_orders.limit(1).agg(USER_ORDER_AUDIT.tally())
    require_audits_passed(USER_ORDER_AUDIT.check_tallies(audit_counts))
    totals_table.upsert(batch, run_id, unique=False)
    return batch.rows
