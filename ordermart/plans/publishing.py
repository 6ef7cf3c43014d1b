"""Validate a model's unique key before publishing it."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.files import Location
from ordermart.functions import count_or_zero, money_sum
from ordermart.operators.audits import require_unique_key
from ordermart.operators.sequence import with_window_metrics, partition_sum
from ordermart.operators.stacking import union_by_name
from ordermart.sinks import Staged, Table

log = logging.getLogger(__name__)

# Unique key column of each model.
MODEL_KEYS = {
    "car_model_orders": "id",
    "customer_lifetime_value": "user_id",
    "customer_payment_summary": "customer_id",
    "customer_order_activity": "customer_id",
    "customer_segments": "customer_id",
    "empty_model": None,
}


def register_models(spark: SparkSession, target: str, schema: str) -> None:
    """Register the models published under ``target`` in ``schema``. Call again to restore them in a new session."""
    for name in MODEL_KEYS:
        Table(spark, f"{target}/{name}").give_name(f"{schema}.{name}")


class ModelTables:
    """A model's ``published`` table and its quarantine table, ``held``, with the rows rejected by the latest run."""

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark = spark
        self.folder = folder
        self.name = name
        self.key = MODEL_KEYS[name]
        self.published = Table(
            spark, f"{folder}/{name}", [self.key] if self.key else []
        )
        self.held = Table(spark, f"{folder}/{name}_held")

    def upsert_sound(
        self,
        df: DataFrame,
        run: str | None,
        probe_df: DataFrame,
        most_keys: bool = False,
    ) -> DataFrame:
        """Upsert the rows with a unique, non-null key, quarantine the rest, and return all rows.

        ``probe_df`` is a cheap-to-compute DataFrame in which every key occurs at least as often as in ``df``.
        ``most_keys`` is forwarded to ``Table.upsert``.
        """
        valid, quarantined = self._divided(df, run, probe_df)
        self.published.upsert(valid, run, unique=False, most_keys=most_keys)
        return valid.rows.union(quarantined.rows)

    def upsert(self, df: DataFrame, run: str | None) -> DataFrame:
        """Upsert and return the rows of a model whose key must be unique. Raises ``AuditError`` on duplicate keys."""
        staged = self._checked(df)
        self.published.upsert(staged, run, unique=False)
        return staged.rows

    def replace(self, df: DataFrame, run: str | None) -> DataFrame:
        """Like ``upsert``, but overwrite the entire table."""
        staged = self._checked(df)
        self.published.replace(staged, run)
        return staged.rows

    def report(self, rebuilt_df: DataFrame | None = None) -> DataFrame:
        """Return a one-row summary of the latest run, read from the tables so a resumed run gives the same report.

        Pass the valid rows that the run rebuilt as ``rebuilt_df`` if they are only a subset of what it published.
        """
        published_df = self.published.read()
        orders_expr = (
            "count_of_orders" if "count_of_orders" in published_df.columns else "0"
        )
        value_expr = next(
            (
                name
                for name in ("life_time_value", "sum_of_orders")
                if name in published_df.columns
            ),
            "0",
        )
        combined_df = union_by_name(
            (
                self.published.last_batch() if rebuilt_df is None else rebuilt_df
            ).selectExpr("1 AS built"),
            self.held.read().selectExpr("1 AS built", "1 AS held"),
            published_df.selectExpr(
                "1 AS published", f"{orders_expr} AS orders", f"{value_expr} AS value"
            ),
        )
        return combined_df.agg(
            F.lit(self.name).alias("model_name"),
            *(
                F.count(status).alias(f"{status}_rows")
                for status in ("built", "held", "published")
            ),
            count_or_zero(F.sum("orders")).alias("published_orders"),
            money_sum("value").alias("published_value"),
        )

    def _checked(self, df: DataFrame) -> Staged:
        staging_path = f"{self._new_build()}/held=false"
        df.write.parquet(f"{self.folder}/{staging_path}")
        staged = self._staged([staging_path], df)
        if self.key:
            require_unique_key(staged.rows, [self.key])
        self.held.create(df.schema)
        return staged

    def _divided(
        self, df: DataFrame, run: str | None, probe_df: DataFrame
    ) -> tuple[Staged, Staged]:
        """Stage ``df`` in a single write, partitioned into valid and quarantined rows.

        All rows with a duplicate key are quarantined, because none of them is authoritative.
        """
        counted_df = with_window_metrics(
            df, [self.key], [], {"_copies": partition_sum(F.lit(1))}, probe_df
        )
        has_invalid_key = F.isnull(self.key) | (F.col("_copies") > 1)
        staging_path = self._new_build()
        counted_df.select(*df.columns, has_invalid_key.alias("held")).write.parquet(
            f"{self.folder}/{staging_path}", partitionBy="held"
        )
        staging_location = Location(self.spark, f"{self.folder}/{staging_path}")
        valid, quarantined = (
            self._staged(
                [
                    f"{staging_path}/{name}"
                    for name in staging_location.names(f"held={flag}")
                ],
                df,
            )
            for flag in ("false", "true")
        )
        self.held.replace(quarantined, run)
        if quarantined.paths:
            log.warning(
                "%s: rows with a null or repeated %s are held back in %s",
                self.name,
                self.key,
                self.held.path,
            )
        return valid, quarantined

    def _new_build(self) -> str:
        """Return a new staging path outside both tables. Its rows become visible once a table version references it."""
        return f"{self.name}_builds/{uuid.uuid4().hex}"

    def _staged(self, paths: list[str], template_df: DataFrame) -> Staged:
        return Staged(
            paths,
            self.spark.read.schema(template_df.schema).parquet(
                *(f"{self.folder}/{path}" for path in paths)
            ),
        )
