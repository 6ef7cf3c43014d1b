"""Share the published models with other teams as SQL catalog tables and as a change feed between two builds."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.catalog import get_schema_name
from ordermart.operators.lookback import sources_as_of
from ordermart.operators.stacking import union_by_name
from ordermart.plans.nightly import nightly_run
from ordermart.plans.publishing import MODEL_KEYS
from ordermart.session import run_concurrently, target_folder
from ordermart.sinks import Table
from ordermart.sources import SCHEMAS, Source, read_table


def published_model_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Publish the six models in ``schema``, then read them back through the catalog and profile each column.

    ``schema`` has the form ``catalog.schema``. It defaults to a session catalog schema derived from the target.
    """
    folder = target_folder(spark, target)
    schema = schema or get_schema_name(folder)
    nightly_run(spark, source, folder, schema=schema)
    return union_by_name(
        *(
            _profile_columns(spark.table(f"{schema}.{name}"), name)
            for name in MODEL_KEYS
        )
    )


def model_change_feed(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    old_build: str | None = None,
    new_build: str | None = None,
    old_as_of: datetime = datetime(2024, 12, 1),
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return the rows inserted, deleted or updated between two builds (target folders of ``nightly_run``).

    Each model's changes overwrite the table ``<model>_changes``, including the full ``old`` and ``new`` rows. An
    omitted build is created from the sources; the old build then uses only rows loaded before ``old_as_of``.
    """
    folder = target_folder(spark, target)

    def get_or_create_build(build_path: str | None, as_of: datetime | None) -> str:
        if build_path:
            return build_path
        sources = {name: read_table(spark, source, name) for name in SCHEMAS}
        output_path = target_folder(spark, None)
        nightly_run(
            spark,
            sources_as_of(sources, as_of) if as_of else sources,
            output_path,
            resume=False,
        )
        return output_path

    def write_changes(name: str, key: str) -> DataFrame:
        table = Table(spark, f"{folder}/{name}_changes")
        table.replace(
            diff_rows(
                *(Table(spark, f"{path}/{name}").read() for path in build_paths),
                key,
                tolerance,
            )
        )
        row_key = F.col(key).cast("string").alias("row_key")
        return table.read().select(
            F.lit(name).alias("model_name"), row_key, "change_type", "changed_columns"
        )

    build_paths = run_concurrently(
        spark,
        [
            partial(get_or_create_build, old_build, old_as_of),
            partial(get_or_create_build, new_build, None),
        ],
    )
    return union_by_name(
        *run_concurrently(
            spark,
            [
                partial(write_changes, name, key)
                for name, key in MODEL_KEYS.items()
                if key
            ],
        )
    )


def diff_rows(
    old_df: DataFrame, new_df: DataFrame, key: str, tolerance: float
) -> DataFrame:
    """Return the rows that differ, matched on ``key``. For doubles, ``tolerance`` is relative (absolute below 1)."""

    def is_changed(column: str, data_type: str) -> Column:
        old_value = F.col("old")[column]
        new_value = F.col("new")[column]
        is_unequal = ~old_value.eqNullSafe(new_value)
        if data_type != "double":
            return is_unequal
        scale = F.greatest(F.abs(old_value), F.abs(new_value), F.lit(1.0))
        return F.coalesce(F.abs(old_value - new_value) > tolerance * scale, is_unequal)

    joined = old_df.select(key, F.struct("*").alias("old")).join(
        new_df.select(key, F.struct("*").alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(is_changed(column, data_type), column)
            for column, data_type in new_df.dtypes
        ),
    )
    diff = joined.withColumns(
        {
            "change_type": change_type,
            "changed_columns": F.when(change_type == "update", changed_columns),
        }
    )
    return diff.filter(~F.col("changed_columns").eqNullSafe(""))


def _profile_columns(df: DataFrame, model_name: str) -> DataFrame:
    """Profile all columns in one scan. Doubles get no distinct count; zero-weight rows keep empty tables listed."""
    value_exprs = [
        f"IF({name} IS NULL, NULL, '')" if data_type == "double" else f"string({name})"
        for name, data_type in df.dtypes
    ]
    cells = union_by_name(
        df.selectExpr(
            f"posexplode(array({', '.join(value_exprs)})) AS (place, value)",
            "1 AS weight",
        ),
        df.sparkSession.range(0, len(value_exprs), numPartitions=1).selectExpr(
            "int(id) AS place", "0 AS weight"
        ),
    )
    value_counts = cells.groupBy("place", "value").agg(F.sum("weight").alias("rows"))
    name, data_type = (F.lit(list(items))[F.col("place")] for items in zip(*df.dtypes))
    return (
        value_counts.groupBy("place")
        .agg(
            F.lit(model_name).alias("model_name"),
            name.alias("column_name"),
            (F.col("place") + 1).alias("column_position"),
            data_type.alias("data_type"),
            F.sum("rows").alias("table_rows"),
            F.sum(F.when(F.isnull("value"), F.col("rows")).otherwise(0)).alias(
                "null_rows"
            ),
            F.when(data_type != "double", F.count("value")).alias("distinct_values"),
        )
        .drop("place")
    )
