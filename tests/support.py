"""Test helpers for building source tables from tuples and comparing results regardless of row order."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ordermart.plain_sql import load_reference_sql
from ordermart.sinks import Table
from ordermart.sources import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def parse_time(text: str) -> datetime:
    """Parse ``MM-DD`` or ``MM-DD hh:mm`` as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def source_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table for a source. Omitted trailing values default to null, and ``loaded_at`` to 2024-01-01."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(
        [
            {"loaded_at": parse_time("01-01"), **dict(zip(schema.names, row))}
            for row in rows
        ],
        schema,
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each of the six source tables as a single Parquet file. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            source_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_source_files(folder: Path, **tables: Iterable[tuple]) -> str:
    """Add a Parquet file to each source table's directory. Omitted tables get a file with no rows."""
    for name in SCHEMAS:
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            source_table(name, tables.get(name, [])),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(folder)


def make_df(spark, **columns: Iterable) -> DataFrame:
    table = pa.table({name: list(values) for name, values in columns.items()})
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def query_duckdb(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples. Floats only break ties, so rounding error cannot reorder otherwise distinct rows."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if value is None or isinstance(value, float) else (1, value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, job, folder: str) -> None:
    """Assert that the result has the same columns, types and rows as the output of the job's reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb(folder, load_reference_sql(job))
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stopping(
    table_name: str, label: str | None = None, after_commit: bool = False
) -> Iterator[None]:
    """Inject a failure just before or after a commit to the named table, and assert that the block raises it."""
    original_commit = Table._commit

    def commit_with_failure(table, version):
        should_fail = table.path.endswith(f"/{table_name}") and label in (
            None,
            version.label,
        )
        if after_commit or not should_fail:
            original_commit(table, version)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_commit", commit_with_failure)
        yield


@contextmanager
def counting_work(spark) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's input (``read``) and shuffle write (``shuffled``) record counts."""
    sc, metrics = spark.sparkContext, Counter()

    def run_marker_stage() -> int:
        sc.setJobGroup(group_id := uuid.uuid4().hex, "marker")
        spark.range(1).collect()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        (job_id,) = sc.statusTracker().getJobIdsForGroup(group_id)
        return max(sc.statusTracker().getJobInfo(job_id).stageIds)

    first_stage_id = run_marker_stage() + 1
    yield metrics
    for stage_id in filter(
        sc.statusTracker().getStageInfo, range(first_stage_id, run_marker_stage())
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached RDDs to simulate losing the single local executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
