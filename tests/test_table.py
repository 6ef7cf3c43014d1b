"""Tests for published tables: upserts, appends, partition overwrites and interrupted writes."""

from __future__ import annotations

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermart.files import Location
from ordermart.operators.audits import AuditError
from ordermart.sinks import Table
from ordermart.sources import SchemaError
from tests.support import (
    assert_same_rows,
    counting_work,
    make_df,
    get_physical_plan,
    stopping,
)

INITIAL_ROWS = [("a", 1), ("b", 2)]
JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture
def table(spark, target):
    table = Table(spark, f"{target}/letters", ["key"])
    table.replace(make_df(spark, key="ab", value=[1, 2]), "first")
    return table


def list_data_files(table: Table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_upsert_updates_inserts_keeps_other_rows_and_is_idempotent(spark, table):
    for _ in range(2):
        table.upsert(make_df(spark, key="bc", value=[None, 3]), "second")
        assert_same_rows(
            Table(spark, table.path).read(), [("a", 1), ("b", None), ("c", 3)]
        )
        assert_same_rows(table.read_before("second"), INITIAL_ROWS)
    assert table.label() == "second"


def test_upsert_of_new_keys_writes_only_the_batch(spark, table):
    files_before = list_data_files(table)
    table.upsert(make_df(spark, key="c", value=[3]))
    assert_same_rows(
        spark.read.parquet(*map(str, list_data_files(table) - files_before)), [("c", 3)]
    )
    assert files_before < list_data_files(table)


@pytest.mark.parametrize("keys", [["c", "c"], ["c", None]])
def test_upsert_rejects_duplicate_or_null_keys(spark, table, keys):
    with pytest.raises(AuditError):
        table.upsert(make_df(spark, key=keys, value=[3, 3]))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_upsert_rejects_schema_mismatch(spark, table):
    with pytest.raises(SchemaError):
        table.upsert(make_df(spark, key="c", value=["three"]))
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, table):
    batch = make_df(spark, key="abc", value=[7, 8, 9])
    with pytest.raises(Exception, match="broken row"):
        table.upsert(
            batch.withColumn(
                "value",
                F.when(F.col("key") == "c", F.raise_error("broken row")).otherwise(0),
            )
        )
    with stopping("letters"):
        table.upsert(batch)
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.upsert(batch)
    assert_same_rows(table.read(), batch)


def test_upserts_and_deletes_match_reference_dict_without_merge_on_read(spark, table):
    rng, expected = random.Random(2), dict(INITIAL_ROWS)
    for _ in range(7):
        batch = {key: rng.randrange(-2, 6) for key in rng.sample("abcdefg", 3)}
        batch_df = make_df(spark, key=batch, value=batch.values())
        table.upsert(batch_df.filter("value >= 0"), remove=batch_df.filter("value < 0"))
        expected = {
            key: value for key, value in (expected | batch).items() if value >= 0
        }
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(spark.read.parquet(*table.read().inputFiles()), expected.items())
    assert "Exchange" not in get_physical_plan(
        table.read()
    ) and "Join" not in get_physical_plan(table.read())


def test_upsert_rewrites_only_files_with_matching_keys(spark, target):
    table = Table(spark, target, ["id"])
    table.replace(spark.range(0, 400, numPartitions=4))
    files_before = set(table.read().inputFiles())
    table.upsert(spark.range(5, 7))
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert_same_rows(table.read(), spark.range(400))


def test_upsert_of_most_keys_keeps_unmatched_rows_and_shuffles_each_key_once(
    spread, target
):
    table = Table(spread, target, ["id"])
    unmatched_keys = [None, -1, -1]
    table.replace(make_df(spread, id=[*unmatched_keys, *range(2000)], value=[1] * 2003))
    with counting_work(spread) as metrics:
        table.upsert(
            make_df(spread, id=range(2001), value=[2] * 2001),
            unique=False,
            most_keys=True,
        )
    assert_same_rows(
        table.read(),
        [(key, 1) for key in unmatched_keys] + [(key, 2) for key in range(2001)],
    )
    assert table.last_batch().count() == 2001 and metrics["shuffled"] < 4200


def test_catalog_name_resolves_to_latest_committed_version(spark, table):
    table.give_name("spark_catalog.alphabet.letters")
    with stopping("letters"):
        table.upsert(make_df(spark, key="a", value=[0]))
    assert_same_rows(spark.sql("SELECT * FROM alphabet.letters"), INITIAL_ROWS)
    Table(spark, table.path, ["key"]).upsert(make_df(spark, key="bc", value=[5, 6]))
    registered_df = spark.newSession().table("spark_catalog.alphabet.letters")
    assert_same_rows(registered_df, [("a", 1), ("b", 5), ("c", 6)])
    assert "Exchange" not in get_physical_plan(registered_df)


def test_appends_accumulate_rows(spark, target):
    table = Table(spark, target)
    df = make_df(spark, value=[1, 1])
    table.create(df.schema)
    assert table.read().isEmpty()
    table.append(df)
    table.append(df)
    table.create(df.schema)
    assert table.read().count() == 4


def test_overwrites_selected_partitions_or_whole_table(spark, target):
    table = Table(spark, target, partition_by="month")
    table.replace(
        make_df(spark, month=[JANUARY, FEBRUARY, MARCH, None], value=[1, 2, 3, 4])
    )
    table.replace_partitions(
        make_df(spark, month=[FEBRUARY], value=[20]), [FEBRUARY, MARCH]
    )
    assert_same_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 20), (None, 4)])

    with pytest.raises(ValueError, match="beyond"):
        table.replace_partitions(make_df(spark, month=[JANUARY], value=[0]), [MARCH])
    table.replace(make_df(spark, month=[MARCH], value=[30]))
    assert_same_rows(table.read(), [(MARCH, 30)])


def test_reading_unpublished_table_raises(spark, target):
    assert not Table(spark, target).exists()
    with pytest.raises(FileNotFoundError):
        Table(spark, target).read()


def test_version_file_is_never_overwritten(spark, target):
    file = Location(spark, f"{target}/version")
    file.create_text("één")
    with pytest.raises(FileExistsError):
        file.create_text("twee")
    assert file.read_text() == "één"


def test_table_supports_uri_paths_with_spaces(spark, tmp_path):
    table = Table(spark, f"file://{tmp_path}/sales marts/letters", ["key"])
    for value in (1, 2, 3):
        table.upsert(make_df(spark, key=["a", str(value)], value=[value, 0]))
    assert_same_rows(table.read(), [("a", 3), ("1", 0), ("2", 0), ("3", 0)])
    table.give_name("marts.letters")
    assert_same_rows(spark.table("marts.letters"), table.read())
