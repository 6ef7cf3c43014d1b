"""Range-partition rows into ordered slices of roughly equal size, so that many tasks can process them in parallel."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ordermart.settings import MIN_SLICE_ROWS, SHUFFLE_PARTITIONS

SLICE = "_slice"

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 8
_SAMPLED_ROWS_PER_SLICE = 10
# Caps the sample size, which also limits the number of boundaries and the size of every per-slice summary.
_MAX_SAMPLED_ROWS = 250_000


class SliceBoundaries(NamedTuple):
    """Ascending boundary values, embedded in the query plan as literals.

    Fixed boundaries make slice assignment deterministic: it depends only on a row's values, so a retried task
    assigns the row to the same slice.
    """

    items: list
    element_type: DataType

    @classmethod
    def of(cls, values: Sequence, element_type: DataType) -> SliceBoundaries:
        return cls(list(values), element_type)

    @property
    def length(self) -> int:
        return len(self.items)

    @property
    def values(self) -> Column:
        """The boundaries as an array column. Passing them as JSON takes one JVM call instead of one per value."""
        return F.from_json(
            F.lit(json.dumps(self.items, default=str)), ArrayType(self.element_type)
        )

    def with_place(
        self, df: DataFrame, value: Column, output_col: str = SLICE
    ) -> DataFrame:
        """Add ``output_col`` with the number of boundaries strictly less than ``value``.

        Uses a binary search with one small projection per step, which Spark compiles. Each step receives only the
        boundaries it can compare against, so each boundary appears in the plan once. The final ``explode`` blocks
        predicate pushdown, because inlining the steps into one expression would take exponential space.
        """
        powers = range(max(1, self.length.bit_length()))
        level_boundaries = {}
        step_exprs = [f"0 AS _found_{len(powers)}"]
        for power in reversed(powers):
            index_col = f"_found_{power + 1}"
            step = 1 << power
            level_boundaries[f"_cuts_{power}"] = SliceBoundaries(
                self.items[step - 1 :: 2 * step], self.element_type
            ).values
            step_exprs.append(
                f"2 * {index_col} + IF(get(_cuts_{power}, {index_col}) < _sought, 1, 0) AS _found_{power}"
            )
        search_df = df.withColumns({**level_boundaries, "_sought": value}).selectExpr(
            "*", *step_exprs
        )
        return search_df.selectExpr(
            *(f"`{column}`" for column in df.columns),
            f"explode(array(_found_0)) AS {output_col}",
        )


class Sample(NamedTuple):
    """A sample with a few rows per planned slice, reusable for any sort order over the sampled columns."""

    rows: list[Row]
    schema: StructType

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Sample:
        """Collect a sample of ``columns`` to the driver. Scans ``df`` twice."""
        values_df = df.select(*columns)
        row_count = values_df.count()
        num_slices = min(
            _SLICES_PER_TASK * SHUFFLE_PARTITIONS.of(df),
            row_count // MIN_SLICE_ROWS.of(df),
        )
        sample_size = min(
            num_slices * _SAMPLED_ROWS_PER_SLICE, _MAX_SAMPLED_ROWS, row_count
        )
        return cls(
            (
                values_df.sample(sample_size / row_count, seed=0).collect()
                if sample_size
                else []
            ),
            values_df.schema,
        )

    def cuts(self, order_by: Sequence[str]) -> SliceBoundaries:
        """Return slice boundaries as distinct ``order_by`` structs, including any value that fills a whole slice."""
        values = [tuple(row[column] for column in order_by) for row in self.rows]
        values.sort(key=lambda row: [_sort_key(value) for value in row])
        boundary_values = dict.fromkeys(
            values[_SAMPLED_ROWS_PER_SLICE - 1 :: _SAMPLED_ROWS_PER_SLICE]
        )
        boundaries = [dict(zip(order_by, boundary)) for boundary in boundary_values]
        # Small tables get one all-null boundary. Otherwise the slice would be a constant and unusable as a join key.
        return SliceBoundaries.of(
            boundaries or [{}], StructType([self.schema[column] for column in order_by])
        )


def with_slices(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add the ``SLICE`` column, which is non-decreasing in ``order_by`` order (nulls first)."""
    return Sample.of(df, order_by).cuts(order_by).with_place(df, F.struct(*order_by))


def _sort_key(value: object) -> tuple:
    """Return a sort key that matches Spark's ascending order: null first, NaN last."""
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)
