"""Skew-resistant row numbers, running totals and previous values, per group or over a whole table.

A standard window sorts each group in a single task. Here, oversized groups are range-partitioned
into slices by sort key. The window runs on each slice, and a summary with one row per slice supplies
the carry-over from preceding slices. Slice boundaries come from a small sample, which affects load
balancing but not the result. If no group is oversized, the plan is a standard window.

The ``order_by`` columns must uniquely identify a row within its group; they sort ascending, nulls first.
The input is scanned more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

MIN_SLICE_ROWS = 500
MAX_SLICE_ROWS = 2_000_000
# Bounds the collected sample and the broadcast summary, regardless of table size.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 20

_SLICE_COLUMN = "_slice"


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    by: str | None = None,
    into: str = "position",
) -> DataFrame:
    """Add consecutive row numbers per group, starting at 1. Without ``by``, the table is one group."""
    slices = _SlicedRows.of(df, order_by, by)
    row_number = F.row_number().over(slices.window).cast("bigint")
    numbered_df = slices.rows.withColumn(into, row_number)
    if slices.large_groups is None:
        return numbered_df
    slice_sizes = slices.summarise([F.count("*").alias("_size")])
    row_offset = F.sum("_size").over(slices.earlier_slices).alias("_rows_before")
    return (
        slices.attach(numbered_df, slice_sizes, [row_offset])
        .withColumn(into, F.col(into) + F.zeroifnull("_rows_before"))
        .drop("_rows_before")
    )


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Add a column per entry in ``amounts`` with its cumulative sum in the group, including the current row."""
    slices = _SlicedRows.of(df, order_by, by)
    running_window = slices.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    summed_df = slices.rows.withColumns(
        {name: F.sum(amount).over(running_window) for name, amount in amounts.items()}
    )
    if slices.large_groups is None:
        return summed_df
    slice_totals = slices.summarise(
        [F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    carry_cols = {name: f"_carried_{name}" for name in amounts}
    carry_exprs = [
        F.sum(name).over(slices.earlier_slices).alias(carry_cols[name])
        for name in amounts
    ]
    return (
        slices.attach(summed_df, slice_totals, carry_exprs)
        .withColumns(
            {name: F.col(name) + F.zeroifnull(carry_cols[name]) for name in amounts}
        )
        .drop(*carry_cols.values())
    )


def with_previous_values(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Add a column per entry in ``values`` with its last non-null value in the group's preceding rows.

    To get the previous row's value even when it is null, as ``lag`` does, wrap it in a struct.
    """
    slices = _SlicedRows.of(df, order_by, by)
    preceding_window = slices.window.rowsBetween(Window.unboundedPreceding, -1)
    lagged_df = slices.rows.withColumns(
        {
            name: F.last(value, ignorenulls=True).over(preceding_window)
            for name, value in values.items()
        }
    )
    if slices.large_groups is None:
        return lagged_df
    sort_key = F.struct(*order_by)
    last_values = slices.summarise(
        [
            F.max_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
            for name, value in values.items()
        ]
    )
    carry_cols = {name: f"_carried_{name}" for name in values}
    carry_exprs = [
        F.last(name, True).over(slices.earlier_slices).alias(carry_cols[name])
        for name in values
    ]
    return (
        slices.attach(lagged_df, last_values, carry_exprs)
        .withColumns({name: F.coalesce(name, carry_cols[name]) for name in values})
        .drop(*carry_cols.values())
    )


@dataclass(frozen=True)
class _SlicedRows:
    """Rows tagged with a slice index, and a predicate that matches the groups that were split."""

    rows: DataFrame
    keys: list[str]
    order: list[str]
    large_groups: Column | None

    @classmethod
    def of(cls, df: DataFrame, order_by: Sequence[str], by: str | None) -> _SlicedRows:
        keys = [by] if by else []
        sort_keys_df = df.select(*keys, *order_by)
        boundaries = _choose_slice_boundaries(sort_keys_df, len(keys))
        if not boundaries:
            return cls(df, keys, list(order_by), None)
        large_groups = (
            _null_safe_isin(F.col(by), {boundary[0] for boundary in boundaries})
            if by
            else F.lit(True)
        )
        slice_index = F.when(
            large_groups, _slice_index(sort_keys_df, boundaries)
        ).otherwise(0)
        return cls(
            df.withColumn(_SLICE_COLUMN, slice_index),
            keys,
            list(order_by),
            large_groups,
        )

    @property
    def window(self) -> WindowSpec:
        partition_cols = (
            self.keys if self.large_groups is None else [*self.keys, _SLICE_COLUMN]
        )
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def earlier_slices(self) -> WindowSpec:
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)
        return slice_window.rowsBetween(Window.unboundedPreceding, -1)

    def summarise(self, aggregates: Sequence[Column]) -> DataFrame:
        """Aggregate the large groups to one row per slice, giving at most two rows per boundary."""
        return (
            self.rows.where(self.large_groups)
            .groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*aggregates)
        )

    def attach(
        self, df: DataFrame, summary: DataFrame, columns: Sequence[Column]
    ) -> DataFrame:
        """Join ``columns`` from the slice summary onto each row. The struct join key makes it null-safe."""
        slice_key = F.struct(*self.keys, _SLICE_COLUMN)
        lookup_df = summary.select(slice_key.alias("_slice_key"), *columns)
        keyed_df = df.withColumn("_slice_key", slice_key)
        return keyed_df.join(F.broadcast(lookup_df), "_slice_key", "left").drop(
            "_slice_key", _SLICE_COLUMN
        )


def _choose_slice_boundaries(sort_keys_df: DataFrame, n_keys: int) -> list[Row]:
    """Return the ascending sort keys at which new slices start. Groups that fit in one slice have none."""
    n_rows = sort_keys_df.count()
    parallelism = sort_keys_df.sparkSession.sparkContext.defaultParallelism
    rows_per_slice = max(
        MIN_SLICE_ROWS,
        min(n_rows / (2 * parallelism), MAX_SLICE_ROWS),
        n_rows / MAX_SLICES,
    )
    if n_rows <= rows_per_slice:
        return []
    sample = sort_keys_df.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE / rows_per_slice), seed=0
    ).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    groups = (list(group) for _, group in groupby(sample, key=lambda row: row[:n_keys]))
    return [
        boundary
        for group in groups
        for boundary in group[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
    ]


def _slice_index(sort_keys_df: DataFrame, boundaries: list[Row]) -> Column:
    """Count the boundaries at or before a row's sort key, using binary search over a literal array."""
    boundaries_json = json.dumps(
        [boundary.asDict() for boundary in boundaries], default=str
    )
    sorted_boundaries = F.from_json(
        F.lit(boundaries_json), f"array<{sort_keys_df.schema.simpleString()}>"
    )
    sort_key = F.struct(*sort_keys_df.columns)
    steps = [2**power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _null_safe_isin(key: Column, values: set) -> Column:
    is_in_values = key.isin(sorted(value for value in values if value is not None))
    return is_in_values | key.isNull() if None in values else is_in_values
