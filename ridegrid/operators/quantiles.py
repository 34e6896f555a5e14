"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module works
on value counts, with one row per distinct value. The counts are range-partitioned, sorted and
ranked with a two-level cumulative sum, so a large group is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.operators.joins import null_safe_join
from ridegrid.workspace import materialise

# A slice holds at most 2^12 distinct values.
_SLICE_BITS = 12


def sort_into_slices(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort ``(*keys, value, n)`` rows by key and value and split them into small numbered slices."""
    sorted_counts = value_counts.repartitionByRange(
        *keys, "value"
    ).sortWithinPartitions(*keys, "value")
    slice_id = F.shiftright(F.monotonically_increasing_id(), _SLICE_BITS)
    # Range boundaries are resampled on each evaluation, so materialise the slices before reuse.
    return materialise(sorted_counts.withColumn("_slice", slice_id))


def with_positions(
    sliced_df: DataFrame, keys: Sequence[str], only_near: Sequence[float] = ()
) -> DataFrame:
    """Rank the rows from :func:`sort_into_slices` in ascending order within each group.

    Adds ``group_n``, the number of values in the group, and ``last_position``, the 1-based position
    of the last of the row's ``n`` occurrences. If ``only_near`` lists quantile probabilities, only
    the slices containing those quantiles are returned.
    """
    group_window = Window.partitionBy(*keys)
    slice_offsets = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.expr("sum(n) AS _size"))
        .withColumns(
            {
                "_offset": F.sum("_size").over(group_window.orderBy("_slice"))
                - F.col("_size"),
                "group_n": F.sum("_size").over(group_window),
            }
        )
    )
    if only_near:
        predicates = (
            f"{_quantile_position_expr(p)} - _offset BETWEEN 1 AND _size"
            for p in only_near
        )
        slice_offsets = slice_offsets.filter(" OR ".join(predicates))
    slice_window = Window.partitionBy("_slice", *keys).orderBy("value")
    return (
        null_safe_join(sliced_df, slice_offsets, ["_slice", *keys], "inner")
        .withColumn("last_position", F.col("_offset") + F.sum("n").over(slice_window))
        .drop("_slice", "_size", "_offset")
    )


def value_at_position(position_expr: str) -> Column:
    """Return an aggregate over :func:`with_positions` output for the value at a given position.

    ``position_expr`` is a SQL expression in terms of ``group_n``.
    """
    return F.expr(f"min(value) FILTER (WHERE last_position >= {position_expr})")


def quantile(probability: float) -> Column:
    """Return an aggregate for the smallest value whose empirical CDF is at least ``probability``."""
    return value_at_position(_quantile_position_expr(probability))


def median() -> Column:
    """Return an aggregate for the median, averaging the two middle values of even-sized groups."""
    return (quantile(0.5) + value_at_position("group_n DIV 2 + 1")) / 2


def _quantile_position_expr(probability: float) -> str:
    return f"ceil({probability}BD * group_n)"
