"""Exact ranks and medians computed from histograms.

A window over raw rows sorts each group in a single task. A decimal(5,2) has fewer than 200,000
distinct values, so a window over the group's histogram stays small regardless of group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr


def with_cumulative_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add `below` and `above`: the number of rows in the group with smaller and larger values.

    `histogram` must have one row per group and value, with the row count in `frequency`.
    """
    window = Window.partitionBy(*group_cols).orderBy(value_col)
    running_total = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("frequency").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return histogram.withColumns(
        {"below": running_total - col("frequency"), "above": total - running_total}
    )


def build_cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return `frequency`, `below` and `above` per group and value, for joining back to `df`."""
    histogram = df.groupBy(*group_cols, value_col).agg(count("*").alias("frequency"))
    return with_cumulative_counts(histogram, group_cols, value_col)


def median(value_col: str) -> Column:
    """Return a median aggregate over `with_cumulative_counts` output (mean of the middle values)."""
    middle_expr = f"IF(abs(below - above) <= frequency, {value_col}, NULL)"
    return expr(f"(min({middle_expr}) + max({middle_expr})) / 2")
