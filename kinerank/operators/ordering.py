"""Exact positions, quantiles and running sums within groups of any size.

A window or ``percentile`` over a cohort-wide group would put the whole group into one task.
Instead, rows are range-partitioned into sorted, equal-sized slices, which can split large groups
and even runs of equal values. Group-wide windows see only one summary row per group and slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize


def with_positions(
    df: DataFrame, keys: Sequence[str], value_col: str, *tiebreak_cols: str
) -> DataFrame:
    """Add each row's 0-based ``position`` in its group and the group's non-null count ``n_values``.

    Rows are ordered by ``value_col``, nulls last, then by ``tiebreak_cols``. The ``keys`` columns
    must not be null.
    """
    partitioned = _range_partition_and_sort(df, keys, value_col, *tiebreak_cols)
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"),
        F.count(value_col).alias("_values"),
        F.min("_id").alias("_first"),
    )
    n_preceding = F.coalesce(
        F.sum("_rows").over(_preceding_partitions_window(keys)), F.lit(0)
    )
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (n_preceding - F.col("_first")).alias("_shift"),
        F.sum("_values").over(Window.partitionBy(*keys)).alias("n_values"),
    )
    # Every row matches, but a left join can be optimised away when neither new column is used.
    return partitioned.join(offsets, [*keys, "_slice"], "left").select(
        *df.columns, F.expr("_id + _shift AS position"), "n_values"
    )


def quantile(value_col: str, probability: float) -> Column:
    """Return a linearly interpolated quantile aggregate for the output of ``with_positions``."""
    index_sql = f"({probability}D * (n_values - 1))"
    lower = f"max(IF(position = floor({index_sql}), {value_col}, NULL))"
    upper = f"max(IF(position = ceil({index_sql}), {value_col}, NULL))"
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({index_sql} - floor({index_sql}))"
    )


def with_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, *tiebreak_cols: str
) -> DataFrame:
    """Add ``percentile``: the percentage of the group below the value, counting ties as half.

    Rows with a null value are dropped.
    """
    ordered = with_positions(df, keys, value_col, *tiebreak_cols)
    percentiles = ordered.groupBy(*keys, value_col).agg(
        F.expr(
            "100 * (min(position) + count(*) / 2) / nullif(max(n_values), 0) AS percentile"
        )
    )
    return skew_safe_join(ordered, percentiles, [*keys, value_col]).select(
        *df.columns, "percentile"
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    n_slices: int | None = None,
    **columns: str,
) -> DataFrame:
    """Add a running sum, including the current row, for each ``output_name=source_column``.

    ``n_slices`` sets the number of partitions and defaults to the session configuration.
    """
    return _with_running_aggregates(
        df,
        keys,
        order_by,
        columns,
        F.sum,
        lambda acc, x: F.zeroifnull(acc) + x,
        n_slices,
    )


def with_running_min(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **columns: str
) -> DataFrame:
    """Add a running minimum, including the current row, for each ``output_name=source_column``."""
    return _with_running_aggregates(df, keys, order_by, columns, F.min, F.least)


def _with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: dict[str, str],
    aggregate: Callable[[str], Column],
    combine: Callable[[str, Column], Column],
    n_slices: int | None = None,
) -> DataFrame:
    partitioned = _range_partition_and_sort(df, keys, *order_by, n_slices=n_slices)
    partition_aggs = partitioned.groupBy(*keys, "_slice").agg(
        *(aggregate(column).alias(name) for name, column in columns.items())
    )
    preceding_aggs = (
        aggregate(name).over(_preceding_partitions_window(keys)).alias(name)
        for name in columns
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Apply the window first: the join can reuse its sort order, but not vice versa.
    local_aggs = {
        f"_{name}": aggregate(column).over(running_window)
        for name, column in columns.items()
    }
    offsets = partition_aggs.select(*keys, "_slice", *preceding_aggs)
    repartitioned = (
        partitioned.repartition(n_slices, *keys, "_slice") if n_slices else partitioned
    )
    joined = repartitioned.withColumns(local_aggs).join(offsets, [*keys, "_slice"])
    running_aggs = {name: combine(name, F.col(f"_{name}")) for name in columns}
    return joined.withColumns(running_aggs).drop("_slice", "_id", *local_aggs)


def _range_partition_and_sort(
    df: DataFrame, keys: Sequence[str], *order_by: str, n_slices: int | None = None
) -> DataFrame:
    # Range boundaries are sampled, so materialise the result to keep repeated reads consistent.
    sort_key = [F.asc_nulls_last(column) for column in (*keys, *order_by)]
    partition_args = [n_slices, *sort_key] if n_slices else sort_key
    ordered = df.repartitionByRange(*partition_args).sortWithinPartitions(*sort_key)
    id_cols = {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    return materialize(ordered.withColumns(id_cols))


def _preceding_partitions_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
