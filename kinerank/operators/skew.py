"""Join and grouping helpers for data with skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.functions.names import unique_column_name


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup table of any size that has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small and otherwise splits skewed
    partitions, unless a downstream operator could reuse the join's partitioning. Adding a hash of
    the keys as an extra join key prevents that reuse, so the split is always allowed and a
    downstream aggregation uses a map-side combine.
    """
    hash_col = unique_column_name("route", rows, lookup)
    left, right = (df.withColumn(hash_col, F.xxhash64(*keys)) for df in (rows, lookup))
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


def with_hash_chunks(
    rows: DataFrame, keys: Sequence[str], id_col: str, chunk_size: int
) -> DataFrame:
    """Hash-partition each group by ``id_col`` into chunks of up to roughly ``chunk_size`` IDs.

    Adds the distinct ID count as ``group_size`` and each row's ``chunk``. Reads ``rows`` twice.
    """
    group_sizes = rows.groupBy(*keys).agg(F.count_distinct(id_col).alias("group_size"))
    n_chunks = F.ceil(F.col("group_size") / chunk_size)
    chunk_id = F.pmod(F.xxhash64(id_col), n_chunks)
    return skew_safe_join(rows, group_sizes, keys).withColumn("chunk", chunk_id)
