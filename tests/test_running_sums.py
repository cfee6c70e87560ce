"""Tests for running sums, which buffer few rows at a time and need only one sort."""

from kinerank.operators.ordering import with_running_sums
from tests.helpers import get_scan_ancestors, collect_sorted_tuples


def test_window_and_join_share_single_sort(spark, configure, many_partitions):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).selectExpr("id", "id % 2 AS key", "1 AS one")
    result_df = with_running_sums(df, ["key"], ["id"], total="one")
    [scan_ancestors] = (
        nodes for nodes in get_scan_ancestors(result_df) if "HashAggregate" not in nodes
    )
    assert scan_ancestors.count("Sort") == 1
    assert collect_sorted_tuples(result_df, "id", "total") == [
        (n, n // 2 + 1) for n in range(100)
    ]
