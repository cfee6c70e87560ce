"""Scalability tests for physical plans: scans, shuffles, spilling and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from kinerank import analyze, analyze_measurements, scratch
from kinerank.keys import SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.operators.ordering import with_positions
from kinerank.operators.skew import skew_safe_join, with_hash_chunks
from kinerank.queries import QUERIES
from kinerank.sources.tables import Tables


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows, two thirds of which share the same key and value."""
    return spark.range(30_000, numPartitions=6).selectExpr(
        "id", "IF(id % 3 = 0, id, -1) AS key", "double(key) AS value"
    )


@pytest.mark.parametrize(
    "name",
    [
        "optimal_effect",
        "clinical_view",
        "hand_congruence",
        "scale_sensitivity",
        "shrinkage_sensitivity",
    ],
)
def test_scoring_scans_once_and_shuffles_only_aggregates(
    spark, awkward_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_tables))
    assert plan_text.count("FileScan") == 1
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange (.*)", plan_text)
    ]
    assert shuffle_keys[::-1] == [
        [*TRIAL_KEY, "other"],
        [*SETTING_KEY, "other"],
        ["patient_id"],
    ]
    assert not re.search(
        "Join|Window|Python|Arrow|Cartesian|SinglePartition", plan_text
    )
    assert not re.search("upload_id|line_no|recorded_at|arrived_at", plan_text)


@pytest.mark.parametrize(
    "name",
    ["responsiveness_scores", "dynamic_weights", "rank_settings", "best_setting"],
)
def test_ranking_shuffles_only_aggregates_without_collect_functions(
    spark, awkward_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_tables))
    assert plan_text.count("FileScan") == 1
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange (.*)", plan_text)
    ]
    assert shuffle_keys[::-1] == [
        [*TRIAL_KEY, "other"],
        [*SETTING_KEY, "other"],
        ["patient_id"],
    ]
    assert not re.search(
        "Join|collect_|Python|Arrow|Cartesian|SinglePartition", plan_text
    )
    assert not re.search("upload_id|line_no|recorded_at|arrived_at", plan_text)


@pytest.mark.parametrize("name", ["trial_means", "condition_matrix", "baseline_values"])
def test_mean_queries_scan_once_without_collect_functions(
    spark, awkward_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_tables))
    assert (plan_text.count("FileScan"), plan_text.count("Exchange")) == (1, 3)
    assert not re.search(
        "Join|collect_|Python|Arrow|Cartesian|SinglePartition", plan_text
    )


def test_ranks_hand_with_many_settings_when_window_spills(spark, configure):
    configure({"spark.sql.windowExec.buffer.spill.threshold": "5000"})
    n = 50_000
    measurements = spark.range(n + 1).selectExpr(
        "'p' AS patient_id",
        "'Left' AS hand",
        "'Pr' || id AS condition",
        "'Frequency' AS attribute",
        "1e9 + id AS value",
    )
    analysis = analyze_measurements(measurements, baseline="Pr0")
    assert analysis.weights.first().responsiveness == pytest.approx(
        (n * (n + 1) / 12) ** 0.5
    )
    best = analysis.best.first()
    assert (best.condition, best.runner_up, best.n_scored) == (
        f"Pr{n}",
        f"Pr{n - 1}",
        n,
    )
    assert (best.score, best.margin) == pytest.approx((n, 1))


@pytest.mark.parametrize("name", ["leave_one_attribute_out", "baseline_sensitivity"])
def test_sensitivity_variants_are_partitioned_by_unit_and_chunk(
    spark, awkward_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_tables))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for keys in re.findall(r"Exchange (.*)", plan_text)
    ]
    assert (plan_text.count("FileScan"), len(shuffle_keys), shuffle_keys[0]) == (
        1,
        4,
        [*UNIT_KEY, "start"],
    )
    assert not re.search(
        "Join|Window|Python|Arrow|Cartesian|SinglePartition", plan_text
    )


def test_analysis_status_scans_trials_once(spark, awkward_tables, plan):
    plan_text = plan(QUERIES["analysis_status"](spark, awkward_tables))
    assert plan_text.count("FileScan") == len(
        ["trials_raw", "patient_folders", "baseline_overrides"]
    )


def test_file_names_are_parsed_per_trial_not_per_line(spark, awkward_tables, plan):
    scan_stage = plan(QUERIES["rank_settings"](spark, awkward_tables)).rsplit(
        "Exchange", 1
    )[1]
    assert not re.search(r"(lower|RLIKE|regexp_extract)\(file_name", scan_stage)


def test_hand_filter_is_applied_before_first_shuffle(spark, awkward_tables, plan):
    trials_df = Tables(spark, awkward_tables)["trials_raw"]
    scan_stage = plan(analyze(trials_df, hand="Right").report()).rsplit("Exchange", 1)[
        1
    ]
    assert re.search(r"Filter .*Contains\(lower\(file_name#\d+\), right\)", scan_stage)


def test_files_are_parsed_once_without_shuffle(spark, awkward_tables, plan):
    plan_text = plan(QUERIES["read_trials"](spark, awkward_tables))
    assert plan_text.count("regexp_extract_all(csv_text") == 1
    assert "Exchange" not in plan_text


def test_skew_join_splits_hot_key_when_followed_by_aggregation(
    skewed, configure, many_partitions, plan
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    totals_df = joined_df.groupBy("key").agg(F.sum(F.col("id") * F.col("count")))
    assert len(totals_df.collect()) == 10_001
    assert "skew=true" in plan(totals_df)


def test_hot_key_is_hashed_into_balanced_chunks(skewed):
    chunk_sizes_df = (
        with_hash_chunks(skewed, ["key"], "id", 1000).groupBy("key", "chunk").count()
    )
    assert chunk_sizes_df.agg(F.max("count")).first()[0] < 1200


def test_skewed_sort_value_is_spread_across_partitions(skewed, many_partitions):
    ordered_df = with_positions(skewed, ["key"], "value", "id").where("key = -1")
    positions = ordered_df.select(
        "position", F.spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(positions.position) == list(range(20_000))
    assert positions.task.value_counts().max() < 10_000


def test_local_temp_dir_fallback_raises_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._create_temp_dir("yarn")
