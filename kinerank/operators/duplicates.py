"""Find duplicate trial files and the patient folders that they link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import parse_number
from kinerank.keys import TRIAL_KEY
from kinerank.operators.files import filter_accepted
from kinerank.operators.graph import connected_components
from kinerank.operators.ordering import with_positions, with_running_sums
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize

MIN_MEASUREMENTS = 5
"""Files with fewer distinct measurements can be equal by chance."""

# Sort patients by this many of their largest duplicate groups. The order affects only performance.
_MAX_SORT_KEY_GROUPS = 16


def find_duplicate_trial_files(validated: DataFrame, catalog: Catalog) -> DataFrame:
    """Return files that have the same set of attribute-value pairs as another file.

    File names, layout, line order and number format are ignored. Each file's content is hashed
    map-side with SHA-256, so only digests are shuffled.
    """
    pairs = F.transform(
        "lines",
        lambda line: F.struct(
            catalog.standard_name(line["attribute_raw"]).alias("attribute"),
            (parse_number(line["value_raw"]) + 0.0).alias("value"),
        ),
    )
    contents = with_computed_columns(
        filter_accepted(validated),
        pairs=F.sort_array(pairs),
        # Duplicates are adjacent after sorting; array_distinct would compare every pair of structs.
        content="""filter(pairs, (pair, i) -> pair.attribute IS NOT NULL
                                              AND pair.value IS NOT NULL
                                              AND pair IS DISTINCT FROM get(pairs, i - 1))""",
    )
    file_digests = materialize(
        contents.filter(F.size("content") >= MIN_MEASUREMENTS).selectExpr(
            "file_id", *TRIAL_KEY, "unhex(sha2(to_json(content), 256)) AS digest"
        )
    )
    duplicate_groups = (
        file_digests.groupBy("digest")
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.count("*").alias("n_files"),
            F.count_distinct("patient_id").alias("n_patients"),
        )
        .filter("n_files > 1")
    )
    return skew_safe_join(file_digests, duplicate_groups, ["digest"]).drop("digest")


def find_linked_patient_folders(duplicates: DataFrame) -> DataFrame:
    """Group patients who are linked by duplicate trials, directly or transitively.

    ``n_linked`` counts the patients who share a trial with this one directly.
    """
    # A ``circle`` is a duplicate group: the patients who have the same file content. Member pairs
    # are never enumerated.
    members = materialize(
        duplicates.filter("n_patients > 1")
        .selectExpr(
            "first_file_id AS circle", "n_patients AS circle_size", "patient_id"
        )
        .distinct()
    )
    representatives = members.groupBy("circle").agg(F.min("patient_id").alias("leader"))
    edges = skew_safe_join(members, representatives, ["circle"]).select(
        "patient_id", "leader"
    )
    components = connected_components(edges).toDF("patient_id", "group_id")
    component_sizes = components.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return (
        skew_safe_join(components, component_sizes, ["group_id"])
        .join(_count_direct_links(members), "patient_id")
        .select("patient_id", "group_id", "group_size", "n_linked")
    )


def _count_direct_links(members: DataFrame) -> DataFrame:
    """Count the other distinct patients in the union of each patient's duplicate groups.

    Sorting patients by their largest groups turns each group into a few contiguous intervals, so a
    file copied to a third of the cohort needs two boundaries instead of O(n^2) pairs. A sweep over
    the boundaries then gives each patient's count from the length of the union of their intervals.
    """
    group_order = F.struct(-F.col("circle_size"), "circle")
    largest_first = Window.partitionBy("patient_id").orderBy(group_order)
    sort_keys = (
        members.withColumn("nth", F.row_number().over(largest_first))
        .filter(F.col("nth") <= _MAX_SORT_KEY_GROUPS)
        .groupBy("patient_id")
        .agg(F.sort_array(F.collect_list(group_order)).alias("largest"))
    )
    positions = with_positions(sort_keys, [], "largest", "patient_id").select(
        "patient_id", "position"
    )
    deltas = skew_safe_join(members, positions, ["patient_id"]).selectExpr(
        "circle", "stack(2, position, 1, position + 1, -1) AS (border, step)"
    )
    group_boundaries = skew_safe_join(
        members, _sum_boundary_deltas(deltas, "circle"), ["circle"]
    )
    patient_boundaries = _sum_boundary_deltas(group_boundaries, "patient_id")
    depths = with_running_sums(
        patient_boundaries, ["patient_id"], ["border"], depth="step"
    )
    union_length = "sum(CASE depth WHEN 0 THEN border WHEN step THEN -border END)"
    return depths.groupBy("patient_id").agg(F.expr(f"{union_length} - 1 AS n_linked"))


def _sum_boundary_deltas(deltas: DataFrame, key: str) -> DataFrame:
    """Sum interval start and end deltas by ``key`` and boundary, dropping those that cancel out."""
    return (
        deltas.groupBy(key, "border")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
