"""Ingest a directory tree of small CSV files into one Parquet table to avoid repeated listing."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.keys import TRIAL_KEY
from kinerank.operators import files
from kinerank.scratch import materialize
from kinerank.sources.folders import FolderTree, is_legal_name
from kinerank.sources.tables import write_table
from kinerank.tasks import spread


class IngestResult(NamedTuple):
    """The tables written by ``ingest_folders``."""

    measurements: DataFrame
    quarantine: DataFrame


def read_validated_files(tree: FolderTree, patients: DataFrame) -> DataFrame:
    """Read only the given patients' trial files and return their verdicts and parsed lines."""
    validated = files.validate_trials(tree.trial_files(patients))
    verdict = F.when(F.col("opened"), F.col("verdict")).otherwise(files.INACCESSIBLE)
    return validated.withColumn("verdict", verdict).drop("opened")


def write_files_to_tree(delivered_files: DataFrame, tree: FolderTree) -> DataFrame:
    """Write a table of files to a directory tree and return those rejected as ``impossible_path``.

    A path is rejected if it contains an illegal name or one of its ancestors is a file. Files are
    deduplicated by path, keeping the latest ``arrived_at`` and breaking ties by highest ``file_id``.
    """
    segments = F.split("file_name", "/")
    ancestors = F.transform(
        segments, lambda _, i: F.array_join(F.slice(segments, 1, i), "/")
    )
    paths = delivered_files.select(*TRIAL_KEY)
    is_legal = is_legal_name("patient_id") & F.forall(segments, is_legal_name)
    path_conflicts = (
        paths.filter(is_legal & F.col("file_name").contains("/"))
        .withColumn("ancestor", F.explode(ancestors))
        .join(
            paths.filter(is_legal).toDF("patient_id", "ancestor"),
            ["patient_id", "ancestor"],
        )
    )
    invalid_paths = materialize(
        paths.filter(~is_legal).union(path_conflicts.select(*TRIAL_KEY).distinct())
    )

    latest_first = Window.partitionBy(*TRIAL_KEY).orderBy(
        F.desc("arrived_at"), F.desc("file_id")
    )
    tree.write_files(
        spread(delivered_files, *TRIAL_KEY)
        .join(invalid_paths, list(TRIAL_KEY), "left_anti")
        .withColumn("age", F.row_number().over(latest_first))
        .filter("age = 1")
        .selectExpr(*TRIAL_KEY, "coalesce(csv_text, '') AS content")
    )
    return invalid_paths.withColumn("verdict", F.lit("impossible_path"))


def ingest_folders(
    tree: FolderTree,
    folder: str,
    catalog: Catalog = STANDARD_CATALOG,
    upstream_rejected: DataFrame | None = None,
) -> IngestResult:
    """Write the tree's ``measurements`` and a ``quarantine`` of its rejected files to a folder.

    ``upstream_rejected`` lists files rejected before reaching the tree; they are quarantined too.
    """
    validated = materialize(read_validated_files(tree, tree.patients()))
    measurements = files.extract_file_measurements(validated, catalog).select(
        *TRIAL_KEY, "line_no", "hand", "condition", "attribute", "value"
    )
    rejected = files.rejected(validated)
    quarantine = (
        rejected
        if upstream_rejected is None
        else rejected.unionByName(upstream_rejected)
    )
    return IngestResult(
        write_table(measurements, f"{folder}/measurements"),
        write_table(quarantine, f"{folder}/quarantine"),
    )
