"""Deduplicate trials that were delivered more than once or from multiple sources.

A *version* is one row per delivery: the trial key, its ``lines`` and a ``version`` to order by. The
latest arrival fully replaces the others. Ties are broken by preferring a file over an upload, then
the higher id, then the feed with the higher precedence. An upload can span several *parts* with
that schema, each timestamped by its own latest line, until ``get_latest_versions`` merges them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinerank.functions.evaluation import with_computed_columns
from kinerank.keys import TRIAL_KEY
from kinerank.operators import files
from kinerank.operators.combining import pre_aggregate, with_distinct_lines

VERSIONS_SCHEMA = (
    "patient_id string, file_name string, "
    "version struct<arrived_at: timestamp, is_file: boolean, id: bigint, precedence: int>, "
    "lines array<struct<line_no: int, attribute_raw: string, value_raw: string>>"
)

_RAW_COLUMNS = ("attribute_raw", "value_raw")
_LINE_COLUMNS = ("line_no", *_RAW_COLUMNS)


def extract_upload_versions(rows: DataFrame, precedence: int = 0) -> DataFrame:
    """Pre-aggregate a feed of trial rows into partial upload versions, without a shuffle."""
    list_aggs = {name: (name, "list") for name in _LINE_COLUMNS}
    parts = pre_aggregate(
        rows, (*TRIAL_KEY, "upload_id"), arrived_at=("arrived_at", "max"), **list_aggs
    )
    version = _version_struct(F.col("arrived_at"), False, "upload_id", precedence)
    return parts.select(*TRIAL_KEY, version, F.arrays_zip(*list_aggs).alias("lines"))


def extract_file_versions(validated: DataFrame) -> DataFrame:
    """Convert accepted files to versions. A header-only file becomes a version with no lines."""

    def with_line_no(line: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("line_no"),
            *(line[name].alias(name) for name in _RAW_COLUMNS),
        )

    version = _version_struct(F.col("arrived_at"), True, "file_id", 0)
    lines = F.transform("lines", with_line_no).alias("lines")
    return files.filter_accepted(validated).select(*TRIAL_KEY, version, lines)


def get_latest_versions(*versions: DataFrame) -> DataFrame:
    """Return each trial's latest version, with the lines of all its parts merged and deduplicated.

    The latest part always belongs to the latest version, so one shuffle and one sort are enough to
    both select the version and merge its parts.
    """
    latest_first = Window.partitionBy(*TRIAL_KEY).orderBy(F.desc("version"))
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    predicates = (
        f"version.{field} <=> newest.{field}"
        for field in ("is_file", "id", "precedence")
    )
    unioned = with_computed_columns(reduce(DataFrame.union, versions), lines="lines")
    # One array per field compresses much better than an array of structs.
    parts = unioned.select(
        *TRIAL_KEY, "version", *(f"lines.{name}" for name in _LINE_COLUMNS)
    )
    latest_parts = parts.withColumn(
        "newest", F.first("version").over(full_window)
    ).filter(" AND ".join(predicates))
    lines = F.collect_list(F.arrays_zip(*_LINE_COLUMNS)).over(full_window)
    row_num = F.row_number().over(latest_first)
    merged = latest_parts.withColumns({"lines": lines, "age": row_num}).filter(
        "age = 1"
    )
    return with_distinct_lines(
        merged.select(*TRIAL_KEY, "version", F.flatten("lines").alias("lines"))
    )


def explode_version_lines(versions: DataFrame) -> DataFrame:
    """Explode versions into raw trial rows, each with a ``source`` of ``upload`` or ``file``."""
    source = "IF(version.is_file, 'file', 'upload') AS source"
    lines = versions.selectExpr(*TRIAL_KEY, source, "inline(lines)")
    return lines.select(*TRIAL_KEY, "line_no", "source", *_RAW_COLUMNS)


def _version_struct(
    arrived_at: Column, is_file: bool, id_col: str, precedence: int
) -> Column:
    return F.struct(
        arrived_at.alias("arrived_at"),
        F.lit(is_file).alias("is_file"),
        F.col(id_col).alias("id"),
        F.lit(precedence).alias("precedence"),
    ).alias("version")
