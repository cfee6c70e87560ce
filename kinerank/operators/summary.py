"""Collect each hand's trial means into one row holding a condition-by-attribute matrix.

A *unit row* (one per patient and hand) has these array columns:

- ``conditions``: the condition labels that have a value, in logical order;
- ``attributes``: the catalog attributes (null if never recorded), then any non-catalog attributes;
- ``means`` and ``counts``: one array per condition, with an element per catalog attribute;
- ``other_means`` and ``other_counts``: one map per non-catalog attribute, keyed by the indices of
  the conditions that recorded it;
- ``tried``: all condition labels of the unit, with or without a value.

Only catalog attributes are stored densely, so row size scales with the number of distinct recorded
cells, not with the number of trials or with conditions times non-catalog attributes.
``matrix_element_sql`` and ``column`` read the dense and sparse parts as a single matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions import labels
from kinerank.functions.evaluation import (
    with_computed_columns,
    with_independent_columns,
)
from kinerank.keys import SETTING_KEY, UNIT_KEY
from kinerank.operators.tallies import means_from_aggregates


def build_unit_matrices(
    setting_aggregates: DataFrame, catalog: Catalog, *extra_keys: str
) -> DataFrame:
    """Build one unit row per combination of patient, hand and any ``extra_keys`` columns."""
    setting = F.struct(
        labels.condition_sort_key("condition"), "condition", "known", "others"
    )
    units = (
        _group_by_setting(
            setting_aggregates.repartition("patient_id", *extra_keys), extra_keys
        )
        .groupBy(*UNIT_KEY, *extra_keys)
        .agg(F.sort_array(F.collect_list(setting)).alias("settings"))
        .withColumn("tried", F.col("settings.condition"))
    )
    return _align_matrices(drop_empty_conditions(units), catalog)


def drop_empty_conditions(units: DataFrame) -> DataFrame:
    """Filter each unit's ``settings`` to those with at least one non-null mean."""
    has_mean = (
        "coalesce(array_max(s.known.means), array_max(s.others.means)) IS NOT NULL"
    )
    return with_computed_columns(units, settings=f"filter(settings, s -> {has_mean})")


def matrix_element_sql(matrix: str, i: str = "i", j: str = "j") -> str:
    """Return SQL for the element at condition ``i`` and attribute ``j``, null if missing."""
    other_index = _other_attribute_index_sql(matrix, j)
    return (
        f"IF({other_index} < 0, {matrix}[{i}][{j}], other_{matrix}[{other_index}][{i}])"
    )


def column(matrix: str, j: str = "j") -> str:
    """Return SQL for the array of a matrix's non-null values for attribute ``j``."""
    other_index = _other_attribute_index_sql(matrix, j)
    return f"""array_compact(IF({other_index} < 0, transform({matrix}, row -> row[{j}]),
                                             map_values(other_{matrix}[{other_index}])))"""


def explode_conditions(
    units: DataFrame, *passthrough_cols: str, **matrices: str
) -> DataFrame:
    """Explode to one row per unit and ``condition``, indexed by ``row``.

    ``passthrough_cols`` are carried over unchanged. Each keyword argument maps an output column
    name to the array column that supplies the condition's element.
    """
    arrays = {"condition": "conditions", **matrices}
    # arrays_zip returns null if any input is null, but pads an empty array with nulls.
    zip_args = ", ".join(f"coalesce({array}, array())" for array in arrays.values())
    element_exprs = (f"element.`{i}` AS {name}" for i, name in enumerate(arrays))
    exploded = units.selectExpr(
        *UNIT_KEY,
        *passthrough_cols,
        f"posexplode(arrays_zip({zip_args})) AS (`row`, element)",
    )
    return exploded.selectExpr(*UNIT_KEY, *passthrough_cols, "`row`", *element_exprs)


def explode_attributes(df: DataFrame) -> DataFrame:
    """Explode each row to one row per non-null ``attribute`` of its unit, with index ``j``."""
    exploded = df.selectExpr("*", "posexplode(attributes) AS (j, attribute)")
    return exploded.filter("attribute IS NOT NULL")


def order_conditions(conditions: DataFrame, *partition_cols: str) -> DataFrame:
    """Add the sort key ``condition_key`` and the rank within each group, ``condition_pos``."""
    window = Window.partitionBy(*partition_cols).orderBy("condition_key", "condition")
    return conditions.withColumn(
        "condition_key", labels.condition_sort_key("condition")
    ).withColumn("condition_pos", F.dense_rank().over(window).cast("bigint"))


def _group_by_setting(
    setting_aggregates: DataFrame, extra_keys: Sequence[str]
) -> DataFrame:
    """Collect each setting's means and counts into ``known`` (catalog attributes) and ``others``."""
    stats = F.struct(means_from_aggregates().alias("means"), "counts").alias("row")
    other_struct = "struct(other, row.means[0] AS means, row.counts[0] AS counts)"
    return (
        setting_aggregates.select(*SETTING_KEY, *extra_keys, "other", stats)
        .groupBy(*SETTING_KEY, *extra_keys)
        .agg(
            F.expr("first(IF(other IS NULL, row, NULL), true) AS known"),
            F.expr(f"collect_list(IF(other IS NULL, NULL, {other_struct})) AS others"),
        )
    )


def _align_matrices(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Convert ``settings`` to matrices, sorting non-catalog cells to group them by attribute."""

    def dense_matrix_sql(field: str) -> str:
        null_row = f"array_repeat(NULL, {len(catalog.names)})"
        return f"transform(settings, setting -> coalesce(setting.known.{field}, {null_row}))"

    recorded_attributes = F.transform(
        catalog.name_array(),
        lambda name, j: F.when(
            F.exists("counts", lambda row: row[j].isNotNull()), name
        ),
    )
    flattened = with_independent_columns(
        units,
        conditions="settings.condition",
        means=dense_matrix_sql("means"),
        counts=dense_matrix_sql("counts"),
        cells="""sort_array(flatten(transform(settings, (setting, i) -> transform(
            setting.others, o -> struct(o.other, i AS i, o.means, o.counts)))))""",
    )
    grouped = with_computed_columns(
        flattened,
        starts="""array_compact(transform(cells, (c, n) ->
            IF(c.other = get(cells, n - 1).other, NULL, n)))""",
        others="""transform(starts, (start, n) ->
            slice(cells, start + 1, coalesce(get(starts, n + 1), size(cells)) - start))""",
    )
    aligned = with_independent_columns(
        grouped,
        other_means="transform(others, o -> map_from_arrays(o.i, o.means))",
        other_counts="transform(others, o -> map_from_arrays(o.i, o.counts))",
        attributes=F.concat(
            recorded_attributes, F.expr("transform(others, o -> o[0].other)")
        ),
    )
    return aligned.drop("settings", "cells", "starts", "others")


def _other_attribute_index_sql(matrix: str, j: str) -> str:
    return f"({j} - size(attributes) + size(other_{matrix}))"
