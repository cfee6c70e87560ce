"""Build two heatmap layouts of each hand's improvements, using positions to avoid a global sort.

The *engineering* view shows every attribute in catalog order, with settings sorted by label. The
*clinical* view shows the responsive attributes, most responsive first, with settings sorted by
rank. In both, the first candidate without stimulation is pinned to the bottom for comparison,
even if it ranks first. The input is ranked unit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.numbers import DECIMALS
from kinerank.keys import CELL_KEY, UNIT_KEY
from kinerank.operators.summary import matrix_element_sql
from kinerank.tasks import spread

# If no absolute improvement in a view exceeds FLAT_THRESHOLD, its scale uses FLAT_COLOR_LIMIT.
FLAT_THRESHOLD = 1e-6
FLAT_COLOR_LIMIT = 0.1

CELLS_PER_PART = 500_000
"""Reports with more cells than this are split across multiple tasks before being exploded."""

REPORT_SCHEMA = (
    "patient_id string, view_name string, condition string, attribute string, baseline string, "
    "display_name string, row_pos bigint, col_pos bigint, improvement double, color_limit double, "
    "is_best boolean, is_pinned boolean"
)

# Sort keys for candidate i and attribute j in each view. A null key hides the attribute.
_VIEW_SORT_KEYS = {
    "engineering": ("conditions[i]", "IF(attributes[j] IS NULL, NULL, j)"),
    "clinical": (
        "array_position(ranking, i)",
        f"-round(responsiveness[j], {DECIMALS})",
    ),
}

_CELL_COLUMNS = (
    "display_name",
    "row_pos",
    "col_pos",
    "improvement",
    "color_limit",
    "is_best",
    "is_pinned",
)


def with_display_names(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the ``display_name`` of each row's attribute."""
    return df.withColumn("display_name", catalog.display_name("attribute"))


def build_view_layouts(units: DataFrame, *view_names: str) -> DataFrame:
    """Build one layout row per unit and non-empty view.

    Each row has the ``view_name``, the ``rows`` and ``columns`` indices in display order, and
    the ``color_limit``.
    """

    def view_struct_sql(name: str) -> str:
        row_key, column_key = _VIEW_SORT_KEYS[name]
        rows_sql = f"transform(candidates, i -> (conditions[i] <=> pinned, {row_key}, i AS at))"
        columns_sql = (
            f"transform(attributes, (name, j) -> ({column_key} AS key, name, j AS at))"
        )
        return f"""struct('{name}' AS view_name,
                          sort_array({rows_sql}).at AS rows,
                          filter(sort_array({columns_sql}), c -> c.key IS NOT NULL).at AS columns)"""

    with_candidates = with_computed_columns(
        units,
        candidates="array_compact(transform(improvements, (row, i) -> IF(row IS NULL, NULL, i)))",
        pinned="array_min(filter(conditions, c -> c != baseline AND contains(c, 'DBS Off')))",
    )
    views = with_candidates.selectExpr(
        "*", f"inline(array({', '.join(map(view_struct_sql, view_names))}))"
    )
    return with_color_limits(views.filter("size(rows) > 0 AND size(columns) > 0"))


def with_color_limits(views: DataFrame) -> DataFrame:
    """Add the ``color_limit`` of a symmetric scale covering the largest absolute improvement shown."""
    abs_gains = (
        "transform(flatten(transform(columns, j -> gains[j])), gain -> abs(gain))"
    )
    return with_computed_columns(
        views, color_limit=f"array_max({abs_gains})"
    ).withColumn(
        "color_limit",
        F.expr(f"IF(color_limit > {FLAT_THRESHOLD}, color_limit, {FLAT_COLOR_LIMIT}D)"),
    )


def explode_view_cells(
    views: DataFrame, catalog: Catalog, row_offset: str = "0"
) -> DataFrame:
    """Explode the output of ``build_view_layouts`` to one row per cell, including null cells."""
    view_rows = views.selectExpr("*", "posexplode(rows) AS (row_index, i)")
    cells = view_rows.selectExpr(
        "*", "posexplode(columns) AS (column_index, j)"
    ).selectExpr(
        *UNIT_KEY,
        "baseline",
        "view_name",
        "conditions[i] AS condition",
        "attributes[j] AS attribute",
        f"bigint({row_offset} + row_index + 1) AS row_pos",
        "bigint(column_index + 1) AS col_pos",
        f"{matrix_element_sql('improvements')} AS improvement",
        "color_limit",
        "i <=> get(ranking, 0) AS is_best",
        "conditions[i] <=> pinned AS is_pinned",
    )
    return with_display_names(cells, catalog)


def engineering_view(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the cells of every unit's engineering view."""
    return explode_view_cells(build_view_layouts(units, "engineering"), catalog).select(
        *CELL_KEY, *_CELL_COLUMNS
    )


def clinical_view(units: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the cells of every ranked unit's clinical view."""
    return explode_view_cells(build_view_layouts(units, "clinical"), catalog).select(
        *CELL_KEY, *_CELL_COLUMNS
    )


def report_views(units: DataFrame, hand: str = "Right") -> DataFrame:
    """Return both view layouts for the given hand of each patient."""
    return build_view_layouts(units.filter(F.col("hand") == hand), *_VIEW_SORT_KEYS)


def patient_report(
    units: DataFrame, catalog: Catalog, hand: str = "Right"
) -> DataFrame:
    """Return the cells of ``report_views`` with their ``view_name`` and the patient's baseline."""
    rows_per_chunk = f"int(greatest({CELLS_PER_PART} DIV size(columns), 1))"
    chunks = (
        report_views(units, hand)
        .withColumn(
            "above", F.expr(f"explode(sequence(0, size(rows) - 1, {rows_per_chunk}))")
        )
        .withColumn("rows", F.expr(f"slice(rows, above + 1, {rows_per_chunk})"))
    )
    # Hashing ignores nulls, so the first (usually only) chunk is partitioned by patient alone.
    repartitioned = spread(chunks, "patient_id", F.expr("nullif(above, 0)"))
    return explode_view_cells(repartitioned, catalog, "above").select(
        "patient_id", "view_name", "condition", "attribute", "baseline", *_CELL_COLUMNS
    )
