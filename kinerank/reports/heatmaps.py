"""Per-patient heatmap reports with the engineering and clinical views side by side."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.operators.summary import matrix_element_sql
from kinerank.operators.views import report_views
from kinerank.reports.page import (
    GRID_COLOR,
    MUTED_TEXT_COLOR,
    Color,
    Page,
    estimate_text_width,
)
from kinerank.sources.folders import is_legal_name
from kinerank.tasks import flat_map_rows, spread

NO_REPORT_MESSAGE = "The latest analysis gave no report for this patient."
NOT_DRAWN_MESSAGE = "The report of the latest analysis was not drawn."

_TITLES = {
    "engineering": "(A) Engineering view: settings by label, all attributes",
    "clinical": "(B) Clinical view: settings by score, attributes by responsiveness",
}
_WORSE = (0.46, 0.16, 0.51)
_UNCHANGED = (0.94, 0.94, 0.93)
_BETTER = (0.11, 0.47, 0.22)
_GOLD = (0.93, 0.68, 0.0)
_MARGIN = 30
_GRID_TOP = 125
_CELL = 18
_LABEL_SIZE = 9
_REPORT_BATCH_SIZE = 128


def report_file_name(patient_id: Column | str) -> Column:
    """Build the report file name, omitting the patient ID if it would make the name invalid."""
    name = F.format_string("report_%s_engineering_vs_clinical.pdf", patient_id)
    return F.when(is_legal_name(name), name).otherwise(
        "report_engineering_vs_clinical.pdf"
    )


def draw_placeholder_page(text: str) -> bytes:
    """Render a placeholder PDF to replace a stale report."""
    page = Page(420, 80)
    page.text(_MARGIN, 44, text, 12)
    return page.to_pdf()


def draw_patient_reports(
    units: DataFrame, catalog: Catalog, hand: str = "Right"
) -> DataFrame:
    """Return one row per patient whose ranked unit has a view, with the PDF in ``content``."""
    # Normalise improvements to [-1, 1]; infinite values map to the ends of the color scale.
    intensity_sql = f"nanvl({matrix_element_sql('improvements')} / color_limit, sign({matrix_element_sql('improvements')}))"
    cells_sql = f"""flatten(transform(columns, (j, x) -> filter(
        transform(rows, (i, y) -> array(x, y, {intensity_sql})), cell -> cell[2] IS NOT NULL)))"""
    attribute_names = F.expr("transform(columns, j -> attributes[j])")
    view = F.struct(
        "view_name",
        "color_limit",
        F.expr("transform(rows, i -> conditions[i]) AS rows"),
        F.transform(attribute_names, catalog.display_name).alias("columns"),
        F.expr(f"flatten({cells_sql}) AS shaded"),
        F.expr("array_position(rows, coalesce(get(ranking, 0), -1)) AS best_row"),
    )
    views = report_views(units, hand).select(
        "patient_id", "baseline", view.alias("view")
    )
    patients = (
        spread(views, "patient_id")
        .groupBy("patient_id", "baseline")
        .agg(F.collect_list("view").alias("views"))
    )
    schema = "patient_id string, baseline string, n_views int, n_cells bigint, content binary"
    reports = flat_map_rows(patients, _draw_report, schema, _REPORT_BATCH_SIZE)
    return reports.withColumn("file_name", report_file_name("patient_id"))


def _draw_report(patient_id: str, baseline: str, views: np.ndarray) -> Iterator[tuple]:
    views = sorted(views, key=lambda view: _TITLES[view["view_name"]])
    title = f"Patient report: {patient_id} (baseline: {baseline})"
    row_label_width = 8 + max(
        estimate_text_width(row, _LABEL_SIZE) for row in views[0]["rows"]
    )
    column_label_height = 8 + max(
        estimate_text_width(column, _LABEL_SIZE) for column in views[0]["columns"]
    )
    widths = [
        max(row_label_width + len(view["columns"]) * _CELL, 360) + 2 * _MARGIN
        for view in views
    ]
    page = Page(
        max(sum(widths), estimate_text_width(title, 16) + _MARGIN) + _MARGIN,
        _GRID_TOP + len(views[0]["rows"]) * _CELL + column_label_height + _MARGIN,
    )
    page.text(_MARGIN, 40, title, 16)
    for i, view in enumerate(views):
        _draw_view(page, _MARGIN + sum(widths[:i]), row_label_width, view)
    n_cells = sum(len(view["rows"]) * len(view["columns"]) for view in views)
    yield patient_id, baseline, len(views), n_cells, page.to_pdf()


def _draw_view(page: Page, left: float, row_label_width: float, view: dict) -> None:
    page.text(left, 72, _TITLES[view["view_name"]], 12)
    _draw_color_scale(page, left, 84, view["color_limit"])
    x_min = left + row_label_width
    x_max = left + row_label_width + len(view["columns"]) * _CELL
    bottom = _GRID_TOP + len(view["rows"]) * _CELL
    for i, label in enumerate(view["rows"]):
        page.text(
            left, _GRID_TOP + i * _CELL + 12, label, _LABEL_SIZE, MUTED_TEXT_COLOR
        )
    for j, i, intensity in view["shaded"].reshape(-1, 3).tolist():
        x, y = x_min + j * _CELL, _GRID_TOP + i * _CELL
        page.fill(x + 0.5, y + 0.5, _CELL - 1, _CELL - 1, _interpolate_color(intensity))
    page.line([(x_min, _GRID_TOP), (x_min, bottom), (x_max, bottom)], GRID_COLOR, 0.5)
    for j, label in enumerate(view["columns"]):
        page.text(
            x_min + j * _CELL + 6,
            bottom + 6,
            label,
            _LABEL_SIZE,
            MUTED_TEXT_COLOR,
            down=True,
        )
    if view["best_row"]:
        y_max = _GRID_TOP + view["best_row"] * _CELL
        y_min = y_max - _CELL
        outline = [
            (x_min, y_max),
            (x_min, y_min),
            (x_max, y_min),
            (x_max, y_max),
            (x_min - 1, y_max),
        ]
        page.line(outline, _GOLD, 2)
        page.text(x_max + 5, y_min + 12, "best", _LABEL_SIZE)


def _draw_color_scale(page: Page, left: float, top: float, limit: float) -> None:
    for step in range(21):
        page.fill(left + step * 9, top, 9, 9, _interpolate_color(step / 10 - 1))
    max_label = f"better, {limit:.3g}"
    page.text(left, top + 21, f"{-limit:.3g}, worse", 8, MUTED_TEXT_COLOR)
    page.text(left + 92, top + 21, "0", 8, MUTED_TEXT_COLOR)
    page.text(
        left + 200 - estimate_text_width(max_label, 8),
        top + 21,
        max_label,
        8,
        MUTED_TEXT_COLOR,
    )
    page.text(
        left + 205,
        top + 8,
        "improvement over baseline; white: no value",
        8,
        MUTED_TEXT_COLOR,
    )


def _interpolate_color(intensity: float) -> Color:
    end_color = _BETTER if intensity > 0 else _WORSE
    return tuple(
        mid + (end - mid) * abs(intensity) for mid, end in zip(_UNCHANGED, end_color)
    )
