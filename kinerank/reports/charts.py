"""Cohort box plots and bar charts, one of each per metric and hand.

A large cohort has too many outliers to collect into one row. One task renders a chart's axes and
boxes, while its points are rendered in parallel as bounded-size parts and streamed into one PDF.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.operators.cohort import CHART_KEYS, GROUP_KEYS
from kinerank.operators.skew import skew_safe_join
from kinerank.reports.page import (
    GRID_COLOR,
    TEXT_COLOR,
    MUTED_TEXT_COLOR,
    Page,
    draw_square_markers,
    estimate_text_width,
)
from kinerank.scratch import materialize
from kinerank.tasks import flat_map_rows, spread

POINTS_PER_PART = 50_000

_BLUE = (0.53, 0.71, 0.94)
_LEFT = 80
_TOP = 90
_HEIGHT = 300
_SLOT = 28
_MARK = 16
_POINT = 3
_CHART_KEY_SCHEMA = "metric_name string, hand string, chart string"


class RenderedCharts(NamedTuple):
    """Chart metadata and PDF parts. Pass ``content`` to ``page.document`` in ``part`` order."""

    charts: DataFrame
    parts: DataFrame


def draw_cohort_charts(
    statistics: DataFrame, outliers: DataFrame, points_per_part: int = POINTS_PER_PART
) -> RenderedCharts:
    """Render charts from the combined columns of ``cohort_mean_sem`` and ``cohort_distribution``.

    Each metric and hand gets a ``box_plot`` and a ``bar_chart``, identified by the ``chart`` column.
    Box plots show every row of ``outliers`` as a point, with the count in ``n_outliers``.
    """
    outlier_bounds = outliers.groupBy(*GROUP_KEYS).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    boxes = statistics.join(outlier_bounds, list(GROUP_KEYS), "left").withColumns(
        {
            "low": F.least("low", "whisker_low"),
            "high": F.greatest("high", "whisker_high"),
        }
    )
    sorted_by_mean = F.sort_array(
        F.collect_list(F.struct("bar_pos", F.struct("*").alias("row")))
    )
    charts = boxes.groupBy(*CHART_KEYS).agg(sorted_by_mean["row"].alias("attributes"))
    schema = f"""{_CHART_KEY_SCHEMA}, n_attributes int, n_outliers bigint, parts array<binary>,
        boxes array<struct<attribute_name: string, n_points: bigint, x: double,
                           ends: array<double>, heights: array<double>>>"""
    base_charts = materialize(flat_map_rows(charts, _draw_frames, schema))
    base_parts = base_charts.selectExpr(
        *CHART_KEYS, "chart", "posexplode(parts) AS (index, content)"
    )
    parts = base_parts.withColumn("x", F.lit(0.0)).unionByName(
        _draw_points(
            base_charts.select(*CHART_KEYS, F.inline("boxes")),
            outliers,
            points_per_part,
        )
    )
    return RenderedCharts(
        base_charts.drop("parts", "boxes"),
        parts.select(
            *CHART_KEYS, "chart", F.struct("x", "index").alias("part"), "content"
        ),
    )


def _draw_points(
    boxes: DataFrame, outliers: DataFrame, points_per_part: int
) -> DataFrame:
    """Render outliers by interpolating from a box's value range to its y coordinates.

    ``ends`` bounds all of the box's values, and ``heights`` holds the matching y coordinates.
    """

    def draw_part(
        values: np.ndarray, ends: np.ndarray, heights: np.ndarray, x: float, **key
    ) -> Iterator[tuple]:
        content = draw_square_markers(
            x, np.interp(values, ends, heights).tolist(), _POINT, MUTED_TEXT_COLOR
        )
        yield key["metric_name"], key["hand"], "box_plot", x, key["index"], content

    part_index = F.pmod(
        F.xxhash64("patient_id"), F.ceil(F.col("n_points") / points_per_part)
    )
    points = skew_safe_join(outliers, boxes, GROUP_KEYS).withColumn("index", part_index)
    grouped = spread(points, *GROUP_KEYS, "index").groupBy(
        *GROUP_KEYS, "index", "x", "ends", "heights"
    )
    part_values = grouped.agg(F.sort_array(F.collect_list("value")).alias("values"))
    return flat_map_rows(
        part_values,
        draw_part,
        f"{_CHART_KEY_SCHEMA}, x double, index bigint, content binary",
        16,
    )


def _draw_frames(
    metric_name: str, hand: str, attributes: np.ndarray
) -> Iterator[tuple]:
    title = f"{metric_name}, {hand} (n = {attributes[0]['n_patients']})"
    n_outliers = sum(row["n_outliers"] for row in attributes)
    yield metric_name, hand, "box_plot", len(attributes), n_outliers, *_draw_box_plot(
        title, attributes
    )
    yield metric_name, hand, "bar_chart", len(attributes), 0, _draw_bar_chart(
        title, attributes
    ), []


def _draw_box_plot(
    title: str, attributes: np.ndarray
) -> tuple[list[bytes], list[tuple]]:
    bounds = [(row["low"], row["high"]) for row in attributes]
    caption = (
        "Quartiles, whiskers and outlying patients, whose number stands above each box"
    )
    page, to_y = _draw_axes(title, caption, attributes, np.ravel(bounds).tolist())
    boxes = []
    for i, row in enumerate(attributes):
        x = _LEFT + (i + 0.5) * _SLOT
        page.line(
            [(x, to_y(row["whisker_low"])), (x, to_y(row["whisker_high"]))],
            MUTED_TEXT_COLOR,
        )
        page.fill(
            x - _MARK / 2,
            to_y(row["q3"]),
            _MARK,
            to_y(row["q1"]) - to_y(row["q3"]),
            _BLUE,
        )
        page.line(
            [
                (x - _MARK / 2, to_y(row["median"])),
                (x + _MARK / 2, to_y(row["median"])),
            ],
            TEXT_COLOR,
        )
        count_label = str(row["n_outliers"])
        page.text(
            x - estimate_text_width(count_label, 7) / 2,
            _TOP - 8,
            count_label,
            7,
            MUTED_TEXT_COLOR,
        )
        boxes.append(
            (
                row["attribute_name"],
                row["n_outliers"],
                x,
                bounds[i],
                [*map(to_y, bounds[i])],
            )
        )
    return page.parts(), boxes


def _draw_bar_chart(title: str, attributes: np.ndarray) -> list[bytes]:
    means = np.array([row["mean_value"] for row in attributes])
    errors = np.array([row["sem"] or 0 for row in attributes])
    bounds = [0, *(means - errors), *(means + errors)]
    page, to_y = _draw_axes(title, "Mean and standard error", attributes, bounds)
    for i, (mean, error) in enumerate(zip(means, errors)):
        x = _LEFT + (i + 0.5) * _SLOT
        page.fill(x - _MARK / 2, to_y(mean), _MARK, to_y(0) - to_y(mean), _BLUE)
        page.line([(x, to_y(mean - error)), (x, to_y(mean + error))], TEXT_COLOR)
    return page.parts()


def _draw_axes(
    title: str, caption: str, attributes: np.ndarray, values: list[float]
) -> tuple[Page, Callable[[float], float]]:
    """Return a page with one x-axis label per attribute and a function mapping values to y."""
    span = max(max(values) - min(values), 1e-6)
    magnitude = 10 ** math.floor(math.log10(span / 8))
    step = next(m * magnitude for m in (1, 2, 5, 10) if m * magnitude >= span / 8)
    first_tick = math.floor(min(values) / step)
    last_tick = max(math.ceil(max(values) / step), first_tick + 1)

    def to_y(value: float) -> float:
        return _TOP + _HEIGHT * (last_tick - value / step) / (last_tick - first_tick)

    labels = [row["attribute_name"] for row in attributes]
    right = _LEFT + len(labels) * _SLOT
    label_height = max(estimate_text_width(label, 9) for label in labels)
    page = Page(
        max(right, 480, estimate_text_width(title, 14)) + 60,
        _TOP + _HEIGHT + label_height + 30,
    )
    page.text(30, 36, title, 14)
    page.text(30, 54, caption, 10, MUTED_TEXT_COLOR)
    for tick in (i * step for i in range(first_tick, last_tick + 1)):
        page.line([(_LEFT, to_y(tick)), (right, to_y(tick))], GRID_COLOR, 0.5)
        page.text(
            _LEFT - 6 - estimate_text_width(f"{tick:g}", 9),
            to_y(tick) + 3,
            f"{tick:g}",
            9,
            MUTED_TEXT_COLOR,
        )
    for i, label in enumerate(labels):
        page.text(
            _LEFT + (i + 0.5) * _SLOT - 3,
            _TOP + _HEIGHT + 8,
            label,
            9,
            MUTED_TEXT_COLOR,
            down=True,
        )
    return page, to_y
