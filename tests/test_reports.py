"""Tests that the generated PDFs are valid and match the source tables."""

import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinerank.plans.cohort_report import build_cohort_report
from kinerank.queries import QUERIES
from kinerank.reports.charts import draw_cohort_charts
from tests.helpers import run_sql_definition


def extract_page_commands(pdf: bytes) -> str:
    """Validate the PDF structure and xref offsets, and return the page's drawing commands."""
    assert pdf.startswith(b"%PDF-1.4") and pdf.endswith(b"%%EOF\n")
    xref = pdf[int(pdf.split()[-2]) :]
    assert xref.startswith(b"xref")
    for object_id, offset in enumerate(re.findall(rb"(\d{10}) 00000 n", xref), start=1):
        assert pdf[int(offset) :].startswith(b"%d 0 obj" % object_id)
    content_ids = re.findall(rb"(\d+) 0 R", re.search(rb"/Contents \[(.*?)\]", pdf)[1])
    headers = (
        re.search(rb"\n%b 0 obj\n<< /Length (\d+) .*\nstream\n" % n, pdf)
        for n in content_ids
    )
    commands = b"".join(
        zlib.decompress(pdf[h.end() :][: int(h[1])]) for h in headers
    ).decode()
    root_id = re.search(rb"/Root (\d+) 0 R", xref)[1]
    assert b"\n%b 0 obj\n<< /Type /Catalog" % root_id in pdf
    assert not re.search(r"\b(nan|inf)\b", commands)
    return commands


def texts(commands: str) -> list[str]:
    return [
        bytes.fromhex(text).decode("cp1252")
        for text in re.findall(r"<(\w*)> Tj", commands)
    ]


def test_renders_one_report_per_patient_with_all_cells(spark, awkward_tables, tmp_path):
    reports = QUERIES["render_patient_reports"](
        spark, awkward_tables, str(tmp_path)
    ).collect()
    cells = (
        run_sql_definition(awkward_tables, "patient_report")
        .to_pandas()
        .groupby("patient_id")
    )
    assert {row.patient_id: row.n_cells for row in reports} == cells.size().to_dict()
    for row in reports:
        patient_cells = cells.get_group(row.patient_id)
        commands = extract_page_commands(
            (tmp_path / "patients" / row.patient_id / row.file_name).read_bytes()
        )
        labels = texts(commands)
        rows = patient_cells[patient_cells.col_pos == 1].sort_values(
            ["view_name", "row_pos"], ascending=[False, True]
        )
        assert row.baseline in labels[0]
        assert [text for text in labels if text.startswith("Med O")] == list(
            rows.condition
        )
        assert labels.count("best") == rows.is_best.sum()
        assert commands.count("17.0 17.0 re f") == patient_cells.improvement.count()


def parse_rectangles(commands: str, width: float) -> np.ndarray:
    """Return (left, top, height) for each rectangle of the given width, in drawing order."""
    matches = re.findall(rf"(\S+) (\S+) {width:.1f} (\S+) re f", commands)
    return np.array(matches, dtype=float).reshape(-1, 3)


def fit_y_axis_scale(commands: str) -> np.poly1d:
    """Fit a linear mapping from data values to page y-coordinates using the axis tick labels."""
    ticks = re.findall(r"/F 9.0 Tf 1 0 0 -1 \S+ (\S+) Tm <(\w+)>", commands)
    values = [float(bytes.fromhex(text)) for _, text in ticks]
    return np.poly1d(np.polyfit(values, [float(y) - 3 for y, _ in ticks], 1))


def test_charts_plot_means_quartiles_and_outliers_at_correct_positions(
    spark, awkward_tables, tmp_path
):
    charts = QUERIES["render_cohort_charts"](
        spark, awkward_tables, str(tmp_path)
    ).collect()
    boxes, bars, outliers = (
        run_sql_definition(awkward_tables, f"cohort_{name}").to_pandas()
        for name in ("distribution", "mean_sem", "outliers")
    )
    groups = boxes.merge(bars).sort_values("bar_pos").groupby(["metric_name", "hand"])
    assert sorted(row[:3] for row in charts) == [
        (*key, chart) for key in groups.groups for chart in ("bar_chart", "box_plot")
    ]
    assert sum(row.n_outliers for row in charts) == len(outliers) > 0
    for row in charts:
        commands, stats = extract_page_commands(
            Path(row.path).read_bytes()
        ), groups.get_group(row[:2])
        y_scale, (lefts, tops, heights) = (
            fit_y_axis_scale(commands),
            parse_rectangles(commands, 16).T,
        )
        top, bottom = (
            (stats.q3, stats.q1) if row.chart == "box_plot" else (stats.mean_value, 0)
        )
        names = list(stats.attribute_name)
        assert [text for text in texts(commands) if text in names] == names
        assert tops == pytest.approx(y_scale(top), abs=0.2)
        assert tops + heights == pytest.approx(y_scale(bottom), abs=0.2)
        points = parse_rectangles(commands, 3)[:, :2] + 1.5
        assert len(points) == row.n_outliers
        if row.chart == "box_plot":
            for outlier in outliers.merge(stats.assign(x=lefts + 8)).itertuples():
                assert (
                    np.abs(points - [outlier.x, y_scale(outlier.value)])
                    .sum(axis=1)
                    .min()
                    < 0.2
                )


def test_overlapping_outliers_are_all_rendered_across_partitions(
    spark, tmp_path, many_partitions
):
    values_df = spark.range(10_000).selectExpr(
        "'effect' AS metric_name",
        "'Left' AS hand",
        "'Frequency' AS attribute_name",
        "string(id) AS patient_id",
        "IF(id < 2000, 100 + id % 2 * 1e-9, id % 7) AS value",
    )
    report = build_cohort_report(values_df)
    points_df = draw_cohort_charts(*report, points_per_part=100).parts.where(
        "part.x > 0"
    )
    assert points_df.select(F.spark_partition_id()).distinct().count() > 1
    point_counts = [
        zlib.decompress(row.content).count(b" re f") for row in points_df.collect()
    ]
    assert (len(point_counts), sum(point_counts)) == (20, 2000) and max(
        point_counts
    ) < 150
    [chart] = (
        report.draw(str(tmp_path), points_per_part=100)
        .where("chart = 'box_plot'")
        .collect()
    )
    pdf = Path(chart.path).read_bytes()
    assert (
        len(parse_rectangles(extract_page_commands(pdf), 3)) == chart.n_outliers == 2000
    )
    assert chart.n_bytes == len(pdf)
