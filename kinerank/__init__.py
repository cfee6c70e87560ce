"""Rank deep brain stimulation settings from hand-movement trials at cohort scale with Spark."""

from kinerank.catalog import STANDARD_CATALOG, Attribute, Catalog
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.operators.measurements import clean_measurements
from kinerank.plans.analysis import Analysis, analyze, analyze_measurements

__all__ = [
    "DEFAULT_BASELINE",
    "STANDARD_CATALOG",
    "Analysis",
    "Attribute",
    "Catalog",
    "analyze",
    "analyze_measurements",
    "clean_measurements",
]
