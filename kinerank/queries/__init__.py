"""Predefined queries over a folder of tables.

Each query takes a SparkSession and the folder path and returns a DataFrame. Queries that write
output also accept ``out``, the output folder, which defaults to a new scratch folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kinerank.queries import (
    analysis,
    batch,
    cohort,
    ingest,
    insights,
    models,
    quality,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (ingest, analysis, batch, cohort, quality, insights, models, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
"""Registry of query functions, keyed by name."""
