"""Pivot per-attribute values to one column per attribute, and unpivot them to long format."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog, complex_literal
from kinerank.keys import SETTING_KEY

# Leaves room for a position suffix within the 32-character name limit of SAS and Stata.
_MAX_NAME_LENGTH = 24


class Matrix(NamedTuple):
    """A wide ``table`` whose trailing columns correspond to ``attributes``, in order."""

    table: DataFrame
    attributes: tuple[str, ...]

    @property
    def keys(self) -> list[str]:
        """The columns that identify a row."""
        return self.table.columns[: len(self.table.columns) - len(self.attributes)]

    @property
    def value_columns(self) -> list[str]:
        """The name of each attribute's column."""
        return self.table.columns[len(self.keys) :]

    def cells(self) -> DataFrame:
        """Unpivot to one row per non-null ``value``, with ``attribute`` and 1-based ``col_pos``."""
        values_sql = f"CAST(array({', '.join(f'`{name}`' for name in self.value_columns)}) AS array<double>)"
        long_df = self.table.selectExpr(
            *self.keys, f"posexplode({values_sql}) AS (index, value)"
        )
        return long_df.filter("value IS NOT NULL").select(
            *self.keys,
            F.get(complex_literal(self.attributes, "array<string>"), "index").alias(
                "attribute"
            ),
            F.expr("index + 1L AS col_pos"),
            "value",
        )


def condition_matrix(
    long_df: DataFrame,
    value_col: str,
    attributes: Sequence[str] | None = None,
    catalog: Catalog = STANDARD_CATALOG,
) -> Matrix:
    """Pivot ``value_col`` by attribute, with one row per unit and, if present, condition.

    ``attributes`` sets the columns and their order. It defaults to ``collect_distinct_attributes``,
    which costs an extra scan of ``long_df``. Names must match exactly. Rows with none of the
    attributes are kept, and missing values are null. Input partitioned by patient is not shuffled.
    """
    keys = [key for key in SETTING_KEY if key in long_df.columns]
    pivot_values = tuple(
        collect_distinct_attributes(long_df, catalog)
        if attributes is None
        else attributes
    )
    if len(set(pivot_values)) < len(pivot_values):
        raise ValueError("An attribute can have only one column.")
    if not pivot_values:
        return Matrix(long_df.select(*keys).distinct(), pivot_values)
    grouped = long_df.groupBy(*keys).pivot("attribute", list(pivot_values))
    wide_df = grouped.agg(F.max(F.col(value_col).cast("double")))
    return Matrix(wide_df.toDF(*keys, *column_names(pivot_values)), pivot_values)


def collect_distinct_attributes(
    long_df: DataFrame, catalog: Catalog = STANDARD_CATALOG
) -> list[str]:
    """Collect distinct attributes: known ones in catalog order, then the rest by code point.

    Each becomes a column, so exceeding ``spark.sql.pivotMaxValues`` raises ``ValueError``.
    """
    max_values = int(long_df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    sort_cols = catalog.position("attribute").asc_nulls_last(), "attribute"
    rows = (
        long_df.select("attribute").distinct().orderBy(*sort_cols).take(max_values + 1)
    )
    if len(rows) > max_values:
        raise ValueError(
            f"There are over {max_values} attributes; name those that are to be columns."
        )
    return [name for (name,) in rows]


def column_names(attributes: Sequence[str]) -> list[str]:
    """Return a portable, case-insensitively unique column name for each attribute.

    Valid, unused names are kept as is. Others are sanitised, truncated and suffixed with two
    underscores and the attribute's 1-based position.
    """
    names, used_names = [], set(SETTING_KEY)
    for position, attribute in enumerate(attributes, start=1):
        sanitized = "_".join(re.findall("[A-Za-z0-9]+", attribute))
        name = (sanitized if sanitized[:1].isalpha() else f"x{sanitized}")[
            :_MAX_NAME_LENGTH
        ]
        if name != attribute or name.lower() in used_names:
            name = f"{name}__{position}"
        used_names.add(name.lower())
        names.append(name)
    return names
