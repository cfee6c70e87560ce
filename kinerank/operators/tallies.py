"""Aggregate measurements into sums and counts, with all catalog attributes in a single row.

This is the only step that processes every measurement, and it removes the data skew. A trial's
lines are combined into one row map-side, its file name is parsed once rather than per line, and
each patient is reduced to one row per setting regardless of the number of trials.

An *aggregate row* has the arrays ``sums`` and ``counts`` in catalog order. A count is null if the
attribute is absent, and 0 if it is present without a value. Each non-catalog attribute gets a
separate row, with its name in ``other`` and its sum and count in the first array element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.labels import hand, normalize_condition
from kinerank.functions.numbers import finite
from kinerank.keys import SETTING_KEY, TRIAL_KEY
from kinerank.operators.measurements import (
    coerce_values,
    label_conditions,
    label_settings,
    parse_measurements,
)

AGGREGATES_SCHEMA = (
    "patient_id string, hand string, condition string, other string, "
    "sums array<double>, counts array<bigint>"
)


def tally(
    values: DataFrame, keys: Sequence[str], catalog: Catalog, *extra_aggs: Column
) -> DataFrame:
    """Sum and count ``value`` per ``attribute``, grouped by ``keys``, along with any ``extra_aggs``.

    Each input row is one observation.
    """
    indexed = values.withColumn("position", catalog.position("attribute")).withColumns(
        {
            "other": F.expr("IF(position IS NULL, attribute, NULL)"),
            "_slot": F.expr("coalesce(position, 0)"),
            "amount": F.expr("coalesce(value, 0)"),
        }
    )

    def count_sql(i: int) -> str:
        # Track attribute presence in a bitmask to avoid an extra aggregate per attribute.
        presence_mask = (
            f"bit_or(IF(shiftright(_slot, 6) = {i // 64}, shiftleft(1L, _slot), 0L))"
        )
        return f"IF(bit_get({presence_mask}, {i % 64}) = 1, count(IF(_slot = {i}, value, NULL)), NULL)"

    return indexed.groupBy(*keys, "other").agg(
        catalog.for_each(lambda i: f"sum(IF(_slot = {i}, amount, 0D))").alias("sums"),
        catalog.for_each(count_sql).alias("counts"),
        *extra_aggs,
    )


def merge_aggregates(
    aggregates: DataFrame, keys: Sequence[str], catalog: Catalog
) -> DataFrame:
    """Roll up aggregates to the coarser grain given by ``keys``."""
    return aggregates.groupBy(*keys, "other").agg(
        catalog.for_each(lambda i: f"sum(sums[{i}])").alias("sums"),
        catalog.for_each(lambda i: f"sum(counts[{i}])").alias("counts"),
    )


def aggregate_settings(raw_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Aggregate raw trial rows by patient, hand and condition."""
    trials = label_settings(
        tally(parse_measurements(raw_rows, catalog), TRIAL_KEY, catalog)
    )
    return merge_aggregates(trials, SETTING_KEY, catalog)


def aggregate_all_rows(raw_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Like ``aggregate_settings``, but also aggregate non-measurement rows under a null hand."""
    values = coerce_values(raw_rows).withColumns(
        {
            "file_name": F.expr("IF(attribute_raw != '', file_name, NULL)"),
            "attribute": catalog.standard_name("attribute_raw"),
        }
    )
    trials = label_conditions(tally(values, TRIAL_KEY, catalog)).withColumn(
        "hand", hand("file_name")
    )
    return merge_aggregates(trials, SETTING_KEY, catalog)


def merge_spellings(aggregates: DataFrame, catalog: Catalog) -> DataFrame:
    """Merge settings whose programs differ only in spelling, such as ``Pr2`` and ``pr02``."""
    normalized = aggregates.withColumn("condition", normalize_condition("condition"))
    return merge_aggregates(normalized, SETTING_KEY, catalog)


def build_trial_vectors(raw_rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each labelled trial with the ``means`` of its finite values per catalog attribute."""
    values = parse_measurements(raw_rows, catalog).withColumn("value", finite("value"))
    trials = label_settings(tally(values, TRIAL_KEY, catalog).filter("other IS NULL"))
    non_empty_trials = trials.filter("array_max(counts) > 0")
    return non_empty_trials.withColumn("means", means_from_aggregates()).drop(
        "sums", "counts"
    )


def means_from_aggregates() -> Column:
    """Return the array of means; a mean is null if it has no values or includes both +inf and -inf."""
    return F.expr(
        "zip_with(sums, counts, (total, n) -> nanvl(try_divide(total, n), NULL))"
    )


def explode_by_attribute(
    aggregates: DataFrame, catalog: Catalog, array_col: str
) -> DataFrame:
    """Explode an array to one row per non-null ``element``, with its ``attribute`` and index ``j``."""
    array_sql = f"IF(other IS NULL, {array_col}, slice({array_col}, 1, 1))"
    cells = aggregates.selectExpr("*", f"posexplode({array_sql}) AS (j, element)")
    attribute = F.coalesce("other", F.get(catalog.name_array(), "j"))
    return cells.filter("element IS NOT NULL").withColumn("attribute", attribute)
