"""Catalog of movement attributes with their aliases, improvement directions and display names."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_CATALOG_ROWS = 500
"""Size limit, since the catalog is embedded in query plans and sets attribute vector length."""


class Attribute(NamedTuple):
    """A catalog entry. ``alias`` is the lowercase form of the name used in trial files."""

    alias: str
    name: str
    better_when: str
    display_name: str


class Catalog:
    """A small attribute lookup table, applied as column expressions to avoid a join.

    Unknown attributes are allowed: they keep their raw name as both standard and display name,
    and higher values are treated as better.

    Attributes:
        names: The distinct standard names, in catalog order.
        signs: For each name, the multiplier (1 or -1) that makes improvements positive.
    """

    def __init__(self, attributes: Iterable[Attribute]):
        self.attributes = tuple(attributes)
        if not self.attributes:
            raise ValueError("The attribute catalog is empty.")
        self._by_name: dict[str, Attribute] = {}
        for attribute in self.attributes:
            self._by_name.setdefault(attribute.name, attribute)
        self.names = tuple(self._by_name)
        self.signs = tuple(
            -1.0 if entry.better_when == "lower" else 1.0
            for entry in self._by_name.values()
        )

    @classmethod
    def from_table(cls, catalog_df: DataFrame) -> Catalog:
        """Load an ``attribute_catalog`` table, raising ``ValueError`` if too large to embed."""
        columns = ("alias_name", "attribute_name", "better_when", "display_name")
        sorted_df = catalog_df.orderBy("catalog_pos", "attribute_name", "alias_name")
        rows = sorted_df.select(*columns).take(MAX_CATALOG_ROWS + 1)
        if len(rows) > MAX_CATALOG_ROWS:
            raise ValueError(
                f"The attribute catalog has more than {MAX_CATALOG_ROWS} rows."
            )
        return cls(Attribute(*row) for row in rows)

    def standard_name(self, raw_name: Column | str) -> Column:
        """Resolve an alias (lowercased, not trimmed) to its standard name, or keep ``raw_name``."""
        name_by_alias = {
            attribute.alias: attribute.name for attribute in self.attributes
        }
        return F.coalesce(_lookup(name_by_alias, "string", F.lower(raw_name)), raw_name)

    def position(self, attribute: Column | str) -> Column:
        """Return the attribute's index in ``names``, or null if it is unknown."""
        return _lookup({name: i for i, name in enumerate(self.names)}, "int", attribute)

    def is_known(self, attribute: Column | str) -> Column:
        """Check whether the attribute exactly matches one of ``names``."""
        return self.position(attribute).isNotNull()

    def better_when(self, attribute: Column | str) -> Column:
        """Return the direction of improvement: ``higher`` or ``lower``."""
        directions = {name: entry.better_when for name, entry in self._by_name.items()}
        return F.coalesce(_lookup(directions, "string", attribute), F.lit("higher"))

    def display_name(self, attribute: Column | str) -> Column:
        """Return the attribute's display name for reports."""
        display_names = {
            name: entry.display_name for name, entry in self._by_name.items()
        }
        return F.coalesce(_lookup(display_names, "string", attribute), attribute)

    def name_array(self) -> Column:
        """Return ``names`` as an array literal."""
        return complex_literal(self.names, "array<string>")

    def for_each(self, sql_for_index: Callable[[int], str]) -> Column:
        """Build an array from the SQL expression generated for each index in ``names``."""
        return F.expr(f"array({', '.join(map(sql_for_index, range(len(self.names))))})")

    def known_part(self, vector: Column | str) -> Column:
        """Slice an attribute vector to the elements that correspond to ``names``."""
        return F.slice(vector, 1, len(self.names))


def complex_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as one literal, which is much cheaper to build than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _lookup(
    mapping: Mapping[str, object], value_type: str, key: Column | str
) -> Column:
    return F.try_element_at(complex_literal(mapping, f"map<string, {value_type}>"), key)


# Finger-tapping features with their direction of clinical improvement and display names.
STANDARD_CATALOG = Catalog(
    Attribute(*entry)
    for entry in (
        ("meanamplitude", "MeanAmplitude", "higher", "Mean Amplitude"),
        ("stdamplitude", "StdAmplitude", "lower", "SD of Amplitude"),
        ("meanspeed", "MeanSpeed", "higher", "Mean Speed"),
        ("stdspeed", "StdSpeed", "lower", "SD of Speed"),
        ("meanrmsvelocity", "MeanRMSVelocity", "higher", "Mean RMS Velocity"),
        ("stdrmsvelocity", "StdRMSVelocity", "lower", "SD of RMS Velocity"),
        ("meanopeningspeed", "MeanOpeningSpeed", "higher", "Mean Opening Speed"),
        ("stdopeningspeed", "StdOpeningSpeed", "lower", "SD of Opening Speed"),
        ("meanclosingspeed", "MeanClosingSpeed", "higher", "Mean Closing Speed"),
        ("stdclosingspeed", "StdClosingSpeed", "lower", "SD of Closing Speed"),
        ("meancycleduration", "MeanCycleDuration", "lower", "Mean Cycle Duration"),
        ("stdcycleduration", "StdCycleDuration", "lower", "SD of Cycle Duration"),
        (
            "rangecycleduration",
            "RangeCycleDuration",
            "lower",
            "Range of Cycle Duration",
        ),
        ("rate", "Frequency", "higher", "Frequency"),
        ("amplitudedecay", "AmplitudeDecay", "lower", "Amplitude Decay"),
        ("velocitydecay", "VelocityDecay", "lower", "Velocity Decay"),
        ("ratedecay", "RateDecay", "lower", "Rate Decay"),
        ("cvamplitude", "CVAmplitude", "lower", "CV of Amplitude"),
        ("cvcycleduration", "CVCycleDuration", "lower", "CV of Cycle Duration"),
        ("cvspeed", "CVSpeed", "lower", "CV of Speed"),
        ("cvrmsvelocity", "CVRMSVelocity", "lower", "CV of RMS Velocity"),
        ("cvopeningspeed", "CVOpeningSpeed", "lower", "CV of Opening Speed"),
        ("cvclosingspeed", "CVClosingSpeed", "lower", "CV of Closing Speed"),
    )
)
