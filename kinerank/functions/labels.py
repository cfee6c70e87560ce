"""Parse hand, medication state, stimulation state and program from trial file names.

Keywords match anywhere in the name, ignoring ASCII case. States default to off unless marked on,
so a misnamed trial can be assigned to the baseline; ``operators.audits`` detects such names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HANDS = ("Left", "Right")

DEFAULT_BASELINE = "Med Off - DBS Off"
MEDICATION_ALONE = "Med On - DBS Off"
STIMULATION_ALONE = "Med Off - DBS On"
BOTH_THERAPIES = "Med On - DBS On"

# Keyword patterns for the file naming convention.
MED_ON = r"(?i)med[_\s]*on"
DBS_ON = r"(?i)dbs[_\s]*on"
PROGRAM = r"(?i)pr\d+|level[_\s]?\d+"

_MAX_BIGINT = 2**63 - 1


def is_trial_file(file_name: Column) -> Column:
    """Check for a non-hidden ``.csv`` file at the top level of a patient's directory."""
    return (
        file_name.endswith(".csv")
        & ~file_name.startswith(".")
        & ~file_name.contains("/")
    )


def hand(file_name: Column | str) -> Column:
    """Extract ``Left`` or ``Right``; return ``Left`` if both match and null if neither does."""
    lower_name = F.lower(file_name)
    return F.when(lower_name.contains("left"), "Left").when(
        lower_name.contains("right"), "Right"
    )


def med_state(file_name: Column | str) -> Column:
    """Extract the medication state: ``Med On`` or ``Med Off``."""
    return F.when(F.rlike(file_name, F.lit(MED_ON)), "Med On").otherwise("Med Off")


def dbs_state(file_name: Column | str) -> Column:
    """Extract the stimulation state: ``DBS On`` or ``DBS Off``."""
    return F.when(F.rlike(file_name, F.lit(DBS_ON)), "DBS On").otherwise("DBS Off")


def extract_program(file_name: Column | str) -> Column:
    """Extract the first program or level as written, replacing ``_`` with a space."""
    return F.replace(F.regexp_substr(file_name, F.lit(PROGRAM)), F.lit("_"), F.lit(" "))


def condition(file_name: Column | str) -> Column:
    """The setting's label, such as ``Med Off - DBS On - Pr3``.

    A label follows the naming convention itself, so the functions above also take it apart.
    """
    return F.concat_ws(
        " - ", med_state(file_name), dbs_state(file_name), extract_program(file_name)
    )


def condition_sort_key(label: Column | str) -> Column:
    """Return a numeric sort key for labels: stimulation off first, then by program number.

    The fallback keys above 100 only apply to labels that were not derived from file names.
    """
    lower_label = F.lower(label)
    digits = F.regexp_extract(lower_label, r"(?:pr|level)\s?(\d+)", 1)
    return (
        F.when(lower_label.contains("dbs off"), 0)
        .when(digits != "", F.coalesce(digits.try_cast("bigint"), F.lit(_MAX_BIGINT)))
        .when(lower_label.contains("dbs on"), 100)
        .when(lower_label.contains("med on"), 200)
        .otherwise(500)
    )


def normalize_condition(label: Column | str) -> Column:
    """Normalize the label's program to the form ``Pr2`` or ``Level3``, without leading zeros."""
    pr_normalized = F.regexp_replace(label, r"(?i)pr0*(?=\d)", "Pr")
    return F.regexp_replace(pr_normalized, r"(?i)level\s?0*(?=\d)", "Level")
