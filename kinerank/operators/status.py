"""Report whether each patient and hand has a ranking, and the reason if not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.functions.labels import HANDS
from kinerank.keys import UNIT_KEY
from kinerank.operators.scoring import best_element_sql

OUTCOME_SCHEMA = (
    "patient_id string, hand string, baseline string, status string, "
    "condition string, score double, n_scored bigint"
)

_PATIENT_STATUS_SQL = """
    CASE WHEN (size(hands) > 0) IS NOT TRUE THEN 'no_valid_data'
         WHEN baseline IS NULL THEN 'skipped'
         WHEN NOT baseline_tried THEN 'baseline_not_found' END
"""

_HAND_STATUS_SQL = """
    CASE WHEN size(conditions) = 0 THEN 'no_hand_data'
         WHEN baseline_values IS NULL THEN 'baseline_missing_for_hand'
         WHEN size(conditions) = 1 THEN 'no_candidates'
         WHEN size(ranking) = 0 THEN 'no_responsive_attributes'
         ELSE 'ok' END
"""


def analysis_status(patients: DataFrame, units: DataFrame) -> DataFrame:
    """Return the status of both hands per patient, with the best setting where it is ``ok``.

    ``patients`` has a ``patient_id`` and the requested ``baseline``; ``units`` are ranked unit rows.
    """
    return _explode_hand_outcomes(
        patients.join(_aggregate_by_patient(units), "patient_id", "left")
    )


def analysis_status_from_units(units: DataFrame) -> DataFrame:
    """Compute ``analysis_status`` for every patient in ``units``, without a join.

    A row with a null ``hand`` is a placeholder that only records that the patient exists.
    """
    return _explode_hand_outcomes(_aggregate_by_patient(units, "baseline"))


def _aggregate_by_patient(units: DataFrame, *extra_keys: str) -> DataFrame:
    outcome_sql = f"""struct({_HAND_STATUS_SQL} AS status,
                         {best_element_sql("conditions")} AS condition,
                         {best_element_sql("scores")} AS score,
                         bigint(size(array_compact(scores))) AS n_scored)"""
    map_entry_sql = f"IF(hand IS NULL, NULL, struct(hand, {outcome_sql}))"
    return units.groupBy("patient_id", *extra_keys).agg(
        F.expr(
            "max(hand IS NOT NULL AND array_contains(tried, baseline)) AS baseline_tried"
        ),
        F.expr(f"map_from_entries(collect_list({map_entry_sql})) AS hands"),
    )


def _explode_hand_outcomes(patients: DataFrame) -> DataFrame:
    return patients.withColumn("hand", F.explode(F.lit(list(HANDS)))).selectExpr(
        *UNIT_KEY,
        "baseline",
        f"coalesce({_PATIENT_STATUS_SQL}, hands[hand].status, 'no_hand_data') AS status",
        "hands[hand].condition AS condition",
        "hands[hand].score AS score",
        "coalesce(hands[hand].n_scored, 0) AS n_scored",
    )
