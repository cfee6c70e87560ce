"""Resolve the baseline condition that a patient's other settings are compared with.

Both hands use the same baseline. Clinicians override the default through a log with the columns
of the ``baseline_overrides`` table. Labels must match exactly, and there is no fallback to the
default if the patient has no condition with the override label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.keys import TRIAL_KEY
from kinerank.operators.summary import order_conditions


def available_conditions(rows: DataFrame, default: str = DEFAULT_BASELINE) -> DataFrame:
    """List each patient's baseline options: their conditions in raw trial rows, across both hands.

    ``menu_pos`` numbers them alphabetically and ``condition_pos`` in logical order.
    """
    trials = rows.filter("attribute_raw != ''").select(*TRIAL_KEY).distinct()
    hand = labels.hand("file_name")
    conditions = (
        trials.groupBy("patient_id", labels.condition("file_name").alias("condition"))
        .agg(
            F.count_if(hand == "Left").alias("n_left"),
            F.count_if(hand == "Right").alias("n_right"),
        )
        .filter("n_left + n_right > 0")
    )
    alphabetical_window = Window.partitionBy("patient_id").orderBy("condition")
    return order_conditions(conditions, "patient_id").select(
        "patient_id",
        "condition",
        F.row_number().over(alphabetical_window).cast("bigint").alias("menu_pos"),
        "condition_key",
        "condition_pos",
        (F.col("condition") == default).alias("is_default"),
        "n_left",
        "n_right",
    )


def with_baseline(
    df: DataFrame, default: str = DEFAULT_BASELINE, overrides: DataFrame | None = None
) -> DataFrame:
    """Add the requested ``baseline`` for each row's patient, or null if the patient is skipped.

    The latest override per patient applies. ``is_override`` flags whether it supplied the label.
    """
    if overrides is None:
        return df.withColumns({"baseline": F.lit(default), "is_override": F.lit(False)})
    latest = F.max_by(
        F.struct("baseline", "skip_patient"), F.struct("entered_at", "override_id")
    )
    latest_overrides = overrides.groupBy("patient_id").agg(latest.alias("choice"))
    requested_baseline = F.coalesce("choice.baseline", F.lit(default))
    return (
        df.join(latest_overrides, "patient_id", "left")
        .withColumns(
            {
                "baseline": F.when(
                    F.expr("choice.skip_patient IS NOT TRUE"), requested_baseline
                ),
                "is_override": F.col("choice.baseline").isNotNull(),
            }
        )
        .drop("choice")
    )


def resolve_baselines(
    conditions: DataFrame,
    default: str = DEFAULT_BASELINE,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-skipped patient whose requested baseline is in ``conditions``."""
    requested = with_baseline(conditions, default, overrides)
    return requested.filter("condition = baseline").select(
        "patient_id", "baseline", "is_override"
    )
