"""Build each clinic's prioritized worklist, with a recommended action for every ranked hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.functions.numbers import EPSILON, round_for_comparison
from kinerank.keys import UNIT_KEY
from kinerank.operators.ordering import with_positions
from kinerank.operators.population import with_site
from kinerank.operators.scoring import best_element_sql
from kinerank.scratch import materialize

_SETTING_SCORE_SQL = """
    IF(setting = baseline, 0, get(scores, int(array_position(conditions, setting)) - 1))
"""

_ACTION_SQL = f"""
    CASE WHEN setting IS NULL THEN 'program'
         WHEN gain IS NULL THEN 'measure'
         WHEN gain > {EPSILON} THEN 'review'
         ELSE 'keep' END
"""


def build_worklists(
    units: DataFrame, current_settings: DataFrame, folders: DataFrame
) -> DataFrame:
    """Compare each ranked unit's best-scoring setting with its current ``setting``.

    ``gain`` is the ``recommended`` setting's score minus the current one's; the baseline scores 0.
    ``action`` is ``program`` if the hand has no setting, ``measure`` if the setting has no score,
    ``review`` if a better setting exists, and ``keep`` otherwise. ``priority`` numbers each clinic's
    reviews from 1 by descending gain, without shuffling a large clinic into a single task.
    """
    ranked = units.selectExpr(
        *UNIT_KEY,
        *("baseline", "conditions", "scores"),
        f"{best_element_sql('conditions')} AS recommended",
        f"{best_element_sql('scores')} AS recommended_score",
    ).filter("recommended_score IS NOT NULL")
    joined = with_site(ranked, folders).join(current_settings, list(UNIT_KEY), "left")
    actions = joined.selectExpr(
        "site_code",
        *UNIT_KEY,
        *("baseline", "setting", "recommended", "recommended_score"),
        f"recommended_score - {_SETTING_SCORE_SQL} AS gain",
        f"{_ACTION_SQL} AS action",
    )
    is_review = F.col("action") == "review"
    with_sort_key = materialize(
        actions.withColumn(
            "shortfall", F.when(is_review, -round_for_comparison("gain"))
        )
    )
    ordered = with_positions(with_sort_key, ["site_code"], "shortfall", *UNIT_KEY)
    priority = F.when(is_review, F.col("position") + 1)
    return ordered.select(*actions.columns, priority.alias("priority"))
