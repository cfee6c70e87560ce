"""Cohort analysis that exposes every intermediate result as a lazy DataFrame."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE, HANDS
from kinerank.functions.numbers import nan_to_null
from kinerank.keys import CELL_KEY, SETTING_KEY, UNIT_KEY
from kinerank.operators import scoring, setting_means, setting_scores, summary, views
from kinerank.operators.baselines import with_baseline
from kinerank.operators.matrices import Matrix, condition_matrix
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.operators.status import analysis_status, analysis_status_from_units
from kinerank.operators.tallies import (
    aggregate_settings,
    aggregate_all_rows,
    tally,
    means_from_aggregates,
)
from kinerank.scratch import materialize
from kinerank.tasks import get_shuffle_partitions

RESULTS = {
    "responsiveness_scores": "responsiveness",
    "optimal_effect": "raw_change",
    "baseline_values": "baseline_value",
}
"""Maps each output reported for a ranked hand to its source column in the best setting's rows."""

MATRICES = {
    "summary": ("summary", "mean_value"),
    "improvement": ("improvements", "improvement"),
    "responsiveness": ("weights", "responsiveness"),
    "optimal_effect": ("optimal_effect", "effect"),
}
"""Maps each matrix name to the ``Analysis`` property and the value column to pivot."""


def analyze(
    raw_rows: DataFrame,
    catalog: Catalog = STANDARD_CATALOG,
    *,
    hand: str | None = None,
    **options,
) -> Analysis:
    """Analyse raw trial rows: ``patient_id``, ``file_name``, ``attribute_raw`` and ``value_raw``.

    Options are passed to ``Analysis``: ``hand``, ``baseline``, ``overrides`` and ``shrinkage``.
    """
    analysis = Analysis(
        aggregate_settings(raw_rows, catalog), catalog, hand=hand, **options
    )
    if hand:
        # Filter out the other hand's rows at the scan, before they are parsed or shuffled.
        hand_rows = raw_rows.filter(labels.hand("file_name") == hand)
        analysis.own_tallies = aggregate_settings(hand_rows, catalog)
    return analysis


def analyze_measurements(
    measurements: DataFrame, catalog: Catalog = STANDARD_CATALOG, **options
) -> Analysis:
    """Like ``analyze``, for rows that are already labelled and typed.

    Expects ``patient_id``, ``hand``, ``condition``, a standardized ``attribute`` and ``value``.
    """
    values = measurements.withColumn(
        "value", nan_to_null(F.col("value").cast("double"))
    )
    return Analysis(
        tally(values.filter("attribute != ''"), SETTING_KEY, catalog),
        catalog,
        **options,
    )


def cohort_status(
    raw_rows: DataFrame,
    patients: DataFrame,
    catalog: Catalog = STANDARD_CATALOG,
    **options,
) -> DataFrame:
    """Compute ``Analysis.status`` for every patient in ``patients`` or ``raw_rows`` in one scan."""
    patient_ids = patients.select("patient_id")
    aggregates = aggregate_all_rows(raw_rows, catalog).unionByName(
        patient_ids, allowMissingColumns=True
    )
    return analysis_status_from_units(Analysis(aggregates, catalog, **options).units)


@dataclass(eq=False)
class Analysis:
    """Results derived from a cohort's per-setting aggregates.

    Each result scans the trials once. To use several of them, call ``materialized`` first.

    Attributes:
        tallies: The sums and counts by patient, hand and condition.
        catalog: The known attributes, which define the order of the aggregate arrays.
        hand: ``Left`` or ``Right`` to filter every result to that hand; both by default.
        baseline: The label of the condition that the others are compared with.
        overrides: A log of clinician overrides that change a baseline or skip a patient.
        shrinkage: Ranges from 0 (weight by responsiveness only) to 1 (equal weights).
        n_tasks: Number of tasks that explode the results; defaults to the session's setting.
    """

    tallies: DataFrame
    catalog: Catalog
    _: KW_ONLY
    hand: str | None = None
    baseline: str = DEFAULT_BASELINE
    overrides: DataFrame | None = None
    shrinkage: float = DEFAULT_SHRINKAGE
    n_tasks: int | None = None

    def __post_init__(self) -> None:
        if self.hand not in (None, *HANDS):
            raise ValueError(f"hand must be one of {HANDS}, not {self.hand!r}.")
        if not 0 <= self.shrinkage <= 1:
            raise ValueError(
                f"shrinkage must lie between 0 and 1, not {self.shrinkage}."
            )

    def materialized(self, aggregates_per_task: int | None = None) -> Analysis:
        """Return a copy with aggregates and units materialized, so no result rescans the trials.

        With ``aggregates_per_task``, the task count scales with the cohort to limit task size.
        """
        analysis = replace(self, tallies=materialize(self.tallies))
        if aggregates_per_task:
            required_tasks = math.ceil(analysis.tallies.count() / aggregates_per_task)
            analysis.n_tasks = max(
                required_tasks, get_shuffle_partitions(self.tallies.sparkSession)
            )
        return analysis.with_stored_units()

    def with_stored_units(self) -> Analysis:
        """Return a copy with ``units`` eagerly materialized for the results that explode them."""
        analysis = replace(self)
        n_partitions = self.n_tasks or get_shuffle_partitions(self.tallies.sparkSession)
        # Repartition by patient while rows are compact to avoid shuffling the exploded results.
        materialized_units = materialize(self.units).repartition(
            n_partitions, "patient_id"
        )
        analysis.matrices = analysis.units = materialized_units
        return analysis

    @cached_property
    def own_tallies(self) -> DataFrame:
        """The aggregates for the selected hand, or for both if none is selected."""
        return self._of_own_hand(self.tallies)

    @cached_property
    def settings(self) -> DataFrame:
        """The setting rows of ``operators.setting_scores``, with their gains and spreads."""
        means = self.own_tallies.withColumn(
            "means", means_from_aggregates()
        ).repartition("patient_id")
        setting_rows = with_baseline(
            self._dealt(means, "patient_id"), self.baseline, self.overrides
        )
        return setting_scores.compared(setting_rows, self.catalog)

    @cached_property
    def matrices(self) -> DataFrame:
        """One row per unit with its matrix of means and its requested ``baseline``."""
        matrices = summary.build_unit_matrices(self.own_tallies, self.catalog)
        return with_baseline(matrices, self.baseline, self.overrides)

    @cached_property
    def units(self) -> DataFrame:
        """``matrices`` with the array columns added by each step of ``operators.scoring``."""
        return scoring.ranked(
            scoring.compare_to_baseline(self.matrices, self.catalog), self.shrinkage
        )

    @cached_property
    def summary(self) -> DataFrame:
        """The mean of each recorded cell, excluding conditions that have no means."""
        return setting_means.trial_means(
            self._dealt(self.own_tallies, *SETTING_KEY), self.catalog
        )

    @cached_property
    def wide_summary(self) -> DataFrame:
        """``summary`` with one row per condition and one column per catalog attribute."""
        return setting_means.wide_summary(self.own_tallies, self.catalog)

    @cached_property
    def baseline_values(self) -> DataFrame:
        """The baseline movement profile of each unit that has one, including unranked units."""
        by_patient = self.own_tallies.repartition("patient_id")
        aggregates = with_baseline(by_patient, self.baseline, self.overrides)
        return setting_means.baseline_values(aggregates, self.catalog)

    @cached_property
    def grid(self) -> DataFrame:
        """One row per unit, condition and attribute, with all condition and attribute metrics."""
        return scoring.to_grid(self.units)

    @cached_property
    def improvements(self) -> DataFrame:
        """Each candidate's ``raw_change`` and ``improvement`` in every attribute of its unit."""
        return self.grid.filter("is_candidate").select(
            *CELL_KEY, "raw_change", "improvement"
        )

    @cached_property
    def responsiveness(self) -> DataFrame:
        """How strongly each attribute varies across a unit's candidates; 0 if not responsive."""
        return setting_scores.responsiveness(self.settings, self.catalog)

    @cached_property
    def weights(self) -> DataFrame:
        """The weight of each responsive attribute of a unit."""
        return setting_scores.weights(self.settings, self.catalog, self.shrinkage)

    @cached_property
    def standings(self) -> DataFrame:
        """Every tested setting of every unit, with its ``score`` and ``rank`` where available."""
        return setting_scores.standings(self.settings, self.shrinkage)

    @cached_property
    def scores(self) -> DataFrame:
        """Each candidate's ``score``, for units with at least one responsive attribute."""
        return self.ranking.drop("rank")

    @cached_property
    def ranking(self) -> DataFrame:
        """``scores`` with each candidate's ``rank``."""
        return self.standings.filter("rank IS NOT NULL")

    @cached_property
    def best(self) -> DataFrame:
        """Each ranked unit's best setting and its margin over the runner-up."""
        return setting_scores.get_top_two_settings(self.ranking)

    @cached_property
    def optimal_effect(self) -> DataFrame:
        """The best setting's raw change in every attribute, without sign adjustment."""
        return self.grid.filter("rank = 1").selectExpr(
            *UNIT_KEY,
            "attribute",
            "condition",
            "score",
            "baseline_value",
            "mean_value AS best_value",
            "raw_change AS effect",
        )

    @cached_property
    def details(self) -> DataFrame:
        """All intermediate results in one table, for patients with a baseline trial.

        If a unit's analysis stops early, the columns for the remaining steps are null.
        """
        any_hand_has_baseline = F.max(F.expr("array_contains(tried, baseline)"))
        patient_has_baseline = any_hand_has_baseline.over(
            Window.partitionBy("patient_id")
        )
        units = (
            self._units_of_both_hands()
            .withColumn("found", patient_has_baseline)
            .filter("found")
        )
        return scoring.to_grid(self._of_own_hand(units)).select(
            *CELL_KEY,
            "is_baseline",
            "mean_value",
            "improvement",
            "responsiveness",
            "weight",
            "score",
            "rank",
        )

    @cached_property
    def results(self) -> DataFrame:
        """The three ``RESULTS`` of each ranked unit, unpivoted to ``output_name`` and ``value``."""
        # Unlike unpivot, stack preserves the input partitioning.
        stack_args = ", ".join(
            f"'{name}', {column}" for name, column in RESULTS.items()
        )
        return (
            self.grid.filter("rank = 1")
            .selectExpr(
                "*", f"stack({len(RESULTS)}, {stack_args}) AS (output_name, value)"
            )
            .filter("value IS NOT NULL OR output_name != 'responsiveness_scores'")
            .select(*UNIT_KEY, "output_name", "attribute", "value")
        )

    def matrix(self, name: str, attributes: Sequence[str] | None = None) -> Matrix:
        """Pivot one of the ``MATRICES`` to one column per given attribute (all by default)."""
        result_name, value_col = MATRICES[name]
        cells = getattr(self, result_name)
        pivot_input = cells.drop("condition") if name == "optimal_effect" else cells
        return condition_matrix(pivot_input, value_col, attributes, self.catalog)

    def status(self, patients: DataFrame) -> DataFrame:
        """Return the status per hand for the given distinct patients, including those without data."""
        patient_baselines = with_baseline(
            patients.select("patient_id"), self.baseline, self.overrides
        )
        return self._of_own_hand(
            analysis_status(patient_baselines, self._units_of_both_hands())
        )

    def report(self, hand: str | None = None) -> DataFrame:
        """Return both heatmaps' cells for one hand (default: the selected hand, else ``Right``)."""
        if hand and self.hand and hand != self.hand:
            raise ValueError(f"Only the {self.hand} hand was analysed.")
        return views.patient_report(
            self.units, self.catalog, hand or self.hand or "Right"
        )

    def output_sizes(self) -> DataFrame:
        """Compute per-patient row counts of ``results`` and ``report`` without exploding the units."""
        n_attributes = "size(array_compact(attributes))"
        n_results = f"IF(size(ranking) > 0, size(responsive) + 2L * {n_attributes}, 0)"
        n_cells = f"(size(conditions) - 1L) * ({n_attributes} + size(responsive))"
        is_reported = f"hand = '{self.hand or 'Right'}' AND baseline_row IS NOT NULL"
        return self.units.groupBy("patient_id").agg(
            F.expr(f"sum({n_results}) AS n_results"),
            F.expr(f"sum(IF({is_reported}, {n_cells}, 0)) AS n_report_cells"),
        )

    def _units_of_both_hands(self) -> DataFrame:
        """Return units without the hand filter, since a baseline trial on either hand counts."""
        return replace(self, hand=None).units if self.hand else self.units

    def _dealt(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        return df.repartition(self.n_tasks, *partition_cols) if self.n_tasks else df

    def _of_own_hand(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col("hand") == self.hand) if self.hand else df
