"""Input preparation shared by most queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kinerank.operators.files import validate_trials
from kinerank.operators.measurements import clean_measurements
from kinerank.operators.profiles import response_profiles
from kinerank.plans.analysis import Analysis, analyze
from kinerank.scratch import scratch_folder
from kinerank.sources.tables import Tables


class QueryInputs(Tables):
    """A folder's source tables and the datasets derived from them with default options."""

    def validated_files(self) -> DataFrame:
        """Return ``trial_files`` with their verdicts and parsed lines."""
        return validate_trials(self["trial_files"])

    def all_visits(self) -> DataFrame:
        """Return the union of ``trials_raw`` and ``followup_trials``."""
        return self["trials_raw"].union(self["followup_trials"])

    def measurements(self) -> DataFrame:
        """Return the labelled and typed rows of ``trials_raw``."""
        return clean_measurements(self["trials_raw"], self.catalog)

    def analysis(self) -> Analysis:
        """Analyze ``trials_raw`` using the default baseline."""
        return analyze(self["trials_raw"], self.catalog)

    def chosen_analysis(self, hand: str | None = None) -> Analysis:
        """Analyze ``trials_raw`` using the clinicians' ``baseline_overrides``."""
        overrides = self["baseline_overrides"]
        return analyze(self["trials_raw"], self.catalog, hand=hand, overrides=overrides)

    def profiles(self) -> DataFrame:
        """Return each hand's response profile under its best setting."""
        return response_profiles(self.analysis().units, self.catalog)

    def output_folder(self, out: str | None) -> str:
        """Return ``out`` if given, otherwise a new scratch folder."""
        return out or scratch_folder(self.spark, "output")
