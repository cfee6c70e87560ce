"""Turn delivered trials into per-clinic worklists of hands that would benefit from reprogramming."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from kinerank.keys import TRIAL_KEY
from kinerank.operators import deliveries, files
from kinerank.operators.decisions import settings_in_force
from kinerank.operators.worklists import build_worklists
from kinerank.plans.analysis import analyze
from kinerank.scratch import materialize_as_parquet, scratch_scope
from kinerank.sources.tables import write_table


class WorklistResult(NamedTuple):
    """The tables written by ``publish_worklists``."""

    hands: DataFrame
    rejected: DataFrame

    def of_clinic(self, site_code: str) -> DataFrame:
        """Return one clinic's worklist, reviews first. Pushdown skips other clinics' row groups."""
        worklist = self.hands.filter(self.hands.site_code == site_code)
        return worklist.orderBy(
            worklist.priority.asc_nulls_last(), "action", "patient_id", "hand"
        )


def publish_worklists(
    feeds: Sequence[DataFrame],
    delivered_files: DataFrame,
    decisions: DataFrame,
    patient_folders: DataFrame,
    folder: str,
    **options,
) -> WorklistResult:
    """Analyze each trial's latest version and write the ``worklists`` and ``rejected`` tables.

    ``feeds`` are tables of trial rows; later feeds take precedence on ties. ``delivered_files`` is
    a table of files and is parsed only once. ``options`` are passed to ``analyze``.
    """
    with scratch_scope(decisions.sparkSession):
        validated = materialize_as_parquet(files.validate_trials(delivered_files))
        rejected = files.rejected(validated).select("file_id", *TRIAL_KEY, "verdict")
        uploads = (
            deliveries.extract_upload_versions(feed, index)
            for index, feed in enumerate(feeds)
        )
        latest_versions = deliveries.get_latest_versions(
            *uploads, deliveries.extract_file_versions(validated)
        )
        units = analyze(
            deliveries.explode_version_lines(latest_versions), **options
        ).units
        worklists = build_worklists(
            units, settings_in_force(decisions), patient_folders
        )
        return WorklistResult(
            write_table(
                worklists, f"{folder}/worklists", "site_code", "action", "priority"
            ),
            write_table(rejected, f"{folder}/rejected", *TRIAL_KEY),
        )
