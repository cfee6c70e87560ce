"""Registry of streaming jobs and their input tables, keyed by job name."""

from __future__ import annotations

from typing import NamedTuple

from kinerank.sources.tables import Tables
from kinerank.streaming.intake import DailyIngestCounts, FileIngest, LateUploadAlerts
from kinerank.streaming.job import StreamJob
from kinerank.streaming.rankings import (
    LiveBestSettings,
    LiveTrialMeans,
    RankingReadiness,
)
from kinerank.streaming.sessions import RecordingSessions


class StreamSpec(NamedTuple):
    """A job class, its streaming source table, and its static lookup tables."""

    job: type[StreamJob]
    source: str
    lookups: tuple[str, ...] = ()

    def create(self, tables: Tables, folder: str) -> StreamJob:
        """Create the job, with its state stored in ``folder``."""
        lookups = (
            tables.catalog if name == "attribute_catalog" else tables[name]
            for name in self.lookups
        )
        return self.job(tables.spark, folder, *lookups)


STREAMS = {
    "ingest_files": StreamSpec(FileIngest, "trial_files", ("attribute_catalog",)),
    "trial_means": StreamSpec(LiveTrialMeans, "trials_raw", ("attribute_catalog",)),
    "best_setting": StreamSpec(LiveBestSettings, "trials_raw", ("attribute_catalog",)),
    "ranking_readiness": StreamSpec(RankingReadiness, "trials_raw"),
    "late_files": StreamSpec(LateUploadAlerts, "trials_raw", ("processed_patients",)),
    "recording_sessions": StreamSpec(RecordingSessions, "trials_raw"),
    "daily_intake": StreamSpec(
        DailyIngestCounts, "trials_raw", ("patient_folders", "attribute_catalog")
    ),
}
