"""Incrementally group each patient's trials into recording sessions.

Spark's ``session_window`` needs a watermark to emit a session, and then drops late trials that
would have merged two sessions. Here sessions are stored in a table and never expire. Each batch
reads only the affected time partitions and upserts only the sessions that it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.functions.times import time_bucket
from kinerank.keys import TRIAL_KEY
from kinerank.operators.skew import skew_safe_join
from kinerank.operators.timeline import SESSION_GAP_SECONDS
from kinerank.scratch import materialize_as_parquet, scratch_scope
from kinerank.sources.partitioned import PeriodTable
from kinerank.streaming.job import StreamJob

SLOTS_PER_PERIOD = 360
"""Number of slots per table partition: thirty days at the default session gap."""

_SESSION_KEYS = ("patient_id", "session_start", "session_end")
_SLOT_KEYS = ("patient_id", "slot")


class RecordingSessions(StreamJob):
    """Sessionize trials, starting a new session after a gap of more than ``gap_seconds``.

    Time is bucketed into slots of that length, so all trials in a slot share a session. The
    per-patient window sorts slots rather than trials, which bounds its size for skewed patients.

    A session is stored once per slot that it covers, so a merged session overwrites the originals.
    Merging a recording into a session is idempotent, so a replayed batch can safely read the
    output of its first attempt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap_seconds = gap_seconds
        bucket_fields = "slot bigint, period bigint"
        self.recordings = self.table(
            "recordings",
            f"patient_id string, file_name string, recorded_at timestamp, {bucket_fields}",
            kind=PeriodTable,
        )
        self.sessions = self.table(
            "sessions",
            "patient_id string, session_start timestamp, session_end timestamp, "
            f"n_trials bigint, n_conditions bigint, has_baseline boolean, {bucket_fields}",
            _SLOT_KEYS,
            kind=PeriodTable,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        timestamped_df = stream_df.filter("recorded_at IS NOT NULL").select(
            *TRIAL_KEY, "recorded_at"
        )
        return _with_slot_and_period(timestamped_df, self._slot("recorded_at"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            new_recordings_df, periods = _stored(batch_df.distinct(), reach=1)
            self.recordings.write(new_recordings_df, batch_id)
            neighbor_slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
            lookup_keys_df = (
                new_recordings_df.select(*_SLOT_KEYS)
                .withColumn("slot", neighbor_slots)
                .distinct()
            )
            affected_df = self.sessions.read_periods(periods).join(
                lookup_keys_df, list(_SLOT_KEYS), "left_semi"
            )
            changed_df = self._merged(
                affected_df.select(*_SESSION_KEYS).distinct(), new_recordings_df
            )
            covered_slots = F.explode(
                F.sequence(self._slot("session_start"), self._slot("session_end"))
            )
            slots_df, periods = _stored(
                _with_slot_and_period(changed_df, covered_slots)
            )
            summary_df = _summarize_sessions(
                slots_df, self.recordings.read_periods(periods)
            )
            self.sessions.write(
                slots_df.join(summary_df, list(_SESSION_KEYS)), batch_id
            )

    def result(self) -> DataFrame:
        deduplicated_df = self.sessions.read().filter(
            F.col("slot") == self._slot("session_start")
        )
        return deduplicated_df.drop("slot", "period")

    def _slot(self, timestamp_col: str) -> Column:
        return time_bucket(timestamp_col, self.gap_seconds)

    def _merged(
        self, sessions_df: DataFrame, new_recordings_df: DataFrame
    ) -> DataFrame:
        """Merge new recordings into the sessions and return those that contain a new recording."""
        new_intervals_df = new_recordings_df.groupBy(*_SLOT_KEYS).agg(
            F.min("recorded_at").alias("session_start"),
            F.max("recorded_at").alias("session_end"),
        )
        intervals_df = new_intervals_df.selectExpr(
            *_SESSION_KEYS, "true AS is_new"
        ).union(sessions_df.selectExpr(*_SESSION_KEYS, "false"))
        patient_window = Window.partitionBy("patient_id").orderBy(
            "session_start", "is_new"
        )
        max_previous_end = F.max("session_end").over(
            patient_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_micros = F.unix_micros("session_start") - F.unix_micros(max_previous_end)
        return (
            intervals_df.withColumn("opens", gap_micros > self.gap_seconds * 1_000_000)
            .withColumn("session_no", F.count_if("opens").over(patient_window))
            .groupBy("patient_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.max("is_new").alias("has_changed"),
            )
            .filter("has_changed")
            .select(*_SESSION_KEYS)
        )


def _with_slot_and_period(df: DataFrame, slot: Column) -> DataFrame:
    return df.withColumn("slot", slot).withColumn("period", _period_index())


def _period_index(slot_offset: int = 0) -> Column:
    return F.floor((F.col("slot") + slot_offset) / SLOTS_PER_PERIOD)


def _stored(df: DataFrame, reach: int = 0) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and collect the periods within ``reach`` of its slots (about 12 a year)."""
    observation = Observation()
    periods = F.array_union(
        *(F.collect_set(_period_index(offset)) for offset in (-reach, reach))
    )
    return (
        materialize_as_parquet(df.observe(observation, periods.alias("periods"))),
        observation.get["periods"],
    )


def _summarize_sessions(slots_df: DataFrame, recordings_df: DataFrame) -> DataFrame:
    return (
        skew_safe_join(recordings_df.drop("period"), slots_df, _SLOT_KEYS)
        .select(*_SESSION_KEYS, "file_name")
        .distinct()
        .withColumn("condition", labels.condition("file_name"))
        .groupBy(*_SESSION_KEYS)
        .agg(
            F.count("*").alias("n_trials"),
            F.count_distinct("condition").alias("n_conditions"),
            F.max(F.col("condition") == DEFAULT_BASELINE).alias("has_baseline"),
        )
    )
