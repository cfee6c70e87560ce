"""Streaming trial ingestion: load files, count rows, and flag late uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.functions.numbers import finite, is_number
from kinerank.functions.times import utc_date
from kinerank.keys import TRIAL_KEY
from kinerank.operators import files
from kinerank.operators.combining import pre_aggregate
from kinerank.operators.measurements import label_settings
from kinerank.operators.population import with_site
from kinerank.streaming.job import StreamJob

LATE_AFTER_HOURS = 24


class FileIngest(StreamJob):
    """Validates a stream of trial files, loading measurements and quarantining rejected files."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog = STANDARD_CATALOG
    ):
        super().__init__(spark, folder)
        self.catalog = catalog
        file_schema = "file_id bigint, patient_id string, file_name string"
        self.measurements = self.table(
            "measurements",
            f"{file_schema}, line_no int, hand string, condition string, attribute string, value double",
        )
        self.quarantine = self.table("quarantine", f"{file_schema}, verdict string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return files.validate_trials(stream_df)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            measurements = files.extract_file_measurements(batch_df, self.catalog)
            self.measurements.write(measurements, batch_id)
            self.quarantine.write(files.rejected(batch_df), batch_id)
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        """Return the verdict and measurement statistics for each loaded or quarantined file."""
        accepted_df = self.measurements.read().withColumn("verdict", F.lit("accepted"))
        return (
            accepted_df.unionByName(self.quarantine.read(), allowMissingColumns=True)
            .groupBy("file_id", "patient_id", "verdict")
            .agg(
                F.count("line_no").alias("n_measurements"),
                F.count("value").alias("n_values"),
                F.max(finite("value")).alias("max_value"),
            )
        )


class DailyIngestCounts(StreamJob):
    """Counts total, late and invalid trial rows per site and UTC arrival day."""

    _KEY = ("arrival_day", "site_code")
    _COUNTS = ("n_rows", "n_late", "n_no_hand", "n_no_value", "n_unknown")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patient_folders: DataFrame,
        catalog: Catalog = STANDARD_CATALOG,
    ):
        super().__init__(spark, folder)
        self.patient_folders = patient_folders
        self.catalog = catalog
        counts_schema = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.days = self.table(
            "days", f"arrival_day date, site_code string, {counts_schema}", self._KEY
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("recorded_at")
        predicates = {
            "n_rows": F.lit(True),
            "n_late": delay_micros > LATE_AFTER_HOURS * 3600 * 10**6,
            "n_no_hand": labels.hand("file_name").isNull(),
            "n_no_value": ~is_number("value_raw") | F.isnull("value_raw"),
            "n_unknown": ~self.catalog.is_known(
                self.catalog.standard_name("attribute_raw")
            ),
        }
        flagged_df = stream_df.select(
            "patient_id",
            utc_date("arrived_at").alias("arrival_day"),
            *(
                F.when(predicate, 1).otherwise(0).alias(name)
                for name, predicate in predicates.items()
            ),
        )
        # Pre-aggregate to reduce the join input to a few rows per patient and day.
        sum_aggs = {name: (name, "sum") for name in self._COUNTS}
        patient_counts = pre_aggregate(
            flagged_df, ("patient_id", "arrival_day"), **sum_aggs
        )
        enriched_df = with_site(patient_counts, self.patient_folders)
        return enriched_df.groupBy(*self._KEY).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.days.read()


class LateUploadAlerts(StreamJob):
    """Emits one alert for each upload that arrives after its patient was processed."""

    _UPLOAD = ("upload_id", *TRIAL_KEY)

    def __init__(self, spark: SparkSession, folder: str, processed_patients: DataFrame):
        super().__init__(spark, folder)
        self.processed = processed_patients
        self.alerts = self.table(
            "alerts",
            "upload_id bigint, patient_id string, file_name string, hand string, "
            "condition string, is_baseline boolean, processed_at timestamp",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        uploads = pre_aggregate(
            stream_df, self._UPLOAD, arrived_at=("arrived_at", "max")
        )
        upload_cols = ("upload_id", "file_name", "arrived_at")
        patient_uploads = pre_aggregate(
            uploads, ["patient_id"], **{name: (name, "list") for name in upload_cols}
        )
        return (
            patient_uploads.join(self.processed, "patient_id")
            .select("patient_id", "processed_at", F.inline(F.arrays_zip(*upload_cols)))
            .filter("arrived_at > processed_at")
            .dropDuplicates(list(self._UPLOAD))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_baseline = F.col("condition") == DEFAULT_BASELINE
        alerts = label_settings(batch_df).withColumn("is_baseline", is_baseline)
        self.alerts.write(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()
