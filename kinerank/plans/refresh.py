"""A persisted table of best settings, refreshed incrementally for stale patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.keys import UNIT_KEY
from kinerank.operators.progress import get_stale_patients
from kinerank.operators.skew import skew_safe_join
from kinerank.plans.analysis import analyze
from kinerank.scratch import materialize, materialize_as_parquet
from kinerank.sources.ledger import Ledger

_BEST_SETTING_FIELDS = (
    "hand: string, condition: string, score: double, runner_up: string, margin: double, "
    "n_candidates: bigint, n_scored: bigint"
)

_ACTION_SQL = """
    CASE WHEN last_arrival IS NULL THEN 'kept'
         WHEN old_condition IS NULL THEN 'inserted'
         WHEN new_condition IS NULL THEN 'deleted'
         ELSE 'updated' END
"""


class BestSettingStore:
    """Stores each hand's best setting and each patient's high-water mark of processed rows.

    Both share one ledger entry, so an interrupted run leaves each patient either fully refreshed
    or still stale. A hand that is no longer ranked is omitted from the patient's new entry.
    """

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog = STANDARD_CATALOG
    ):
        self.catalog = catalog
        self.ledger = Ledger(
            spark,
            f"{folder}/best_settings",
            f"hands array<struct<{_BEST_SETTING_FIELDS}>>",
        )

    def best_settings(self) -> DataFrame:
        """Return the stored best setting for each ranked hand."""
        return self.ledger.processed().select("patient_id", F.inline("hands"))

    def stale(self, trials: DataFrame) -> DataFrame:
        """Return the patients with unprocessed rows, and their ``last_arrival``."""
        return get_stale_patients(trials, self.ledger.processed())

    def restore(self, trials: DataFrame, processed: DataFrame) -> None:
        """Backfill the store with each patient's result as of their ``processed_at``."""
        processed_trials = skew_safe_join(trials, processed, ["patient_id"]).filter(
            "arrived_at <= processed_at"
        )
        self._store(processed_trials, processed)

    def refresh(self, trials: DataFrame) -> DataFrame:
        """Recompute stale patients from their full history and return each unit's change."""
        previous = materialize(self._choices("old"))
        stale = materialize_as_parquet(self.stale(trials))
        if not stale.isEmpty():
            self._store(
                skew_safe_join(trials, stale, ["patient_id"], "left_semi"),
                stale.withColumnRenamed("last_arrival", "processed_at"),
            )
        changes = previous.join(self._choices("new"), list(UNIT_KEY), "full")
        return changes.join(stale, "patient_id", "left").selectExpr(
            *UNIT_KEY, f"{_ACTION_SQL} AS action", *changes.drop(*UNIT_KEY).columns
        )

    def _choices(self, prefix: str) -> DataFrame:
        prefixed_cols = (
            f"{name} AS {prefix}_{name}" for name in ("condition", "score")
        )
        return self.best_settings().selectExpr(*UNIT_KEY, *prefixed_cols)

    def _store(self, trials: DataFrame, processed: DataFrame) -> None:
        hands = F.collect_list(
            F.struct(*StructType.fromDDL(_BEST_SETTING_FIELDS).names)
        ).alias("hands")
        best = analyze(trials, self.catalog).best.groupBy("patient_id").agg(hands)
        self.ledger.append(
            processed.join(best, "patient_id", "left"), self.ledger.next_run()
        )
