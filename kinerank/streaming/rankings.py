"""Incrementally update trial means, best settings and each hand's ranking readiness.

Built-in streaming aggregations reduce each batch to one row per updated setting, with map-side
partial aggregation, however many lines one patient sends. When a hand's other settings are also
needed, they come from a map in Spark's keyed state. Batches write the tables but never read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinerank.catalog import STANDARD_CATALOG, Catalog
from kinerank.functions.evaluation import with_computed_columns
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.functions.numbers import is_finite
from kinerank.keys import SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.operators.combining import pre_aggregate, with_distinct_lines
from kinerank.operators.measurements import (
    clean_measurements,
    label_settings,
    parse_measurements,
)
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.operators.setting_means import trial_means
from kinerank.operators.setting_scores import compared, get_top_two_settings, standings
from kinerank.operators.tallies import AGGREGATES_SCHEMA, tally, means_from_aggregates
from kinerank.streaming.job import StreamJob
from kinerank.streaming.state import with_whole_groups

LINES_PER_PAGE = 64
"""Upload lines per page of deduplication state. Must not change when resuming from a checkpoint."""


class LiveTrialMeans(StreamJob):
    """Averages a stream of trial rows, dropping duplicates no matter how late they arrive."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: Catalog = STANDARD_CATALOG
    ):
        super().__init__(spark, folder)
        self.catalog = self.pinned(catalog)
        schema = f"{AGGREGATES_SCHEMA}, means array<double>"
        self.means = self.table("means", schema, (*SETTING_KEY, "other"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return tally(
            _deduplicate_measurements(stream_df, self.catalog),
            SETTING_KEY,
            self.catalog,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.means.write(
            batch_df.withColumn("means", means_from_aggregates()), batch_id
        )

    def result(self) -> DataFrame:
        return trial_means(self.means.read(), self.catalog)


class LiveBestSettings(StreamJob):
    """Re-ranks only the hands updated by each batch of trial rows.

    An updated hand with no ranking gets a null ``condition``, a tombstone for any earlier ranking.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalog: Catalog = STANDARD_CATALOG,
        baseline: str = DEFAULT_BASELINE,
    ):
        super().__init__(spark, folder)
        self.catalog = self.pinned(catalog)
        self.baseline = baseline
        self.best = self.table(
            "best_settings",
            "patient_id string, hand string, condition string, score double, n_candidates bigint",
            UNIT_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        aggregates = tally(
            clean_measurements(stream_df, self.catalog), SETTING_KEY, self.catalog
        )
        means = aggregates.select(
            *SETTING_KEY, "other", means_from_aggregates().alias("means")
        )
        return with_whole_groups(
            means, UNIT_KEY, ("condition", "other"), wide_rows=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        means = batch_df.repartition(*UNIT_KEY).withColumn(
            "baseline", F.lit(self.baseline)
        )
        self.best.write(
            get_top_two_settings(
                standings(compared(means, self.catalog), DEFAULT_SHRINKAGE)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.best.read().filter("condition IS NOT NULL")


class RankingReadiness(StreamJob):
    """Tracks when each hand first had finite values for its baseline and two other settings."""

    def __init__(
        self, spark: SparkSession, folder: str, baseline: str = DEFAULT_BASELINE
    ):
        super().__init__(spark, folder)
        self.baseline = baseline
        self.units = self.table(
            "readiness",
            "patient_id string, hand string, baseline_at timestamp, n_candidates bigint, "
            "ready_at timestamp",
            UNIT_KEY,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = clean_measurements(stream_df).filter(is_finite("value"))
        first_arrivals = valid_df.groupBy(*SETTING_KEY).agg(
            F.min(F.unix_micros("arrived_at")).alias("at")
        )
        return with_whole_groups(first_arrivals, UNIT_KEY, ["condition"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_baseline = F.col("condition") == self.baseline
        arrived_at = F.timestamp_micros("at")
        arrival_rank = F.row_number().over(
            Window.partitionBy(*UNIT_KEY).orderBy(is_baseline, "at")
        )
        baseline_at = F.min(F.when(is_baseline, arrived_at))
        second_candidate_at = F.min(
            F.when(~is_baseline & (F.col("turn") == 2), arrived_at)
        )
        is_ready = baseline_at.isNotNull() & second_candidate_at.isNotNull()
        grouped_by_hand = batch_df.withColumn("turn", arrival_rank).groupBy(*UNIT_KEY)
        readiness_df = grouped_by_hand.agg(
            baseline_at.alias("baseline_at"),
            F.count_if(~is_baseline).alias("n_candidates"),
            F.when(is_ready, F.greatest(baseline_at, second_candidate_at)).alias(
                "ready_at"
            ),
        )
        self.units.write(readiness_df, batch_id)

    def result(self) -> DataFrame:
        return self.units.read()


def _deduplicate_measurements(stream_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Keep the first measurement for each ``upload_id`` and ``line_no``.

    An upload's lines are shuffled and stored in state together, so one task emits them and combines
    them into a single aggregate. Each chunk of a page carries its batch timestamp, which Spark
    preserves on replay. A line is new if it appears only in chunks from the current batch.
    """
    page_key = ("upload_id", "page")
    paged_df = parse_measurements(stream_df, catalog).withColumns(
        {
            "page": F.floor(F.col("line_no") / LINES_PER_PAGE),
            "place": F.zeroifnull(F.pmod("line_no", LINES_PER_PAGE)),
        }
    )
    list_aggs = {name: (name, "list") for name in ("place", "attribute", "value")}
    aggregated_df = pre_aggregate(
        paged_df, (*page_key, *TRIAL_KEY), **list_aggs
    ).withColumn("lines", F.arrays_zip(*list_aggs))
    chunks = with_distinct_lines(label_settings(aggregated_df)).withColumn(
        "at", F.current_timestamp()
    )
    chunk_struct = F.struct("at", *SETTING_KEY, "lines")
    pages = chunks.groupBy(*page_key).agg(F.collect_set(chunk_struct).alias("parts"))
    flattened_df = with_computed_columns(
        pages.withColumn("batch_at", F.current_timestamp()),
        seen="flatten(transform(filter(parts, p -> p.at != batch_at), p -> p.lines.place))",
        arrived="""flatten(transform(filter(parts, p -> p.at = batch_at), p -> transform(p.lines,
            line -> struct(p.patient_id, p.hand, p.condition,
                           line.place, line.attribute, line.value))))""",
        places="concat(seen, arrived.place)",
    )
    is_first_occurrence = "array_position(places, line.place) = size(seen) + i + 1"
    return flattened_df.selectExpr(
        f"inline(filter(arrived, (line, i) -> {is_first_occurrence}))"
    )
