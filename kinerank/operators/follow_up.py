"""Longitudinal analysis of each hand: best-setting drift and baseline progression.

Both operators take raw trial rows and drop those with a null ``recorded_at``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.functions.numbers import finite, is_finite
from kinerank.functions.times import time_bucket, utc_date
from kinerank.keys import SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.operators import scoring
from kinerank.operators.measurements import label_settings, parse_measurements
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.operators.skew import skew_safe_join
from kinerank.operators.tallies import merge_aggregates, tally, means_from_aggregates
from kinerank.operators.timeline import SESSION_GAP_SECONDS, session_starts
from kinerank.tasks import spread

DAYS_PER_YEAR = 365.25

_MAX_SLOPES_IN_MEMORY = 2**22


def best_setting_drift(
    df: DataFrame,
    catalog: Catalog,
    baseline: str = DEFAULT_BASELINE,
    shrinkage: float = DEFAULT_SHRINKAGE,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Rank settings per recording session and compare the best with the previous session's best.

    Returns one row per unit and ranked session. ``retest_rank`` is the current rank of the previous
    best setting, and ``gain`` is the current best's score margin over it. ``drift`` is the first
    that applies of ``first``, ``not_retested``, ``unscored``, ``same`` and ``changed``.
    """
    timestamped = df.filter("recorded_at IS NOT NULL")
    bucketed = parse_measurements(timestamped, catalog).withColumn(
        "slot", time_bucket("recorded_at", gap_seconds)
    )
    trials = label_settings(tally(bucketed, (*TRIAL_KEY, "slot"), catalog))
    sessionized = skew_safe_join(
        trials, session_starts(timestamped, gap_seconds), ["patient_id", "slot"]
    )
    totals = merge_aggregates(sessionized, (*SETTING_KEY, "session_start"), catalog)
    sessions = scoring.standings(totals, catalog, baseline, shrinkage, "session_start")

    unit_window = Window.partitionBy(*UNIT_KEY).orderBy("session_start")
    with_previous = sessions.withColumns(
        {
            "previous_start": F.lag("session_start").over(unit_window),
            "previous_condition": F.lag(F.get("ranked", 0)).over(unit_window),
        }
    )
    return with_previous.selectExpr(
        *UNIT_KEY,
        "session_start",
        "ranked[0] AS condition",
        "scores[0] AS score",
        "previous_start",
        "previous_condition",
        "nullif(array_position(ranked, previous_condition), 0) AS retest_rank",
        "score - scores[int(retest_rank) - 1] AS gain",
        """CASE WHEN previous_start IS NULL THEN 'first'
                WHEN retest_rank IS NULL THEN 'not_retested'
                WHEN gain IS NULL THEN 'unscored'
                WHEN retest_rank = 1 THEN 'same'
                ELSE 'changed' END AS drift""",
    )


def baseline_progression(
    df: DataFrame, catalog: Catalog, baseline: str = DEFAULT_BASELINE
) -> DataFrame:
    """Estimate the yearly baseline change per unit and known attribute using Theil-Sen.

    Finite values are averaged per UTC day, and the estimate is the median pairwise slope of the
    daily means. ``yearly_improvement`` is signed so that worsening is negative.
    """
    measurements = parse_measurements(
        df.filter("recorded_at IS NOT NULL"), catalog
    ).withColumns({"value": finite("value"), "day": utc_date("recorded_at")})
    trials = label_settings(
        tally(measurements, (*TRIAL_KEY, "day"), catalog).filter("other IS NULL")
    )
    daily_totals = merge_aggregates(
        trials.filter(F.col("condition") == baseline), (*UNIT_KEY, "day"), catalog
    )
    means = F.inline(F.arrays_zip(catalog.name_array(), means_from_aggregates())).alias(
        "attribute", "mean"
    )
    points = daily_totals.select(*UNIT_KEY, "day", means).filter(is_finite("mean"))
    series = (
        spread(points, *UNIT_KEY, "attribute")
        .groupBy(*UNIT_KEY, "attribute")
        .agg(
            F.count("*").alias("n_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.expr("flatten(collect_list(array(unix_date(day), mean))) AS points"),
        )
        .filter("n_days > 1")
        .withColumn("yearly_change", DAYS_PER_YEAR * _median_slopes("points"))
    )
    sign = F.when(catalog.better_when("attribute") == "lower", -1).otherwise(1)
    improvement = sign * F.col("yearly_change") + 0.0
    return series.drop("points").withColumn("yearly_improvement", improvement)


def median_slope(
    x: np.ndarray, y: np.ndarray, at_once: int = _MAX_SLOPES_IN_MEMORY
) -> float:
    """Compute the exact median pairwise slope, holding only ``at_once`` slopes in memory.

    The range containing the median is narrowed, as in quickselect, until its slopes fit the limit.
    """

    def iter_slopes_in_range(low: float, high: float) -> Iterator[np.ndarray]:
        for lag in range(1, len(x)):
            slopes = (y[lag:] - y[:-lag]) / (x[lag:] - x[:-lag])
            yield slopes[(low <= slopes) & (slopes <= high)]

    def quickselect(rank: int) -> float:
        low, high, n_in_range = -np.inf, np.inf, n_slopes
        while n_in_range > at_once and low < high:
            medians = [
                np.sort(batch)[len(batch) // 2]
                for batch in iter_slopes_in_range(low, high)
                if len(batch)
            ]
            pivot = min(sorted(medians)[len(medians) // 2], np.nextafter(high, low))
            n_lower = sum(map(len, iter_slopes_in_range(low, pivot)))
            if rank < n_lower:
                high, n_in_range = pivot, n_lower
            else:
                low, rank, n_in_range = (
                    np.nextafter(pivot, high),
                    rank - n_lower,
                    n_in_range - n_lower,
                )
        if low == high:
            return low
        return np.partition(np.concatenate([*iter_slopes_in_range(low, high)]), rank)[
            rank
        ]

    n_slopes = len(x) * (len(x) - 1) // 2
    median_ranks = {(n_slopes - 1) // 2, n_slopes // 2}
    return sum(map(quickselect, median_ranks)) / len(median_ranks)


def _median_slopes(points_col: str) -> Column:
    @F.arrow_udf("double")
    def median_slope_udf(series: pa.Array) -> pa.Array:
        pairs = (
            flat.reshape(-1, 2).T for flat in series.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [median_slope(days, means) for days, means in pairs], pa.float64()
        )

    return median_slope_udf(points_col)
