"""Distributed bootstrap resampling for groups that are too large for one task.

Each group is split into chunks that are resampled separately. Every chunk derives the same
allocation of draws from the group's seed, so the combined resamples are exact without coordination.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.operators.cohort import GROUP_KEYS
from kinerank.operators.ordering import with_positions
from kinerank.tasks import flat_map_rows, spread

CHUNK_SIZE = 4096


def draw_counts(
    seed: int, group_size: int, start: int, size: int, resamples: int
) -> np.ndarray:
    """Return per-resample draw counts for the group members in ``[start, start + size)``."""
    seed = int(seed) % 2**64
    group_size = int(group_size)
    start = int(start)
    draws_before = partial(_count_draws_before, seed, group_size, resamples)
    rng = np.random.default_rng([seed, start])
    return rng.multinomial(
        draws_before(start + size) - draws_before(start), np.full(size, 1 / size)
    )


def _count_draws_before(
    seed: int, group_size: int, resamples: int, position: int
) -> np.ndarray:
    """Count each resample's draws of members before ``position`` by bisecting the group."""
    low, high = 0, group_size
    n_before = np.zeros(resamples, dtype=np.int64)
    n_in_range = np.full(resamples, group_size)
    while low < position < high:
        middle = (low + high) // 2
        left_fraction = (middle - low) / (high - low)
        n_left = np.random.default_rng([seed, low, high]).binomial(
            n_in_range, left_fraction
        )
        if position < middle:
            high, n_in_range = middle, n_left
        else:
            low = middle
            n_before = n_before + n_left
            n_in_range = n_in_range - n_left
    return n_before if position == low else n_before + n_in_range


def bootstrap_cohort_means(
    patient_values: DataFrame,
    resamples: int = 600,
    confidence: float = 0.95,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Compute each group's mean patient value with a percentile bootstrap confidence interval."""

    def resample_chunk(seed, n_values, chunk, members, **group) -> Iterator[tuple]:
        totals = (
            draw_counts(seed, n_values, chunk * chunk_size, len(members), resamples)
            @ members
        )
        yield *(group[key] for key in GROUP_KEYS), len(members), members.sum(), totals

    chunks = (
        with_positions(
            patient_values.filter("value IS NOT NULL"), GROUP_KEYS, "patient_id"
        )
        .withColumn("chunk", F.expr(f"position DIV {chunk_size}"))
        .transform(spread, *GROUP_KEYS, "chunk")
        .groupBy(*GROUP_KEYS, "n_values", "chunk")
        .agg(
            F.expr("sort_array(collect_list(struct(position, value))).value AS members")
        )
        .withColumn("seed", F.xxhash64(*GROUP_KEYS))
    )
    schema = (
        "metric_name string, hand string, attribute_name string, "
        "n_members bigint, total double, totals array<double>"
    )
    means = (
        flat_map_rows(chunks, resample_chunk, schema)
        .selectExpr("*", "posexplode(totals) AS (resample, resampled_total)")
        .groupBy(*GROUP_KEYS, "resample")
        .agg(
            F.sum("n_members").alias("n_values"),
            F.expr("sum(total) / sum(n_members) AS mean_value"),
            F.expr("sum(resampled_total) / sum(n_members) AS resampled_mean"),
        )
    )
    tail_probability = (1 - confidence) / 2
    return means.groupBy(*GROUP_KEYS).agg(
        F.max("n_values").alias("n_values"),
        F.max("mean_value").alias("mean_value"),
        F.percentile("resampled_mean", tail_probability).alias("ci_low"),
        F.percentile("resampled_mean", 1 - tail_probability).alias("ci_high"),
    )
