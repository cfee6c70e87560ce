"""Re-rank each hand's settings with leave-one-trial-out and bootstrap resampling.

Each scenario changes the means, so weights and scores must be recomputed, and a hand has hundreds
or thousands of scenarios. Spark aggregates the trials into sums and counts and partitions them
into blocks of bounded size, so a patient with many trials is distributed across many tasks. NumPy
then ranks each block's scenarios with vectorized operations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinerank.catalog import Catalog
from kinerank.functions import labels
from kinerank.functions.labels import DEFAULT_BASELINE
from kinerank.keys import SETTING_KEY, TRIAL_KEY, UNIT_KEY
from kinerank.operators.blocks import (
    HUGE,
    VALUE_KIND_SQL,
    ORDINARY,
    Block,
    compute_means,
    rank_scenarios,
)
from kinerank.operators.measurements import label_settings, parse_measurements
from kinerank.operators.resampling import CHUNK_SIZE, draw_counts
from kinerank.operators.scoring import DEFAULT_SHRINKAGE
from kinerank.operators.skew import skew_safe_join, with_hash_chunks
from kinerank.operators.tallies import merge_aggregates, tally
from kinerank.scratch import materialize, materialize_as_parquet
from kinerank.tasks import flat_map_rows, spread

TRIALS_PER_BLOCK = 1024

# Small enough for the arrays of one batch of scenarios to fit in the CPU cache.
_MAX_MEANS_IN_MEMORY = 2**15
_TRIALS_PER_PART = 128
# ID of the scenario that includes each trial exactly once (the original sample).
_OBSERVED_SCENARIO = 0


def leave_one_trial_out(
    rows: DataFrame,
    catalog: Catalog,
    baseline: str = DEFAULT_BASELINE,
    shrinkage: float = DEFAULT_SHRINKAGE,
    block_size: int = TRIALS_PER_BLOCK,
) -> DataFrame:
    """Return each ranked unit's best setting per omitted trial, or null if no ranking remains."""

    def rank_without_each_trial(patient_id, hand, totals, block) -> Iterator[tuple]:
        settings = Block.unpack(totals)
        row_by_condition = {
            condition: row for row, condition in enumerate(settings.conditions)
        }
        observed_means = compute_means(settings.figures)[None]

        def get_best_settings(scenarios: np.ndarray) -> Iterator[tuple]:
            rankings = rank_scenarios(
                scenarios, row_by_condition[baseline], catalog.signs, shrinkage
            )
            return rankings.winners(settings.conditions)

        [(observed_best, _)] = get_best_settings(observed_means)
        if observed_best is None:
            return
        trials = Block.unpack(block, like=settings)
        row_indices = np.array(
            [row_by_condition[condition] for condition in trials.conditions]
        )
        leave_one_out_means = compute_means(
            settings.figures[row_indices] - trials.figures
        )
        batch_size = max(1, _MAX_MEANS_IN_MEMORY // observed_means.size)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(row_indices), batch_size)
        ):
            scenarios = np.repeat(observed_means, len(row_indices[batch]), axis=0)
            scenarios[range(len(scenarios)), row_indices[batch]] = leave_one_out_means[
                batch
            ]
            for file_name, (condition, score) in zip(
                trials.names[batch], get_best_settings(scenarios)
            ):
                yield patient_id, hand, file_name, condition, score, condition != observed_best

    trials = _aggregate_trials(rows, catalog)
    totals = merge_aggregates(trials, (*SETTING_KEY, "kind"), catalog).withColumn(
        "name", F.lit("")
    )
    units = _blocks(totals, *UNIT_KEY).filter(
        F.array_contains("block.conditions", baseline)
    )
    blocks = _blocks(
        with_hash_chunks(trials, UNIT_KEY, "name", block_size), *UNIT_KEY, "chunk"
    )
    joined = skew_safe_join(
        blocks, units.withColumnRenamed("block", "totals"), UNIT_KEY
    )
    schema = (
        "patient_id string, hand string, file_name string, condition string, score double, "
        "changed boolean"
    )
    return flat_map_rows(
        spread(joined, *UNIT_KEY, "chunk").drop("chunk"),
        rank_without_each_trial,
        schema,
    )


def bootstrap_best_setting(
    rows: DataFrame,
    catalog: Catalog,
    baseline: str = DEFAULT_BASELINE,
    shrinkage: float = DEFAULT_SHRINKAGE,
    resamples: int = 256,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each candidate's ``rank`` and its bootstrap probability of ranking first, ``p_best``.

    Trials are sampled with replacement within each condition, preserving its sample size. Small
    units are resampled and ranked in one step, which avoids shuffling their resamples. Large units
    are resampled in chunks and ranked in partitions, whose number grows with the trial count.
    """

    def compute_ranks_and_wins(
        conditions: list[str], scenario_ids: np.ndarray, aggregates: np.ndarray
    ) -> list[tuple]:
        means = compute_means(aggregates.reshape(-1, *aggregates.shape[2:])).reshape(
            *aggregates.shape[:2], -1
        )
        ranking = rank_scenarios(
            means, conditions.index(baseline), catalog.signs, shrinkage
        )
        winners = ranking.merits.argmax(axis=1)[
            ranking.exists & (scenario_ids != _OBSERVED_SCENARIO)
        ]
        wins = np.bincount(winners, minlength=len(conditions)).tolist()
        observed_order = (
            ranking.order(0) if scenario_ids[0] == _OBSERVED_SCENARIO else ()
        )
        ranks = {row: rank for rank, row in enumerate(observed_order, start=1)}
        return [
            (condition, ranks.get(row), wins[row])
            for row, condition in enumerate(conditions)
        ]

    def rank_partition(patient_id, hand, block) -> Iterator[tuple]:
        partials = Block.unpack(block)
        row_by_condition = {
            condition: row
            for row, condition in enumerate(dict.fromkeys(partials.conditions))
        }
        ids_per_partial = [np.frombuffer(name, np.int32) for name in partials.names]
        scenario_ids = np.unique(np.concatenate(ids_per_partial))
        aggregates = np.zeros(
            (len(scenario_ids), len(row_by_condition), *partials.figures.shape[1:])
        )
        for condition, ids, partial in zip(
            partials.conditions, ids_per_partial, partials.figures
        ):
            aggregates[
                np.searchsorted(scenario_ids, ids), row_by_condition[condition]
            ] += partial
        for outcome in compute_ranks_and_wins(
            list(row_by_condition), scenario_ids, aggregates
        ):
            yield patient_id, hand, *outcome

    def rank_unit(patient_id, hand, block, seeds) -> Iterator[tuple]:
        trials = Block.unpack(block)
        aggregates = _resample_aggregates(trials, seeds, resamples)
        conditions = list(dict.fromkeys(trials.conditions))
        for outcome in compute_ranks_and_wins(
            conditions, np.arange(resamples + 1), aggregates
        ):
            yield patient_id, hand, *outcome

    small_unit_trials, large_unit_trials = _by_unit_size(
        _aggregate_trials(rows, catalog), min(_TRIALS_PER_PART, chunk_size)
    )
    seeds = F.transform(
        F.array_distinct("block.conditions"),
        lambda condition: F.xxhash64(*UNIT_KEY, condition),
    )
    units = _blocks(small_unit_trials, *UNIT_KEY).withColumn("seeds", seeds)
    chunked = with_hash_chunks(large_unit_trials, SETTING_KEY, "name", chunk_size)
    partitions = _blocks(
        _resampled_tallies(chunked, catalog, resamples), *UNIT_KEY, "part"
    ).drop("part")
    schema = (
        "patient_id string, hand string, condition string, rank bigint, wins bigint"
    )
    has_baseline = F.array_contains("block.conditions", baseline)
    return (
        flat_map_rows(units.filter(has_baseline), rank_unit, schema)
        .union(flat_map_rows(partitions.filter(has_baseline), rank_partition, schema))
        .groupBy(*SETTING_KEY)
        .agg(F.max("rank").alias("rank"), (F.sum("wins") / resamples).alias("p_best"))
        .filter("rank IS NOT NULL")
    )


def _by_unit_size(trials: DataFrame, max_trials: int) -> tuple[DataFrame, DataFrame]:
    """Split trial aggregates into units with at most ``max_trials`` trials and larger units."""
    valid_trials = trials.dropna(subset=UNIT_KEY)
    sizes = valid_trials.groupBy(*UNIT_KEY).agg(F.count_distinct("name").alias("size"))
    large_unit_keys = materialize_as_parquet(
        sizes.filter(F.col("size") > max_trials).select(*UNIT_KEY)
    )
    small_unit_trials, large_unit_trials = (
        skew_safe_join(valid_trials, large_unit_keys, UNIT_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    return small_unit_trials, materialize(large_unit_trials)


def _resample_aggregates(
    trials: Block, seeds: np.ndarray, resamples: int
) -> np.ndarray:
    """Return a unit's aggregates by scenario and condition: observed first, then each resample."""
    aggregates = np.empty((resamples + 1, len(seeds), *trials.figures.shape[1:]))
    offsets = np.flatnonzero(trials.conditions[1:] != trials.conditions[:-1]) + 1
    for row, (seed, condition_trials) in enumerate(
        zip(seeds, np.split(trials.figures, offsets))
    ):
        if len(condition_trials) == 1:
            aggregates[:, row] = condition_trials
            continue
        sample_counts = draw_counts(
            seed, len(condition_trials), 0, len(condition_trials), resamples
        )
        aggregates[_OBSERVED_SCENARIO, row] = condition_trials.sum(axis=0)
        aggregates[_OBSERVED_SCENARIO + 1 :, row] = np.tensordot(
            sample_counts, condition_trials, axes=1
        )
    return aggregates


def _resampled_tallies(
    chunked: DataFrame, catalog: Catalog, resamples: int
) -> DataFrame:
    """Sum each condition's trials for the observed sample and for every resample.

    Small samples have few distinct resamples, so identical draws within a ``part`` are
    deduplicated into one record. Its ``name`` encodes the IDs of the scenarios that share it.
    """

    def resample_chunk(
        patient_id, hand, condition, seed, group_size, start, n_parts, block
    ):
        chunk = Block.unpack(block)
        sample_counts = draw_counts(
            seed, group_size, start, len(chunk.names), resamples
        )
        scenario_ids_by_draw = defaultdict(list)
        for scenario_id, counts in enumerate(
            np.insert(sample_counts, _OBSERVED_SCENARIO, 1, axis=0).tolist()
        ):
            scenario_ids_by_draw[scenario_id % int(n_parts), *counts].append(
                scenario_id
            )
        sums = np.tensordot(
            np.array(list(scenario_ids_by_draw))[:, 1:], chunk.figures, axes=1
        )
        for ((part, *_), scenario_ids), aggregates in zip(
            scenario_ids_by_draw.items(), sums
        ):
            for row in chunk.tally_rows(aggregates):
                yield patient_id, hand, condition, part, np.int32(
                    scenario_ids
                ).tobytes(), *row

    keys = (*SETTING_KEY, "group_size", "chunk")
    sizes = chunked.groupBy(*keys).agg(F.count_distinct("name").alias("size"))
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*SETTING_KEY).orderBy("chunk")
    )
    n_parts = F.ceil(
        F.sum("size").over(Window.partitionBy(*UNIT_KEY)) / _TRIALS_PER_PART
    )
    offsets = sizes.select(
        *keys,
        (cumulative_size - F.col("size")).alias("start"),
        n_parts.alias("n_parts"),
    )
    chunks = _blocks(chunked, *keys).join(offsets, list(keys)).drop("chunk")
    schema = (
        "patient_id string, hand string, condition string, part int, name binary, "
        "other string, kind int, sums array<double>, counts array<bigint>"
    )
    partials = flat_map_rows(
        chunks.withColumn("seed", F.xxhash64(*SETTING_KEY)), resample_chunk, schema
    )
    return merge_aggregates(partials, (*SETTING_KEY, "part", "name", "kind"), catalog)


def _aggregate_trials(rows: DataFrame, catalog: Catalog) -> DataFrame:
    """Compute sums and counts per trial and value ``kind``, with the file name as ``name``."""
    measurements = parse_measurements(rows, catalog).withColumns(
        {
            "kind": F.expr(VALUE_KIND_SQL),
            "value": F.expr("IF(abs(value) = double('inf'), 1, value)"),
        }
    )
    trials = label_settings(tally(measurements, (*TRIAL_KEY, "kind"), catalog))
    trials = materialize(
        trials.selectExpr(
            *SETTING_KEY, "file_name AS name", "other", "kind", "sums", "counts"
        )
    )
    others = materialize(
        _merge_unresponsive_attributes(trials.filter("other IS NOT NULL"), catalog)
    )
    return trials.filter("other IS NULL").unionByName(others)


def _merge_unresponsive_attributes(others: DataFrame, catalog: Catalog) -> DataFrame:
    """Merge unknown attributes that can never be responsive into one zero-valued placeholder.

    Attributes recorded under fewer than three conditions only indicate that a trial has values,
    and a trace can contain any number of them. Attributes with infinite values are kept separate
    because infinities can cancel out.
    """
    is_unresponsive = F.expr(
        f"count(DISTINCT condition) < 3 AND max(kind) <= {HUGE} AS is_idle"
    )
    attribute_key = (*UNIT_KEY, "other")
    flagged = skew_safe_join(
        others, others.groupBy(*attribute_key).agg(is_unresponsive), attribute_key
    )
    placeholders = {
        "other": "''",
        "kind": ORDINARY,
        "sums": "array_repeat(0D, size(sums))",
    }
    replacements = {
        name: F.expr(f"IF(is_idle, {value}, {name})")
        for name, value in placeholders.items()
    }
    return merge_aggregates(
        flagged.withColumns(replacements), (*SETTING_KEY, "name", "kind"), catalog
    )


def _blocks(tallies: DataFrame, *keys: str) -> DataFrame:
    """Pack each group's aggregates into a ``block`` of flat arrays in condition tie-break order."""
    fields = ("condition", "name", "other", "kind", "sums", "counts")
    record = F.struct(labels.condition_sort_key("condition"), *fields)
    block_sql = """struct(lines.condition AS conditions, lines.name AS names, lines.other AS others,
                      lines.kind AS kinds, flatten(lines.sums) AS sums,
                      flatten(lines.counts) AS counts) AS block"""
    groups = spread(tallies, *keys).groupBy(*keys)
    return groups.agg(F.sort_array(F.collect_list(record)).alias("lines")).selectExpr(
        *keys, block_sql
    )
