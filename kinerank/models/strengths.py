"""Estimate a cohort-wide strength per setting, even though patients tried different settings.

Within a hand, each pair of scored settings is a game won by the higher score. Strengths are fitted
with the Bradley-Terry model, and log-strengths are called skills. Wins are derived from ranks, so
the fit only needs the number of games for each matchup (pair of labels).

Labels and matchups stay in DataFrames. Labels are sorted by game count and partitioned into blocks
with a bounded number of matchups; a small cohort is still split across the shuffle partitions. Each
sweep solves every block in a task with the other blocks held fixed, then corrects for cross-block
interactions with Newton steps in a small subspace. Its directions are the block step, the previous
sweep's step, each of the most compared labels individually, and all remaining labels together. Each
such step takes one pass over the matchups and collects a matrix of bounded size to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from kinerank.catalog import complex_literal
from kinerank.functions.numbers import round_for_comparison
from kinerank.keys import UNIT_KEY
from kinerank.operators.ordering import with_running_sums
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize, materialize_as_parquet, scratch_scope
from kinerank.tasks import get_shuffle_partitions, spread, to_matrix

MATCHUPS_PER_BLOCK = 500_000

N_LEADERS = 255
"""The number of most compared labels that are corrected individually."""

TOLERANCE = 1e-4
"""The fit has converged when every strength's relative error bound is within this tolerance."""

MAX_STEPS = 200

_LABELS_PER_PART = 64
# Rounding error allowed in a label's expected wins, as a fraction of its game count.
_ROUNDING_TOLERANCE = 1e-13
_BLOCK_TOLERANCE = 1e-8
# The block solver's step and the previous sweep's total update.
_DIRECTIONS = ("step", "momentum")


def consensus_setting_strengths(
    ranking: DataFrame,
    block_size: int = MATCHUPS_PER_BLOCK,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return each setting's ``n_games``, ``wins`` and maximum-likelihood ``strength``.

    As a prior, every setting gets one win and one loss against a virtual opponent of strength 1,
    which makes the strengths unique and finite.
    """
    with scratch_scope(ranking.sparkSession):
        lineups = materialize_as_parquet(_build_lineups(ranking))
        matchups = materialize_as_parquet(_count_matchups(lineups))
        labels = materialize_as_parquet(_assign_blocks(lineups, matchups, block_size))
        for _ in range(MAX_STEPS):
            metrics, n_unconverged = Observation(), F.count_if(
                F.col("error") > tolerance
            ).alias("n_open")
            # A checkpoint would propagate the joins' size estimate, which is squared every sweep.
            solved = materialize_as_parquet(
                _solve_blocks(labels, matchups).observe(metrics, n_unconverged)
            )
            if not metrics.get["n_open"]:
                strength = F.exp("skill").alias("strength")
                return materialize(
                    solved.select("condition", "n_games", "wins", strength)
                )
            labels = _apply_subspace_correction(solved, matchups)
    raise RuntimeError(f"The strengths did not settle in {MAX_STEPS} sweeps.")


def _build_lineups(ranking: DataFrame) -> DataFrame:
    """Collect labels and wins into a sorted ``players`` array for each unit that has a game."""
    score_window = Window.partitionBy(*UNIT_KEY).orderBy(round_for_comparison("score"))
    n_lower = F.rank().over(score_window) - 1
    n_lower_or_tied = F.count("*").over(score_window) - 1
    return (
        ranking.filter("score IS NOT NULL")
        .withColumn("wins", (n_lower + n_lower_or_tied) / 2)
        .groupBy(*UNIT_KEY)
        .agg(F.expr("sort_array(collect_list(struct(condition, wins))) AS players"))
        .filter("size(players) > 1")
        .select("players")
    )


def _count_matchups(lineups: DataFrame) -> DataFrame:
    """Count the games between each label and each ``opponent`` as ``met``.

    Identical lineups are aggregated before exploding, and long lineups are split across tasks.
    """
    chunks = (
        lineups.groupBy(F.col("players.condition").alias("labels"))
        .count()
        .withColumn(
            "start", F.expr(f"explode(sequence(1, size(labels), {_LABELS_PER_PART}))")
        )
    )
    return (
        spread(chunks, "labels", "start")
        .withColumn(
            "condition", F.explode(F.slice("labels", "start", _LABELS_PER_PART))
        )
        .withColumn("opponent", F.explode("labels"))
        .filter("condition != opponent")
        .groupBy("condition", "opponent")
        .agg(F.sum("count").alias("met"))
    )


def _assign_blocks(
    lineups: DataFrame, meetings: DataFrame, block_size: int
) -> DataFrame:
    wins = (
        lineups.select(F.inline("players"))
        .groupBy("condition")
        .agg(F.sum("wins").alias("wins"))
    )
    games = meetings.groupBy("condition").agg(
        F.sum("met").alias("n_games"), F.count("*").alias("n_opponents")
    )
    labels = materialize(
        games.join(wins, "condition").withColumn("rarity", -F.col("n_games"))
    )
    partition_size = max(
        meetings.count() // get_shuffle_partitions(meetings.sparkSession), 1
    )
    counted = labels.withColumn("one", F.lit(1))
    sort_cols = ["rarity", "condition"]
    ordered = with_running_sums(counted, [], sort_cols, end="n_opponents", place="one")
    return ordered.selectExpr(
        "condition",
        "n_games",
        "wins",
        f"int((end - n_opponents) DIV {min(block_size, partition_size)}) AS block",
        f"int(least(place - 1, {N_LEADERS})) AS team",
        "ln((wins + 1) / (n_games - wins + 1)) AS skill",
        "0D AS momentum",
    )


def _join_label_and_opponent(meetings: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each matchup to its label's columns, and to its opponent's as the struct ``their``."""
    opponents = labels.select(
        F.col("condition").alias("opponent"), F.struct("*").alias("their")
    )
    return skew_safe_join(
        skew_safe_join(meetings, opponents, ["opponent"]), labels, ["condition"]
    )


def _solve_blocks(labels: DataFrame, meetings: DataFrame) -> DataFrame:
    """Add each label's ``step`` to its block-optimal skill, and its ``error`` bound."""
    columns = labels.columns

    def solve_block(matchups: pa.Table) -> pa.Table:
        block = _Block(matchups)
        solved = block.labels.select(columns).append_column("error", [block.errors()])
        return solved.append_column("step", [block.solve() - block.skills])

    schema = labels.selectExpr("*", "0D AS error", "0D AS step").schema.toNullable()
    n_partitions = get_shuffle_partitions(labels.sparkSession)
    partitioned = _join_label_and_opponent(meetings, labels).repartitionById(
        n_partitions, "block"
    )
    return partitioned.groupBy("block").applyInArrow(solve_block, schema)


def _apply_subspace_correction(solved: DataFrame, meetings: DataFrame) -> DataFrame:
    """Update the skills with maximum-likelihood steps along ``_DIRECTIONS`` and per ``team``."""
    n_dense = len(_DIRECTIONS)
    step_sizes = np.zeros(n_dense + N_LEADERS + 1)
    step_sizes[0] = 1
    for _ in range(MAX_STEPS):
        gradient, neg_hessian, max_norms = _directional_derivatives(
            _update_skills(solved, step_sizes), meetings
        )
        scales = 1 / np.sqrt(
            np.where(neg_hessian.diagonal() > 0, neg_hessian.diagonal(), 1)
        )
        inverse = np.linalg.pinv(
            neg_hessian * np.outer(scales, scales), 1e-10, hermitian=True
        )
        delta = scales * (inverse @ (scales * gradient))
        max_change = 2 * (
            np.abs(delta[:n_dense]) @ max_norms + np.abs(delta[n_dense:]).max()
        )
        step_sizes += delta * _damping(max_change)
        if max_change < 1:
            break
    updated = _update_skills(solved, step_sizes).withColumn("momentum", F.col("move"))
    return updated.drop("move", "error", "step")


def _update_skills(solved: DataFrame, step_sizes: np.ndarray) -> DataFrame:
    dense_steps, team_steps = np.split(step_sizes, [len(_DIRECTIONS)])
    delta = F.get(complex_literal(team_steps.tolist(), "array<double>"), "team") + sum(
        F.col(name) * step_size
        for name, step_size in zip(_DIRECTIONS, dense_steps.tolist())
    )
    return solved.withColumns({"move": delta, "skill": F.col("skill") + delta})


def _directional_derivatives(
    labels: DataFrame, meetings: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return the subspace log-likelihood gradient, negative Hessian and dense max norms."""
    directions = F.array(*_DIRECTIONS)
    games = _join_label_and_opponent(meetings, labels).select(
        "team",
        F.col("their.team").alias("against"),
        F.lit(0.0).alias("won"),
        "met",
        F.expr("1 / (1 + exp(their.skill - skill)) AS chance"),
        directions.alias("own"),
        F.array(*(F.col(name) - F.col(f"their.{name}") for name in _DIRECTIONS)).alias(
            "gap"
        ),
    )
    p_win = F.expr("1 / (1 + exp(-skill))")
    prior_games = labels.select(
        "team", F.lit(-1), F.col("wins") + 1, F.lit(2), p_win, directions, directions
    )

    dense = range(len(_DIRECTIONS))
    residual = "(won - met * chance)"
    variance = "met * chance * (1 - chance)"
    aggregates = {
        "team_slope": [f"sum({residual})"],
        "team_curvature": [f"sum({variance})"],
        "mixed_curvatures": [f"sum({variance} * gap[{j}])" for j in dense],
        "slopes": [f"sum({residual} * own[{i}])" for i in dense],
        "curvatures": [
            f"sum({variance} * own[{i}] * gap[{j}])" for i in dense for j in dense
        ],
        "extents": [f"max(abs(own[{i}]))" for i in dense],
    }
    totals = (
        F.expr(f"array({', '.join(exprs)}) AS {name}")
        for name, exprs in aggregates.items()
    )
    return _assemble_derivatives(
        games.union(prior_games).groupBy("team", "against").agg(*totals).toArrow()
    )


def _assemble_derivatives(totals: pa.Table) -> tuple[np.ndarray, ...]:
    """Assemble the derivatives from the totals per team pair, with the dense directions first."""

    def get_matrix(name: str) -> np.ndarray:
        return to_matrix(totals[name].combine_chunks())

    def sum_by_team(name: str) -> np.ndarray:
        return np.array(
            [np.bincount(team, column, N_LEADERS + 1) for column in get_matrix(name).T]
        )

    team = totals["team"].to_numpy()
    opponent = totals["against"].to_numpy()
    team_block = np.diag(sum_by_team("team_curvature")[0])
    is_game = opponent >= 0
    team_block[team[is_game], opponent[is_game]] -= get_matrix("team_curvature")[
        is_game, 0
    ]
    mixed = sum_by_team("mixed_curvatures")
    dense = get_matrix("curvatures").sum(axis=0).reshape(len(mixed), -1)
    gradient = np.append(get_matrix("slopes").sum(axis=0), sum_by_team("team_slope"))
    return (
        gradient,
        np.block([[dense, mixed], [mixed.T, team_block]]),
        get_matrix("extents").max(axis=0),
    )


def _damping(reach: float) -> float:
    """Return a safe damping factor for a Newton step changing skill gaps by at most ``reach``."""
    return np.log1p(reach) / reach if reach else 1.0


class _Block:
    """Solver for one block of labels, with the skills of opponents in other blocks held fixed."""

    def __init__(self, meetings: pa.Table):
        conditions = pc.unique(meetings["condition"])
        self._own = pc.index_in(meetings["condition"], conditions).to_numpy()
        self._opponent = (
            pc.index_in(meetings["opponent"], conditions).fill_null(-1).to_numpy()
        )
        self._fixed = pc.struct_field(meetings["their"], "skill").to_numpy()
        self._met = meetings["met"].to_numpy()
        self.labels = meetings.take(np.unique(self._own, return_index=True)[1])
        self.skills = self.labels["skill"].to_numpy()

    def errors(self) -> np.ndarray:
        """Return per-label error terms. Their maximum over all blocks bounds each skill's error."""
        residual, _, prior_variance = self._derivatives(self.skills)
        return (
            np.abs(residual) - _ROUNDING_TOLERANCE * self.labels["n_games"].to_numpy()
        ) / prior_variance

    def solve(self) -> np.ndarray:
        """Find the maximum-likelihood skills using damped Newton steps."""
        skills = self.skills
        for _ in range(MAX_STEPS):
            step = self._newton_step(skills)
            max_change = 2 * np.abs(step).max()
            skills = skills + step * _damping(max_change)
            if max_change < _BLOCK_TOLERANCE:
                break
        return skills

    def _gaps(self, values: np.ndarray, fixed: np.ndarray | float) -> np.ndarray:
        return values[self._own] - np.where(
            self._opponent < 0, fixed, values[self._opponent]
        )

    def _derivatives(
        self, skills: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-label win residuals, per-matchup variances and prior-game variances."""
        p_win = _logistic(self._gaps(skills, self._fixed))
        p_prior = _logistic(skills)
        expected_wins = np.bincount(self._own, self._met * p_win) + 2 * p_prior
        residual = self.labels["wins"].to_numpy() + 1 - expected_wins
        return residual, self._met * p_win * (1 - p_win), 2 * p_prior * (1 - p_prior)

    def _newton_step(self, skills: np.ndarray) -> np.ndarray:
        """Compute the step by preconditioned conjugate gradients, without forming the Hessian."""
        residual, variance, prior_variance = self._derivatives(skills)
        preconditioner = 1 / (np.bincount(self._own, variance) + prior_variance)
        step = np.zeros(len(skills))
        direction = residual * preconditioner
        initial_error = error = residual @ direction
        while error > 1e-12 * initial_error:
            weighted_diffs = variance * self._gaps(direction, 0.0)
            product = (
                np.bincount(self._own, weighted_diffs) + prior_variance * direction
            )
            step_size = error / (direction @ product)
            step = step + step_size * direction
            residual = residual - step_size * product
            previous_error = error
            error = residual @ (residual * preconditioner)
            direction = residual * preconditioner + direction * error / previous_error
        return step


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
