"""NumPy operations that ``operators.scenarios`` applies to each block of tallies."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from kinerank.functions.numbers import DECIMALS, EPSILON

# Count infinities and sum huge values separately so that a trial can be subtracted from a total.
_COUNT, ORDINARY, HUGE, _PLUS_INFINITY, _MINUS_INFINITY = range(5)

VALUE_KIND_SQL = f"""CASE WHEN value = double('inf') THEN {_PLUS_INFINITY}
                WHEN value = double('-inf') THEN {_MINUS_INFINITY}
                WHEN abs(value) > 1e5 THEN {HUGE}
                ELSE {ORDINARY} END"""


class Block(NamedTuple):
    """Additive aggregates in ``figures``, indexed by group (trial or setting), kind and attribute.

    Catalog attributes come first, followed by ``others``. The first kind is the value count. The
    huge and infinite kinds are omitted if the block has no such values.
    """

    conditions: np.ndarray
    names: np.ndarray
    others: list[str]
    figures: np.ndarray

    @classmethod
    def unpack(cls, packed: dict, like: Block | None = None) -> Block:
        """Build a block from sorted tallies, with the kinds and attributes of ``like`` if given."""
        conditions = packed["conditions"]
        names = packed["names"]
        kinds = packed["kinds"]
        sums = packed["sums"].reshape(len(kinds), -1)
        counts = np.fmax(packed["counts"], 0).reshape(sums.shape)
        new_group = np.append(
            True, (conditions[1:] != conditions[:-1]) | (names[1:] != names[:-1])
        )
        others = like.others if like else sorted(set(packed["others"]) - {None})
        n_kinds = like.figures.shape[1] if like else 2 if kinds.max() == ORDINARY else 5
        width = sums.shape[1]
        column_slices = {
            other: slice(i, i + 1) for i, other in enumerate(others, start=width)
        }
        aggregates = np.zeros((new_group.sum(), n_kinds, width + len(others)))
        for row, (group, other) in enumerate(
            zip(new_group.cumsum() - 1, packed["others"])
        ):
            target = aggregates[group, :, column_slices.get(other, slice(width))]
            target[_COUNT] += counts[row, : target.shape[1]]
            target[kinds[row]] = sums[row, : target.shape[1]]
        return cls(conditions[new_group], names[new_group], others, aggregates)

    def tally_rows(self, aggregates: np.ndarray) -> Iterator[tuple]:
        """Convert one group's aggregates back to ``(other, kind, sums, counts)`` rows."""
        width = aggregates.shape[1] - len(self.others)
        parts = {None: aggregates[:, :width]}
        for column, other in enumerate(self.others, start=width):
            parts[other] = np.pad(aggregates[:, [column]], ((0, 0), (0, width - 1)))
        for other, part in parts.items():
            counts = part[_COUNT].astype(int)
            yield other, ORDINARY, part[ORDINARY], counts
            for kind in range(HUGE, len(part)):
                if part[kind].any():
                    yield other, kind, part[kind], 0 * counts


def compute_means(aggregates: np.ndarray) -> np.ndarray:
    """Compute means by group and attribute, with NaN where there are no values."""
    counts = aggregates[:, _COUNT]
    totals = aggregates[:, ORDINARY]
    if aggregates.shape[1] > HUGE:
        with np.errstate(invalid="ignore"):
            totals = (
                totals
                + aggregates[:, HUGE]
                + np.where(aggregates[:, _PLUS_INFINITY], np.inf, 0)
            )
            totals -= np.where(aggregates[:, _MINUS_INFINITY], np.inf, 0)
    return totals / np.where(counts > 0, counts, np.nan)


class Rankings(NamedTuple):
    """Scores and sort keys (``merits``) by scenario and condition; non-candidates have key -inf."""

    scores: np.ndarray
    merits: np.ndarray
    exists: np.ndarray

    def order(self, scenario: int) -> np.ndarray:
        """Return a scenario's candidate indices from best to worst; empty if it has no ranking."""
        indices = np.argsort(-self.merits[scenario], kind="stable")
        return indices[
            (self.merits[scenario, indices] > -np.inf) & self.exists[scenario]
        ]

    def winners(
        self, conditions: Sequence[str]
    ) -> Iterator[tuple[str | None, float | None]]:
        """Yield each scenario's best condition and score, with None for either if missing."""
        best_indices = self.merits.argmax(axis=1)
        scores = self.scores[range(len(best_indices)), best_indices]
        for i, score, unscored, exists in zip(
            best_indices, scores, np.isnan(scores), self.exists
        ):
            yield (
                (conditions[i], None if unscored else score) if exists else (None, None)
            )


def rank_scenarios(
    means: np.ndarray,
    baseline_index: int,
    known_signs: Sequence[float],
    shrinkage: float,
) -> Rankings:
    """Apply the ``operators.scoring`` steps to means by scenario, condition and attribute."""
    is_candidate = ~np.isnan(means).all(axis=2)
    is_candidate[:, baseline_index] = False
    with np.errstate(all="ignore"):
        deltas = means - means[:, [baseline_index]]
        missing = np.isnan(deltas)
        missing[:, baseline_index] = True
        deltas[missing] = 0
        n = means.shape[1] - missing.sum(axis=1)
        deviations = deltas - (deltas.sum(axis=1) / n)[:, None]
        deviations[missing] = 0
        stddevs = np.sqrt(np.einsum("sca,sca->sa", deviations, deviations) / (n - 1))
        responsive = np.isfinite(stddevs) & (stddevs > EPSILON)
        stddevs[~responsive] = 0
        weights = stddevs / stddevs.sum(axis=1, keepdims=True) * (1 - shrinkage)
        weights += responsive / responsive.sum(axis=1, keepdims=True) * shrinkage
        weights[:, : len(known_signs)] *= known_signs
        deltas[np.isinf(deltas)] = 0
        scores = np.einsum("sca,sa->sc", deltas, weights)
        scores[(missing & responsive[:, None]).any(axis=2)] = np.nan
        sort_keys = np.where(
            np.isnan(scores), np.finfo(float).min, scores.round(DECIMALS)
        )
    return Rankings(
        scores, np.where(is_candidate, sort_keys, -np.inf), responsive.any(axis=1)
    )
