"""Plain-Python reference implementation of the ranking for one hand."""

from __future__ import annotations

import math
import re
import statistics
from collections import defaultdict

from kinerank import DEFAULT_BASELINE, STANDARD_CATALOG

LOWER_IS_BETTER = {
    a.name for a in STANDARD_CATALOG.attributes if a.better_when == "lower"
}


def compute_means(observations) -> dict[str, dict[str, float]]:
    """Average ``(condition, attribute, value)`` triples, skipping missing values and NaN means."""
    grouped_values = defaultdict(list)
    for condition, attribute, value in observations:
        if value is not None and not math.isnan(value):
            grouped_values[condition, attribute].append(value)
    means = defaultdict(dict)
    for (condition, attribute), values in grouped_values.items():
        if not math.isnan(mean := sum(values) / len(values)):
            means[condition][attribute] = mean
    return dict(means)


def ranking(means, baseline=DEFAULT_BASELINE, shrinkage=0.1, only=None) -> list[tuple]:
    """Return ``(condition, score)`` pairs, best first. ``only`` restricts the attributes used."""
    gains_by_condition = {condition: {} for condition in means if condition != baseline}
    stddevs = {}
    for attribute, baseline_mean in means.get(baseline, {}).items():
        for condition, gains in gains_by_condition.items():
            if not math.isnan(
                delta := means[condition].get(attribute, math.nan) - baseline_mean
            ):
                gains[attribute] = -delta if attribute in LOWER_IS_BETTER else delta
        attribute_gains = [
            gains[attribute]
            for gains in gains_by_condition.values()
            if attribute in gains
        ]
        if (
            len(attribute_gains) > 1
            and all(map(math.isfinite, attribute_gains))
            and (only is None or attribute in only)
        ):
            if (stddev := statistics.stdev(attribute_gains)) > 1e-9:
                stddevs[attribute] = stddev
    if not stddevs:
        return []
    weights = {
        attribute: (1 - shrinkage) * stddev / sum(stddevs.values())
        + shrinkage / len(stddevs)
        for attribute, stddev in stddevs.items()
    }
    scores = dict.fromkeys(gains_by_condition)
    for condition, gains in gains_by_condition.items():
        if set(weights) <= set(gains):
            scores[condition] = sum(
                weight * gains[name] for name, weight in weights.items()
            )
    return sorted(scores.items(), key=_ranking_sort_key)


def _ranking_sort_key(entry: tuple) -> tuple:
    condition, score = entry
    number_match = re.search(r"\d+", condition)
    tiebreaker = (
        0
        if "DBS Off" in condition
        else min(int(number_match[0]), 2**63 - 1) if number_match else 100
    )
    return score is None, -round(score or 0, 9), tiebreaker, condition
