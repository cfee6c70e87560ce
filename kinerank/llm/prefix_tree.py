"""Trie-based set similarity join between two bounded collections of sorted token sets."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kinerank.llm.support import arrays


class TokenSets(NamedTuple):
    """A ragged array of sorted token sets. ``sizes`` includes tokens dropped as unmatchable."""

    tokens: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray

    def ranked(self, alphabet: np.ndarray) -> TokenSets:
        """Map tokens to their indices in the sorted ``alphabet``, dropping any that are missing."""
        ranks = arrays.index_in(self.tokens, alphabet)
        return TokenSets(
            ranks[ranks >= 0],
            arrays.lengths_to_offsets(ranks >= 0)[self.offsets],
            self.sizes,
        )


def similar_pairs(
    build_sets: TokenSets,
    probe_sets: TokenSets,
    candidate_mask: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Return a mask of the candidate (build, probe) pairs that meet the Jaccard ``threshold``.

    All probes traverse the trie of build sets together. The overlap with a shared prefix is
    computed once for the whole subtree. A probe is pruned from a subtree as soon as the remaining
    tokens, in the probe or on the subtree's longest path, are too few to reach the required overlap.
    """
    alphabet = np.sort(
        build_sets.tokens[arrays.index_in(build_sets.tokens, probe_sets.tokens) >= 0]
    )
    alphabet = alphabet[arrays.run_starts(alphabet)]
    trie = _Trie(build_sets.ranked(alphabet))
    probes = _Probes(probe_sets.ranked(alphabet), len(alphabet))
    candidate_mask = candidate_mask[trie.members]

    def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sum - overlap) * threshold.numerator
        )

    match_mask = np.zeros_like(candidate_mask)
    probe_ids = np.arange(len(probe_sets.sizes))
    stack = [(slice(0, len(build_sets.sizes)), 0, probe_ids, np.zeros_like(probe_ids))]
    while stack:
        node, depth, active_ids, overlap = stack.pop()
        has_candidate = candidate_mask[node].any(axis=0)[active_ids]
        active_ids, overlap = active_ids[has_candidate], overlap[has_candidate]
        if not len(active_ids):
            continue
        edge = trie.edge(node, depth)
        depth += len(edge)
        overlap = overlap + probes.overlap(active_ids, edge)
        remaining = trie.lengths[node].max() - depth
        if remaining and len(edge):
            remaining = np.minimum(remaining, probes.count_after(active_ids, edge[-1]))
        can_match = meets_threshold(
            overlap + remaining, probe_sets.sizes[active_ids] + trie.sizes[node].min()
        )
        active_ids, overlap = active_ids[can_match], overlap[can_match]
        if not len(active_ids):
            continue
        for path_index in node.start + np.flatnonzero(trie.lengths[node] == depth):
            is_similar = meets_threshold(
                overlap, probe_sets.sizes[active_ids] + trie.sizes[path_index]
            )
            match_mask[trie.members[path_index], active_ids] = (
                is_similar & candidate_mask[path_index, active_ids]
            )
        stack += [
            (child, depth, active_ids, overlap) for child in trie.children(node, depth)
        ]
    return match_mask


class _Trie:
    """A path-compressed trie over sorted paths. Each node is the slice of paths in its subtree."""

    def __init__(self, sets: TokenSets):
        paths = np.split(sets.tokens, sets.offsets[1:-1])
        self.members = sorted(
            range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes()
        )
        self.lengths = np.diff(sets.offsets)[self.members]
        self.sizes = sets.sizes[self.members]
        self._paths = [paths[set_index] for set_index in self.members]
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )

    def edge(self, node: slice, depth: int) -> np.ndarray:
        """Return the common prefix of the node's paths, starting at ``depth``."""
        path = self._paths[node.start]
        return path[
            depth : self._forks[node.start : node.stop - 1].min(initial=len(path))
        ]

    def children(self, node: slice, depth: int) -> Iterator[slice]:
        """Yield the subtrees that branch off at ``depth``, skipping paths that end there."""
        split_points = (
            node.start
            + 1
            + np.flatnonzero(self._forks[node.start : node.stop - 1] == depth)
        )
        for start, stop in pairwise([node.start, *split_points, node.stop]):
            if self.lengths[start] > depth:
                yield slice(start, stop)


class _Probes:
    """Probe sets stored as bit vectors, so a trie edge can be matched 64 tokens at a time."""

    def __init__(self, sets: TokenSets, n_tokens: int):
        probe_ids = arrays.owners(sets.offsets)
        self._bits = np.zeros((n_tokens // 64 + 1, len(sets.sizes)), np.uint64)
        np.add.at(self._bits, (sets.tokens // 64, probe_ids), _bit_mask(sets.tokens))
        self._n_tokens = n_tokens
        self._in_order = probe_ids * n_tokens + sets.tokens
        self._ends = sets.offsets[1:]

    def overlap(self, probe_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(arrays.run_starts(tokens // 64))
        masks = np.add.reduceat(_bit_mask(tokens), starts)
        matched_bits = (
            self._bits[tokens[starts, None] // 64, probe_ids] & masks[:, None]
        )
        return np.bitwise_count(matched_bits).sum(axis=0, dtype=np.int64)

    def count_after(self, probe_ids: np.ndarray, token: int) -> np.ndarray:
        suffix_starts = np.searchsorted(
            self._in_order, probe_ids * self._n_tokens + token, "right"
        )
        return self._ends[probe_ids] - suffix_starts


def _bit_mask(tokens: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (tokens % 64).astype(np.uint64)


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.append(first[:length] != second[:length], True).argmax())
