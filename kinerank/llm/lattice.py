"""Array-backed SentencePiece vocabulary and segmentation lattice for subword sampling."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from kinerank.llm.support import arrays

# Fixed-point scale for edge probabilities, which are stored as integers so their sums are exact.
_CERTAIN = 1 << 30


class Vocabulary:
    """A model's pieces as UTF-8 bytes, with space markers decoded, and their log-probabilities.

    Unigram models provide probabilities. BPE models only rank pieces by frequency, so their
    probabilities are derived from Zipf's law. Byte fallback is required to encode every text.
    """

    def __init__(self, model_file: Path):
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it cannot encode every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        }
        bytes_by_id = pieces | {
            int(i): bytes([byte]) for byte, i in enumerate(self.byte_ids)
        }
        self.spellings = pa.array([bytes_by_id.get(i, b"") for i in range(len(model))])
        self.lengths = np.diff(arrays.from_strings(self.spellings)[1]).astype(np.int32)
        self.log_probabilities = np.zeros(len(model))
        self.log_probabilities[list(pieces)] = _log_probabilities(
            model.get_score(list(pieces))
        )
        self._index(pieces)

    def can_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the boundaries between adjacent bytes that no piece can span."""
        return ~self._adjacent[data[:-1].astype(np.uint16) << 8 | data[1:]]

    def matches(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the last-byte positions and ids of matching pieces that fit in ``remaining_bytes``.

        Byte fallback is used only for characters that have no single-character piece.
        """
        is_lead_byte = data & 0xC0 != 0x80
        char_indices = np.cumsum(is_lead_byte) - 1
        has_piece = np.zeros(len(data), bool)
        positions = np.flatnonzero(is_lead_byte)
        nodes = np.int64(0)
        while len(positions):
            nodes = self._branches.get_indexer(nodes << 8 | data[positions])
            active = np.flatnonzero(nodes >= 0)
            positions = positions[active]
            nodes = nodes[active]
            piece_ids = self._piece_at[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            end_positions = positions[matched]
            piece_ids = piece_ids[matched]
            has_piece[char_indices[end_positions[self._is_character[piece_ids]]]] = True
            yield end_positions, piece_ids
            active = np.flatnonzero(remaining_bytes[positions] > 1)
            positions = positions[active] + 1
            nodes = nodes[active]
        end_positions = np.flatnonzero(~has_piece[char_indices])
        yield end_positions, self.byte_ids[data[end_positions]]

    def _index(self, pieces: dict[int, bytes]) -> None:
        """Build the piece trie. A node's id is the position of its (parent, byte) key in an index."""
        transitions, piece_by_node = {-1: 0}, {}
        self._adjacent = np.tile(np.arange(256) & 0xC0 == 0x80, 256)
        self._is_character = np.zeros(len(self.lengths), bool)
        for piece_id, piece_bytes in pieces.items():
            node = 0
            for byte in piece_bytes:
                node = transitions.setdefault(node << 8 | byte, len(transitions))
            piece_by_node[node] = piece_id
            self._adjacent[
                [first << 8 | second for first, second in pairwise(piece_bytes)]
            ] = True
            self._is_character[piece_id] = len(piece_bytes.decode()) == 1
        self._branches = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_node.get(node, -1) for node in transitions.values()], np.int32
        )


class Lattice:
    """Segmentation lattice of non-empty strings, for forward-filtering backward-sampling.

    A node represents a string's first ``t`` bytes, and its incoming edges are the pieces that end
    there. Nodes are numbered by ``t`` and then by string, longest first, so each step of either
    pass is vectorized over the ``t``-th byte of all strings.
    """

    def __init__(self, strings: pa.Array, vocabulary: Vocabulary, alpha: float):
        data, offsets = arrays.from_strings(strings)
        lengths = np.diff(offsets)
        string_indices = arrays.owners(offsets)
        positions = arrays.positions_in_runs(offsets)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        layer_offsets = arrays.lengths_to_offsets(
            np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        )
        node_before = (layer_offsets[positions] + ranks[string_indices]).astype(
            np.int32
        )
        node_after = (layer_offsets[positions + 1] + ranks[string_indices]).astype(
            np.int32
        )
        self._lengths = lengths
        self._last_nodes = layer_offsets[lengths] + ranks
        self._piece_lengths = vocabulary.lengths

        matches = list(vocabulary.matches(data, lengths[string_indices] - positions))
        n_edges = np.zeros(layer_offsets[-1], np.int32)
        for end_positions, _ in matches:
            n_edges[node_after[end_positions]] += 1
        self._first_edges = arrays.lengths_to_offsets(n_edges)
        self._pieces, self._origins = np.empty((2, self._first_edges[-1]), np.int32)
        write_offsets = self._first_edges[1:].copy()
        for end_positions, piece_ids in matches:
            nodes = node_after[end_positions]
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self._pieces[edges] = piece_ids
            self._origins[edges] = node_before[
                end_positions + 1 - vocabulary.lengths[piece_ids]
            ]
        self._limits = self._filter_forwards(
            layer_offsets, alpha * vocabulary.log_probabilities
        )

    def sample(self, string_indices: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        """Sample one segmentation per entry of ``string_indices``, from last piece to first.

        Returns the id of the piece starting at each byte of the concatenated strings, or -1.
        """
        nodes = self._last_nodes[string_indices]
        positions = np.cumsum(self._lengths[string_indices])
        piece_by_start = np.full(positions[-1] if len(positions) else 0, -1, np.int32)
        for step in count():
            if not len(nodes):
                return piece_by_start
            draws = (arrays.hash_pairs(seeds, step) % _CERTAIN).astype(np.int32)
            edges = self._first_edges[nodes]
            pending = np.flatnonzero(self._limits[edges] <= draws)
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                pending = pending[self._limits[next_edges] <= draws[pending]]
            piece_ids = self._pieces[edges]
            nodes = self._origins[edges]
            positions = positions - self._piece_lengths[piece_ids]
            piece_by_start[positions] = piece_ids
            active = np.flatnonzero(nodes >= len(self._lengths))
            nodes = nodes[active]
            positions = positions[active]
            seeds = seeds[active]

    def _filter_forwards(
        self, layer_offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass and return the fixed-point CDF over each node's incoming edges."""
        log_totals = np.zeros(layer_offsets[-1])
        edge_cdf = np.empty(len(self._pieces), np.int32)
        # No piece ends in the middle of a character that has its own piece, so skip those nodes.
        reachable = np.flatnonzero(np.diff(self._first_edges))
        edge_offsets = np.append(self._first_edges[reachable], len(edge_cdf))
        for low, high in pairwise(
            np.unique(np.searchsorted(reachable, layer_offsets)).tolist()
        ):
            bounds = edge_offsets[low : high + 1]
            edges = slice(bounds[0], bounds[-1])
            in_degrees = np.diff(bounds)
            starts = bounds[:-1] - bounds[0]
            scores = log_totals[self._origins[edges]] + log_weights[self._pieces[edges]]
            max_scores = np.maximum.reduceat(scores, starts)
            exp_scores = np.exp(scores - max_scores.repeat(in_degrees))
            totals = np.add.reduceat(exp_scores, starts)
            log_totals[reachable[low:high]] = max_scores + np.log(totals)
            scaled_probs = np.ceil(
                exp_scores * (_CERTAIN / totals).repeat(in_degrees)
            ).astype(np.int64)
            cumulative = scaled_probs.cumsum()
            edge_cdf[edges] = cumulative - (
                cumulative[starts] - scaled_probs[starts]
            ).repeat(in_degrees)
        return edge_cdf


def _log_probabilities(scores: list[float]) -> np.ndarray:
    if any(score != round(score) for score in scores):
        return np.array(scores)
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())
