"""Split a batch of texts into flat word arrays and hash sliding windows of words (n-grams)."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from kinerank.llm.support import arrays


class Words:
    """A batch of texts split on ASCII whitespace. Null texts have no words.

    Text ``i`` contains the words ``offsets[i]:offsets[i + 1]``. Word ``j`` spans the bytes
    ``starts[j]:ends[j]`` of ``content`` and equals ``vocabulary[codes[j]]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.content, self.text_bounds = arrays.from_strings(texts)
        in_word = (self.content != 0x20) & (
            (self.content < 0x09) | (self.content > 0x0D)
        )
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_bounds)

        word_bytes = arrays.to_binary(
            self.content[in_word], arrays.lengths_to_offsets(self.ends - self.starts)
        )
        encoded = word_bytes.view(pa.string()).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self._windows: dict[int, np.ndarray] = {}

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(
            len(self.codes)
        )

    def windows(self, length: int) -> np.ndarray:
        """Hash the ``length``-word window starting at each word, truncated at the end of its text."""
        if length not in self._windows:
            hashes = (
                self._word_hashes()
                if length == 1
                else arrays.hash_pairs(*self.halves(length))
            )
            self._windows[length] = hashes
        return self._windows[length]

    def halves(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of each window's halves, which overlap by a word if ``length`` is odd."""
        left_hashes = self.windows(half_window_length(length))
        shift = length // 2
        return left_hashes, np.where(
            self.remaining > shift, np.roll(left_hashes, -shift), 0
        )

    def _word_hashes(self) -> np.ndarray:
        distinct_words = self.vocabulary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.codes
        ]


def half_window_length(length: int) -> int:
    """Return half of ``length``, rounded up so that two halves cover the full window."""
    return (length + 1) // 2
