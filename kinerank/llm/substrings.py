"""Deduplicate substrings across a corpus by doubling the window length at each level.

A window of words can repeat only if both its halves do. Short windows are therefore counted first,
and only the repeated ones are extended to twice the length and counted again. Each level has fewer
candidates than the previous one, and only the last needs full-length keys and document IDs.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kinerank.llm.support import arrays
from kinerank.llm.support.blocks import BLOCK_BYTES, Block, Corpus
from kinerank.llm.support.words import Words, half_window_length
from kinerank.scratch import materialize_as_parquet

_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"


def remove_repeats(
    documents: DataFrame,
    window: int = 50,
    first_level: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position. Windows are matched against the
    original input. Whitespace following a removed word is also removed. Adds ``n_words``,
    ``n_removed`` and ``removed``, the merged ranges of word positions (zero-based, end-exclusive).

    Levels start at no fewer than ``first_level`` words and stop at ``window``: a longer repeat is
    already covered by its windows, so further levels would remove nothing more.

    All rows are preserved. Null, empty and short texts are unchanged. Null ``doc_id`` values sort
    last and ties are broken arbitrarily, so one copy of a duplicated row keeps its words. Texts of
    any length are processed in full. Windows are identified by 64-bit keys, each compared against
    a few million others. Other columns are preserved, unless an output column has the same name
    and overwrites them. Empty input gives empty output.
    """
    if window < 1 or first_level < 1:
        raise ValueError("Windows must have at least one word.")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    input_df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
        F.struct("*").dropFields(*result_schema.names).alias("carried"),
    )
    corpus = Corpus(input_df, block_bytes)

    *lower_levels, top_level = _levels_up_to(window, first_level)
    counts_df = reduce(
        lambda acc, level: corpus.count(level.ask_counts, acc), lower_levels, None
    )
    duplicates_df = corpus.find_firsts(top_level.ask_firsts, counts_df)
    schema = StructType([input_df.schema["carried"], *result_schema])
    deduplicated_df = corpus.apply(partial(_cut, window=window), schema, duplicates_df)
    return deduplicated_df.select("carried.*", *result_schema.names)


def repeat_lengths(
    documents: DataFrame, first_level: int = 5, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Profile repeated substring lengths by doubling the window until no candidates remain.

    Returns one row per ``doc_id`` and window ``length`` with a nonzero ``n_candidates``, the number
    of windows whose halves both repeat. Use it to choose the window for ``remove_repeats``.
    There are no false negatives, and the false positive rate is about one in a million.
    """
    input_df = documents.select(F.col("doc_id").cast("bigint"), "text")
    corpus = Corpus(input_df, block_bytes, tag_bytes=5)
    level = _Level(first_level, is_first=True)
    schema = "doc_id bigint, length bigint, n_candidates bigint"
    result_df = documents.sparkSession.createDataFrame([], schema)
    counts_df = None
    while not (
        counts_df := materialize_as_parquet(corpus.count(level.ask_counts, counts_df))
    ).isEmpty():
        level = _Level(2 * level.length, is_first=False)
        result_df = result_df.union(corpus.apply(level.tally, schema, counts_df))
    return result_df


class _Level:
    """Per-block operations for one window length, pruned using the previous level's counts."""

    def __init__(self, length: int, is_first: bool):
        self.length = length
        self.is_first = is_first

    def ask_counts(self, block: Block) -> pa.Table:
        words = Words(block.rows["text"])
        return block.ask_counts(
            words.windows(self.length)[self._candidates(block, words)]
        )

    def ask_firsts(self, block: Block) -> pa.Table:
        words = Words(block.rows["text"])
        keys = words.windows(self.length)
        starts = np.flatnonzero(self._candidates(block, words))
        starts = starts[_is_first_occurrence(keys[starts])]
        left_hashes, right_hashes = words.halves(self.length)
        doc_ids = block.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        return block.ask_firsts(
            keys[starts],
            arrays.hash_pairs(right_hashes[starts], ~left_hashes[starts]),
            doc_ids[arrays.owners(words.offsets)[starts]],
        )

    def tally(self, block: Block) -> pa.Table:
        words = Words(block.rows["text"])
        counts = arrays.reduce_runs(self._candidates(block, words), words.offsets)
        lengths = np.full(len(counts), self.length)
        columns = {
            "doc_id": block.rows["doc_id"],
            "length": lengths,
            "n_candidates": counts,
        }
        return pa.table(columns).filter(counts > 0)

    def _candidates(self, block: Block, words: Words) -> np.ndarray:
        is_full_window = words.remaining >= self.length
        if self.is_first:
            return is_full_window
        is_repeated = (
            block.count_magnitudes(words.windows(half_window_length(self.length))) > 0
        )
        return is_full_window & is_repeated & np.roll(is_repeated, -(self.length // 2))


def _levels_up_to(window: int, first_level: int) -> list[_Level]:
    if window == 1 or half_window_length(window) < first_level:
        return [_Level(window, is_first=True)]
    return [
        *_levels_up_to(half_window_length(window), first_level),
        _Level(window, is_first=False),
    ]


def _is_first_occurrence(keys: np.ndarray) -> np.ndarray:
    return arrays.index_in(keys, keys) == np.arange(len(keys))


def _cut(block: Block, window: int) -> pa.Table:
    texts = block.rows["text"]
    words = Words(texts)
    starts = np.flatnonzero(words.remaining >= window)
    keys = words.windows(window)[starts]
    starts = starts[block.first_elsewhere(keys) | ~_is_first_occurrence(keys)]

    row_ids = arrays.owners(words.offsets)[starts]
    is_new_span = arrays.run_starts(row_ids) | (np.diff(starts, prepend=0) > window)
    span_starts = starts[is_new_span]
    span_ends = starts[np.roll(is_new_span, -1)] + window
    row_ids = row_ids[is_new_span]
    span_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    text_starts = words.offsets[row_ids]
    removed = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts], ["start", "end"]
    )

    next_word_starts = np.append(words.starts, len(words.content))[span_ends]
    byte_ranges = words.starts[span_starts], np.minimum(
        next_word_starts, words.text_bounds[row_ids + 1]
    )
    return pa.table(
        {
            "carried": block.rows["carried"],
            "text": pc.if_else(
                texts.is_valid(),
                _remove_byte_ranges(words, *byte_ranges, span_offsets),
                None,
            ),
            "n_words": np.diff(words.offsets),
            "n_removed": arrays.reduce_runs(span_ends - span_starts, span_offsets),
            "removed": pa.ListArray.from_arrays(span_offsets, removed),
        }
    )


def _remove_byte_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Remove byte ranges from the texts; text ``i`` has ranges ``offsets[i]:offsets[i + 1]``."""
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), 1, 0, 0, len(words.content)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    text_offsets = words.text_bounds - arrays.lengths_to_offsets(ends - starts)[offsets]
    return arrays.to_binary(words.content[keep_mask], text_offsets).view(pa.string())
