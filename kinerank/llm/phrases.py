"""Mine frequent phrases with the Partition algorithm (Savasere, Omiecinski and Navathe, 1995).

1. Mine each shard in full, with the minimum support scaled by its share of the corpus. A phrase
   below the local threshold in every shard is also below the global threshold.
2. Merge the locally frequent phrases into a fixed-size bitmap that is sent to every task. A hash
   collision only adds an extra candidate.
3. Count all candidate occurrences in each shard. The counts are summed by hash, in packed rows, so
   even a very common phrase costs only one entry per shard.
4. Recover the text of each frequent phrase from one of the shards that contain it.

Step 1 prunes more as ``min_count`` grows relative to the number of shards. Once there are
``min_count`` shards, every phrase is a candidate, and step 3 shuffles about 17 bytes per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.support import arrays
from kinerank.llm.support.batches import text_slices
from kinerank.llm.support.blocks import PACKET_SCHEMA, Entries
from kinerank.llm.support.columns import row_bytes
from kinerank.llm.support.words import Words
from kinerank.scratch import materialize_as_parquet
from kinerank.tasks import spread

SHARD_BYTES = 32 << 20
MIN_SHARDS = 8

# Punctuation and line breaks that a phrase cannot span.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

_SLICE_BYTES = 2 << 20
_BUCKETS_PER_SHARD = 4
_HASH_BYTES = 8
_FILTER_BITS = 1 << 27
# The bitmap size supported by Spark's bitmap_or_agg.
_PAGE_BYTES = 4096


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find phrases of up to ``max_words`` words with at least ``min_count`` occurrences per ``lang``.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. A phrase is a run of consecutive words
    with no ``PHRASE_DELIMITERS`` between them, joined by spaces and with ASCII letters lowercased.
    Occurrences may overlap. Each language also gets an empty-phrase row with its total word count.

    A null ``lang`` becomes ``und`` and a null ``text`` is treated as empty. Texts are never
    truncated, and rows are not deduplicated. ``doc_id`` is only used for partitioning and may be
    null; other columns are not read. Empty input produces no phrases. Phrases are identified by
    64-bit hashes. ``shard_bytes`` does not affect the result; each task needs about eight times
    that much memory.
    """
    if min(min_count, max_words, shard_bytes) < 1:
        raise ValueError(
            "The count, the length of a phrase and the shard size must be positive."
        )
    corpus_df = documents.select(
        "doc_id",
        F.coalesce("lang", F.lit("und")).alias("lang"),
        "text",
        row_bytes("text").alias("size"),
    )
    corpus_bytes = corpus_df.agg(F.sum("size")).first()[0] or 0
    n_shards = max(MIN_SHARDS, ceil(corpus_bytes / shard_bytes))
    sharded_df = corpus_df.withColumns(
        {
            "block": F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards)).cast("int"),
            "lang_hash": F.xxhash64("lang"),
        }
    ).repartitionById(n_shards, "block")

    miner = _PhraseMiner(min_count, max_words, corpus_bytes, n_shards)
    candidates = (
        _PhraseFilter.of_all() if n_shards >= min_count else miner.unite(sharded_df)
    )
    return materialize_as_parquet(
        miner.spell(sharded_df, candidates, miner.count(sharded_df, candidates))
        .groupBy("lang", "phrase", "n_words")
        .agg(F.sum("count").alias("count"))
    )


class _PhraseFilter:
    """A bitmap filter of phrase hashes that allows false positives but no false negatives."""

    def __init__(self) -> None:
        self.bits = np.zeros(_FILTER_BITS // 8, np.uint8)

    @classmethod
    def of_all(cls) -> _PhraseFilter:
        match_all = cls()
        match_all.bits[:] = 0xFF
        return match_all

    @property
    def pages(self) -> np.ndarray:
        return self.bits.reshape(-1, _PAGE_BYTES)

    def add(self, hashes: np.ndarray) -> None:
        arrays.set_bits(self.bits, self._places(hashes))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return arrays.get_bits(self.bits, self._places(hashes))

    @staticmethod
    def _places(hashes: np.ndarray) -> np.ndarray:
        return hashes.astype(np.uint32) & (_FILTER_BITS - 1)


@dataclass(frozen=True)
class _PhraseMiner:
    """Runs the mining passes over rows sharded by the ``block`` column."""

    min_count: int
    max_words: int
    corpus_bytes: int
    n_shards: int

    def unite(self, sharded_df: DataFrame) -> _PhraseFilter:
        """Build a filter of the phrases that are frequent in at least one shard."""
        schema = "page bigint, bits binary"
        pages_df = sharded_df.groupBy("block").applyInArrow(
            lambda shard: self._mine(shard), schema
        )
        merged_df = pages_df.groupBy("page").agg(F.bitmap_or_agg("bits").alias("bits"))
        merged_pages = materialize_as_parquet(merged_df).toArrow()
        candidates = _PhraseFilter()
        bits, _ = arrays.from_strings(merged_pages["bits"])
        candidates.pages[merged_pages["page"].to_numpy()] = bits.reshape(
            -1, _PAGE_BYTES
        )
        return candidates

    def count(self, sharded_df: DataFrame, candidates: _PhraseFilter) -> DataFrame:
        """Return each frequent candidate's total count, in a packet for one shard containing it."""
        counts_df = sharded_df.groupBy("block").applyInArrow(
            lambda shard: self._count(shard, candidates), PACKET_SCHEMA
        )
        buckets = spread(counts_df, "bucket").groupBy("bucket")
        return buckets.applyInArrow(lambda packets: self._sum(packets), PACKET_SCHEMA)

    def spell(
        self, sharded_df: DataFrame, candidates: _PhraseFilter, totals_df: DataFrame
    ) -> DataFrame:
        """Resolve the hashes in ``totals_df`` to text and add partial counts for the empty phrase."""
        shards = sharded_df.toDF(*sharded_df.columns).groupBy("block")
        totals_by_shard = totals_df.repartitionById(self.n_shards, "block").groupBy(
            "block"
        )
        return shards.cogroup(totals_by_shard).applyInArrow(
            lambda shard, packets: self._spell(shard, candidates, packets),
            "lang string, phrase string, n_words bigint, count bigint",
        )

    def _mine(self, shard: pa.Table) -> pa.Table:
        min_support = -(
            -self.min_count * pc.sum(shard["size"]).as_py() // self.corpus_bytes
        )
        frequent = _PhraseFilter()
        for keys, counts in self._counts_by_length(shard, frequent):
            frequent.add(keys[counts >= min_support])
        used_pages = np.flatnonzero(frequent.pages.any(axis=1))
        offsets = np.arange(len(used_pages) + 1) * _PAGE_BYTES
        return pa.table(
            {
                "page": used_pages,
                "bits": arrays.to_binary(frequent.pages[used_pages].ravel(), offsets),
            }
        )

    def _count(self, shard: pa.Table, candidates: _PhraseFilter) -> pa.Table:
        packets = []
        for keys, counts in self._counts_by_length(shard, candidates):
            is_candidate = candidates.holds(keys)
            keys = keys[is_candidate]
            counts = counts[is_candidate]
            buckets = (keys >> 32) * (_BUCKETS_PER_SHARD * self.n_shards) >> 32
            shard_ids = np.broadcast_to(shard["block"][0].as_py(), len(keys))
            packets.append(
                Entries(shard_ids, buckets, keys, counts, _HASH_BYTES).pack()
            )
        return pa.concat_tables(packets)

    def _counts_by_length(
        self, shard: pa.Table, candidates: _PhraseFilter
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield sorted phrase hashes and counts for each length, extending only ``candidates``."""
        slice_phrases = (
            shard_slice.phrases(self.max_words, candidates)
            for shard_slice in _ShardSlice.all_of(shard)
        )
        for occurrences in zip(*slice_phrases):
            yield _counted(np.concatenate([hashes for _, hashes in occurrences]))

    def _sum(self, packets: pa.Table) -> pa.Table:
        # Sort the packets so that the shard chosen to resolve a phrase is the same on a task retry.
        partials = Entries.unpack(packets.sort_by("block"), _HASH_BYTES, np.uint32)
        order = np.argsort(partials.keys, kind="stable")
        run_offsets = np.append(
            np.flatnonzero(arrays.run_starts(partials.keys[order])), len(order)
        )
        totals = arrays.reduce_runs(partials.values[order], run_offsets)
        frequent = np.flatnonzero(totals >= self.min_count)
        starts = run_offsets[frequent]
        shards_per_key = np.diff(run_offsets)[frequent]
        selected_entries = order[
            starts + partials.keys[order[starts]].view(np.int64) % shards_per_key
        ]
        shard_order = np.argsort(selected_entries)
        return partials.answer(
            selected_entries[shard_order], totals[frequent][shard_order]
        )

    def _spell(
        self, shard: pa.Table, candidates: _PhraseFilter, packets: pa.Table
    ) -> pa.Table:
        def build_table(
            langs: pa.Array, phrases: pa.Array, n_words: int, counts: np.ndarray
        ) -> pa.Table:
            lengths = np.full(len(counts), n_words)
            return pa.table(
                {"lang": langs, "phrase": phrases, "n_words": lengths, "count": counts}
            )

        totals = Entries.unpack(packets, _HASH_BYTES, np.int64)
        tables = []
        is_unresolved = np.ones(len(totals.keys), bool)
        for shard_slice in _ShardSlice.all_of(shard):
            word_counts = np.diff(shard_slice.offsets)
            tables.append(
                build_table(
                    shard_slice.langs, pa.repeat("", len(word_counts)), 0, word_counts
                )
            )
            for n_words, (starts, hashes) in enumerate(
                shard_slice.phrases(self.max_words, candidates), 1
            ):
                key_indices = arrays.index_in(hashes, totals.keys)
                matches = np.flatnonzero(np.append(is_unresolved, False)[key_indices])
                resolved_indices, first_matches = np.unique(
                    key_indices[matches], return_index=True
                )
                is_unresolved[resolved_indices] = False
                langs, phrases = shard_slice.spell(
                    starts[matches[first_matches]], n_words
                )
                tables.append(
                    build_table(
                        langs, phrases, n_words, totals.values[resolved_indices]
                    )
                )
        return pa.concat_tables(tables).combine_chunks()


class _ShardSlice:
    """The flattened words of a batch of shard rows. Row ``i`` starts at ``offsets[i]``."""

    _IS_BREAK = np.isin(np.arange(256), list(PHRASE_DELIMITERS))
    _PLAIN = np.where(_IS_BREAK, ord(" "), list(bytes(range(256)).lower())).astype(
        np.uint8
    )

    def __init__(self, rows: pa.Table):
        content, text_offsets = arrays.from_strings(rows["text"])
        words = Words(
            arrays.to_binary(arrays.translate_bytes(self._PLAIN, content), text_offsets)
        )
        delimiter_positions = np.flatnonzero(
            arrays.translate_bytes(self._IS_BREAK, content)
        )
        self._follows = np.ones(len(words.codes) + 1, bool)
        self._follows[np.searchsorted(words.starts, delimiter_positions)] = (
            self._follows[words.offsets]
        ) = False
        self.langs = rows["lang"]
        self.offsets = words.offsets
        lang_hashes = np.repeat(
            rows["lang_hash"].to_numpy().view(np.uint64), np.diff(words.offsets)
        )
        self._hashes = words.windows(1) ^ lang_hashes
        self._vocabulary = words.vocabulary
        self._codes = words.codes

    @classmethod
    def all_of(cls, shard: pa.Table) -> Iterator[_ShardSlice]:
        return (
            cls(shard[row_slice])
            for row_slice in text_slices(shard["text"], _SLICE_BYTES)
        )

    def phrases(
        self, max_words: int, candidates: _PhraseFilter
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start indices and hashes of phrase occurrences, for lengths 1 to ``max_words``.

        A multi-word phrase is pruned unless both its prefix and its suffix (each one word shorter)
        are in ``candidates``. The filter is checked lazily, when that length is requested.
        """
        starts = np.arange(len(self._hashes), dtype=np.int32)
        hashes = self._hashes
        yield starts, hashes
        for n_words in range(1, max_words):
            is_candidate = candidates.holds(hashes)
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
            can_extend = (np.diff(starts) == 1) & self._follows[starts[1:]]
            starts = starts[:-1][can_extend]
            hashes = arrays.hash_pairs(
                hashes[:-1][can_extend], self._hashes[starts + n_words]
            )
            yield starts, hashes

    def spell(self, starts: np.ndarray, n_words: int) -> tuple[pa.Array, pa.Array]:
        """Return the language and text of the phrase of ``n_words`` words at each start index."""
        words = (self._vocabulary.take(self._codes[starts + i]) for i in range(n_words))
        langs = self.langs.take(np.searchsorted(self.offsets, starts, "right") - 1)
        return langs, pc.binary_join_element_wise(*words, " ")


def _counted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique hashes and their counts, like ``numpy.unique`` but sorting in place."""
    hashes.sort()
    is_first = arrays.run_starts(hashes)
    run_offsets = np.flatnonzero(np.append(is_first, True)).astype(np.uint32)
    return hashes[is_first], np.diff(run_offsets)
