"""Exact Jaccard similarity join on sets of word n-grams (shingles), using prefix trees.

1. Count all shingles to define a global order, rarest first. Documents with too many unique
   shingles cannot reach the threshold and are pruned, which eliminates most of the corpus.
2. Deduplicate documents with identical shingle sets.
3. Apply prefix filtering: two similar sets must share one of their first few shingles. Each prefix
   shingle is represented by one of the sets whose prefix contains it, its *anchor*, and each set
   is assigned to the groups of its anchors. Near-duplicates share many shingles but few distinct
   anchors, so each set is replicated to only a few groups.
4. In large groups, skip comparisons between sets that are close enough to the centre to be
   guaranteed a link; see ``cores``.
5. Split each group into bounded tiles and join them using a trie. A pair that appears in several
   groups is counted only in the first.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.llm.cores import find_cores, intra_core_links
from kinerank.llm.prefix_tree import TokenSets, similar_pairs
from kinerank.llm.support import arrays, tiles
from kinerank.llm.support.blocks import BLOCK_BYTES, Block, Corpus
from kinerank.llm.support.tiles import COMMON_CELL
from kinerank.llm.support.words import Words
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

CHUNK_SHINGLES = 1 << 19

# Fixed per-set weight added to its shingle count, to bound the number of sets in a tile.
_SET_WEIGHT = 256
# A token packs a shingle's truncated hash into this many low bits, with its count magnitude above.
_HASH_BITS = 57


def jaccard_join(
    documents: DataFrame,
    n_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    chunk_shingles: int = CHUNK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``n_words`` consecutive words, ASCII-lowercased; a shorter text is a single
    shingle. Returns, for every row, ``doc_id``, ``n_shingles``, ``n_links`` (the number of other
    rows linked to it) and ``component_id`` (the smallest ``doc_id`` in its connected component).

    Rows with no words, a null text or a null ``doc_id`` have no links. Repeated rows are treated as
    ordinary duplicates, and rows with the same ``doc_id`` belong to the same component. Shingles
    are compared by hash. Texts are never truncated, the threshold is inclusive, other columns are
    ignored, and empty input produces empty output.

    Identical sets add no cost, and a fully linked cluster of near-duplicates has linear cost. With
    ``count_links=False``, which omits ``n_links``, so does a cluster whose members are linked only
    to a common original. Less similar members are compared with their whole cluster, in bounded
    tiles.
    """
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1].")
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    corpus = Corpus(
        documents.select(F.col("doc_id").cast("bigint"), "text"), block_bytes
    )
    counts = corpus.count(
        lambda block: block.ask_counts(_shingle_hashes(block, n_words)[0])
    )
    shingle_sets = materialize_as_parquet(
        corpus.apply(
            partial(_ordered_sets, n_words=n_words, threshold=min_similarity),
            "id bigint, n_shingles bigint, content binary, tokens array<bigint>",
            counts,
        )
    )
    members = tiles.distinct_members(shingle_sets, "n_shingles", "tokens")
    memberships = _assign_anchor_groups(members, min_similarity).withColumn(
        "group", F.explode("anchors")
    )
    cores = find_cores(
        members,
        memberships,
        min_similarity,
        chunk_shingles // 2,
        all_linked=count_links,
    )
    chunked = tiles.with_chunks(
        memberships.join(cores["content", "cell"], "content", "left").fillna(
            COMMON_CELL, "cell"
        ),
        F.col("weight"),
        chunk_shingles,
        must_meet=lambda cell: cell != F.col("cell"),
    )
    links = tiles.link_in_tiles(
        chunked.join(members, "content"), partial(_compare_sets, min_similarity)
    )
    joined = tiles.with_components(
        shingle_sets.drop("tokens"), members, links.union(intra_core_links(cores))
    )
    result = joined.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each ``jaccard_join`` component.

    Rows with the same ``doc_id`` and ``text`` are also deduplicated.
    """
    components = jaccard_join(documents, count_links=False, **options)
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    return documents.join(duplicate_ids, "doc_id", "left_anti").dropDuplicates(
        ["doc_id", "text"]
    )


def _shingle_hashes(block: Block, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a ragged array (values, offsets)."""
    words = Words(pc.ascii_lower(block.rows["text"]))
    is_start = (words.remaining >= n_words) | (
        arrays.positions_in_runs(words.offsets) == 0
    )
    hashes = words.windows(n_words)[is_start]
    offsets = arrays.lengths_to_offsets(is_start)[words.offsets]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = arrays.run_starts(hashes, arrays.owners(offsets))
    return hashes[is_distinct], arrays.lengths_to_offsets(is_distinct)[offsets]


def _ordered_sets(block: Block, n_words: int, threshold: Fraction) -> pa.Table:
    """Return each document's shared shingles in global order, or null if it cannot have a link."""
    hashes, offsets = _shingle_hashes(block, n_words)
    magnitudes = block.count_magnitudes(hashes)
    tokens = magnitudes.astype(np.int64) << _HASH_BITS | (
        hashes >> 64 - _HASH_BITS
    ).view(np.int64)
    sizes = np.diff(offsets)
    n_shared = arrays.reduce_runs(magnitudes > 0, offsets)
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    digests = [None] * len(sizes)
    shared_tokens = [None] * len(sizes)
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_digest(hashes[row_slice])
        shared_tokens[row] = np.sort(tokens[row_slice])[-n_shared[row] :]
    return pa.table(
        {
            "id": block.rows["doc_id"],
            "n_shingles": sizes,
            "content": pa.array(digests, pa.binary()),
            "tokens": pa.array(shared_tokens, pa.list_(pa.int64())),
        }
    )


def _assign_anchor_groups(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets to anchor groups so that every candidate pair shares at least one group."""

    def prefix_length(min_overlap: Fraction) -> Column:
        numerator = min_overlap.numerator
        denominator = min_overlap.denominator
        return F.expr(
            f"int(size(tokens) - (n_shingles * {numerator} + {denominator - 1}) DIV {denominator} + 1)"
        )

    # The overlap covers a larger fraction of a pair's smaller set, so a shorter prefix suffices.
    postings = members.select(
        "content",
        (F.size("tokens") + _SET_WEIGHT).alias("weight"),
        prefix_length(2 * threshold / (1 + threshold)).alias("if_smaller"),
        F.slice("tokens", 1, prefix_length(threshold)).alias("prefix"),
    ).select(
        "content",
        "weight",
        "if_smaller",
        F.posexplode("prefix").alias("place", "token"),
    )
    anchors = (
        postings.groupBy("token")
        .agg(
            F.min(F.xxhash64(F.lit("anchor"), "content")).alias("anchor"),
            F.expr("count(*) > 1 AND max(place < if_smaller) AS can_pair"),
        )
        .filter("can_pair")
    )
    return materialize_as_parquet(
        skew_safe_join(postings, anchors, ["token"])
        .groupBy("content", "weight")
        .agg(F.collect_set("anchor").alias("anchors"))
    )


def _compare_sets(
    least: Fraction, left: pa.Table, right: pa.Table, wanted: np.ndarray
) -> np.ndarray:
    left_cells = left["cell"].to_numpy()[:, None]
    right_cells = right["cell"].to_numpy()
    wanted = (
        wanted
        & ((left_cells != right_cells) | (left_cells == COMMON_CELL))
        & ~_shares_earlier_anchor(left, right)
    )
    if not wanted.any():
        return wanted
    build_sets, probe_sets = (
        TokenSets(*_to_ragged(side["tokens"]), side["n_shingles"].to_numpy())
        for side in (left, right)
    )
    return similar_pairs(build_sets, probe_sets, wanted, least)


def _shares_earlier_anchor(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that share an anchor smaller than the current group's."""
    left_anchors, left_offsets = _to_ragged(left["anchors"])
    right_anchors, right_offsets = _to_ragged(right["anchors"])
    left_rows = arrays.owners(left_offsets)
    right_rows = arrays.owners(right_offsets)
    pair_mask = np.zeros((len(left), len(right)), bool)
    for anchor in np.intersect1d(
        left_anchors[left_anchors < left["group"][0].as_py()], right_anchors
    ):
        right_mask = np.zeros(len(right), bool)
        right_mask[right_rows[right_anchors == anchor]] = True
        pair_mask[left_rows[left_anchors == anchor]] |= right_mask
    return pair_mask


def _to_ragged(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), arrays.lengths_to_offsets(lengths)
