"""Build a prefix trie of conversations to find prefixes that training or caching can reuse.

1. Compute a 128-bit digest of the conversation prefix ending at each turn, then drop the text.
2. Send a count-min sketch of the digests to every task. Most prefixes have an estimated count of
   one, so they belong to a single conversation and their nodes are written without a shuffle.
3. Shuffle only the potentially shared prefixes and group them exactly.

Subtree aggregates need no recursion. A node's members are the conversations that pass through it.
The member with the smallest id *owns* the node, and the others *borrow* it. A conversation borrows
its nodes down to some depth and owns all deeper ones, so each subtree metric is a sum over the
members of the subtree's root.

No step collects all of a node's members or all of a conversation's turns into a single row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kinerank.llm.count_min import MAX_COUNTERS, CountMinSketch
from kinerank.llm.support.batches import with_batch_columns
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

# Numbers that differ only in this many low bits share a range bucket. Buckets split a long
# conversation into segments for sorting, and a node's member ids into bounded lists.
_RANGE_BITS = 12
_SEGMENT_KEY = ["conv_id", "segment"]
_DIGEST_HALVES = ("high", "low")


@dataclass(frozen=True)
class PrefixTrie:
    """All ``prefixes``, flagged if potentially shared, and the ``owners`` of the shared ones."""

    prefixes: DataFrame
    owners: DataFrame

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix, keyed by its smallest ``conv_id`` and its ``depth``.

        - ``parent_conv_id`` identifies the parent. It is null for the root, which has depth 0.
        - ``n_convs`` counts the members, ``n_children`` the children, and ``n_leaves`` the leaves
          of the subtree, which includes the node itself.
        - ``saved_tokens`` is the bytes of text saved by storing each node of the subtree once.
        - ``ends_sha256`` hashes the ascending, comma-separated ids of the members that end here.
        """
        unshared = self.prefixes.filter(
            "NOT (may_share AND parent_may_share)"
        ).selectExpr(
            "conv_id",
            "depth",
            "parent",
            "parent_may_share",
            "1L AS n_convs",
            "bigint(NOT is_last) AS n_children",
            "1L AS n_leaves",
            "0L AS saved_tokens",
            "sha2(IF(is_last, string(conv_id), ''), 256) AS ends_sha256",
        )
        suffix_nodes = unshared.filter("NOT parent_may_share")
        branch_starts = unshared.filter("parent_may_share").drop("parent_may_share")
        parents = self.owners.selectExpr("node AS parent", "owner")
        lookup_nodes = self._shared_nodes().unionByName(branch_starts)
        with_parents = skew_safe_join(lookup_nodes, parents, ["parent"], "left")
        return with_parents.unionByName(
            suffix_nodes, allowMissingColumns=True
        ).selectExpr(
            "conv_id",
            "depth",
            "IF(depth = 0, NULL, coalesce(owner, conv_id)) AS parent_conv_id",
            *("n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"),
        )

    def endings(self) -> DataFrame:
        """Return the ``depth`` and ``node_conv_id`` of the terminal node of each ``conv_id``.

        ``is_redundant`` flags a conversation that is a proper prefix of another, or a duplicate of
        one with a smaller id. The rest map one-to-one to the leaves and together cover every node.
        """
        terminals = skew_safe_join(
            self.prefixes.filter("is_last"), self.owners, ["node"], "left"
        )
        return terminals.selectExpr(
            "conv_id",
            "depth",
            "coalesce(owner, conv_id) AS node_conv_id",
            "(owner != conv_id OR has_children) IS TRUE AS is_redundant",
        )

    def _shared_nodes(self) -> DataFrame:
        members = _filter_shared_candidates(self.prefixes)
        conversation_stats = (
            skew_safe_join(members, self.owners, ["node"])
            .groupBy("conv_id")
            .agg(
                F.expr("max(IF(owner != conv_id, depth, -1)) AS borrowed_depth"),
                F.expr("sum(IF(owner != conv_id, size, 0)) AS borrowed_bytes"),
                F.expr(
                    "NOT max(is_last AND (owner != conv_id OR has_children)) AS owns_leaf"
                ),
            )
        )
        nodes = (
            skew_safe_join(members, conversation_stats, ["conv_id"])
            .groupBy("node", "parent", "depth")
            .agg(
                F.min("conv_id").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.expr(
                    "count_if(NOT is_last AND borrowed_depth <= depth) AS n_children"
                ),
                F.count_if("owns_leaf").alias("n_leaves"),
                F.expr(
                    "sum(greatest(borrowed_bytes - bytes_before, 0)) AS saved_tokens"
                ),
            )
        )
        with_digests = nodes.join(
            _member_digests(members.filter("is_last")), "node", "left"
        )
        return with_digests.fillna(hashlib.sha256().hexdigest(), "ends_sha256").drop(
            "node"
        )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    max_counters: int = MAX_COUNTERS,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Two turns are equal if their role and full text match, regardless of length. See
    ``number_turns`` for turn ordering and the handling of nulls, ties, duplicate rows and extra
    columns. A ``conv_id`` in ``conversations`` with no turns ends at the root. With no
    conversations the trie is empty and has no root. ``max_counters`` caps the sketch size, which
    affects shuffle volume but never the result.
    """
    local_prefixes = materialize_as_parquet(_segment_prefixes(_clean_turns(turns)))
    prefixes = _full_prefixes(local_prefixes).unionByName(
        _root_prefixes(local_prefixes, conversations)
    )
    sketch = CountMinSketch.of(prefixes.select("node.low"), max_counters)

    def query_sketch(*hashes: pa.Array) -> Iterator[Sequence]:
        yield [sketch.may_repeat(column.to_numpy()) for column in hashes]

    schema = "may_share boolean, parent_may_share boolean"
    hash_cols = (F.col(name)["low"].alias(name) for name in ("node", "parent"))
    flagged = materialize_as_parquet(
        with_batch_columns(prefixes, query_sketch, schema, *hash_cols)
    )
    owners = (
        _filter_shared_candidates(flagged)
        .groupBy("node")
        .agg(
            F.min("conv_id").alias("owner"), F.expr("NOT min(is_last) AS has_children")
        )
    )
    return PrefixTrie(flagged, materialize_as_parquet(owners))


def number_turns(turns: DataFrame) -> DataFrame:
    """Return each turn's ``conv_id``, ``role``, ``text`` and 1-based position as ``depth``.

    A null role or text becomes an empty string. Turns are ordered by the integer ``turn``, nulls
    first, with ties broken by role and then text. Duplicate rows count as separate turns. Rows with
    a null ``conv_id`` are dropped, and other columns are not read.
    """
    numbered = _with_segment_stats(_clean_turns(turns)).withColumn(
        "depth", _depth("role", "text")
    )
    return numbered.select("conv_id", "depth", "role", "text")


def _clean_turns(turns: DataFrame) -> DataFrame:
    return turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(_range_bucket("turn"), F.lit(-(2**63))).alias("segment"),
        F.zeroifnull("turn").cast("bigint").alias("turn"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )


def _with_segment_stats(turns: DataFrame) -> DataFrame:
    """Add each segment's ``has_ties`` flag and its ``n_earlier`` and ``n_later`` turn counts.

    All three are null for a single-segment conversation without ties, so the lookup table holds
    only the exceptions. It is built without reading any text.
    """
    # A range of 64 consecutive turn numbers has a tie iff it has more turns than set bits.
    n_distinct_sql = "bit_count(bit_or(shiftleft(1L, int(turn & 63))))"
    n_earlier = F.zeroifnull(F.sum("n").over(_preceding_segments_window()))
    n_later = F.sum("n").over(Window.partitionBy("conv_id")) - n_earlier - F.col("n")
    segment_stats = (
        turns.groupBy(*_SEGMENT_KEY, F.shiftright("turn", 6))
        .agg(
            F.expr("count(*) AS n"), F.expr(f"count(*) > {n_distinct_sql} AS has_ties")
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(F.expr("sum(n) AS n"), F.expr("max(has_ties) AS has_ties"))
        .select(
            *_SEGMENT_KEY,
            "has_ties",
            n_earlier.alias("n_earlier"),
            n_later.alias("n_later"),
        )
        .filter("has_ties OR n_earlier + n_later > 0")
    )
    return turns.join(materialize_as_parquet(segment_stats), _SEGMENT_KEY, "left")


def _depth(*tiebreakers: str) -> Column:
    window = Window.partitionBy(*_SEGMENT_KEY).orderBy("turn", *tiebreakers)
    return F.zeroifnull("n_earlier") + F.row_number().over(window)


def _segment_prefixes(turns: DataFrame) -> DataFrame:
    """Compute each turn's hash and its segment's running digest and byte count in one shuffle.

    Text is hashed map-side, and is shuffled only when needed to break ties in its segment.
    """
    hashed = _with_segment_stats(turns).select(
        *(*_SEGMENT_KEY, "turn", "n_earlier", "n_later"),
        F.when(F.col("has_ties"), F.struct("role", "text")).alias("tiebreak"),
        *(_content_hash(half).alias(half) for half in _DIGEST_HALVES),
        F.octet_length("text").cast("bigint").alias("size"),
    )
    numbered = hashed.withColumn("depth", _depth("tiebreak")).withColumns(
        {
            f"own_{half}": F.xxhash64(F.lit(half), "depth", *_DIGEST_HALVES)
            for half in _DIGEST_HALVES
        }
    )
    window = Window.partitionBy(*_SEGMENT_KEY).orderBy("depth")
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    ends_segment = F.lead("depth").over(window).isNull()
    return numbered.select(
        *(*_SEGMENT_KEY, "depth", "size", "own_high", "own_low"),
        *(
            F.bit_xor(f"own_{half}").over(running_window).alias(half)
            for half in _DIGEST_HALVES
        ),
        F.sum("size").over(running_window).alias("bytes"),
        ends_segment.alias("ends_segment"),
        (ends_segment & F.expr("coalesce(n_later, 0) = 0")).alias("is_last"),
        F.expr("(n_earlier + n_later > 0) IS TRUE AS is_split"),
    )


def _full_prefixes(local_prefixes: DataFrame) -> DataFrame:
    """Return each prefix's ``node`` and ``parent`` digests, ``bytes_before`` and ``is_last``.

    A digest is the XOR of per-turn hashes that include the depth, so a segment needs only the
    totals of the preceding segments.
    """
    preceding = _preceding_segments_window()
    offsets = local_prefixes.filter("is_split AND ends_segment").select(
        *_SEGMENT_KEY,
        *(
            F.bit_xor(half).over(preceding).alias(f"earlier_{half}")
            for half in _DIGEST_HALVES
        ),
        F.sum("bytes").over(preceding).alias("earlier_bytes"),
    )
    high, low = (f"{half} ^ coalesce(earlier_{half}, 0L)" for half in _DIGEST_HALVES)
    return local_prefixes.join(
        materialize_as_parquet(offsets), _SEGMENT_KEY, "left"
    ).selectExpr(
        *("conv_id", "is_last", "depth", "size"),
        f"struct({high} AS high, {low} AS low) AS node",
        f"struct({high} ^ own_high AS high, {low} ^ own_low AS low) AS parent",
        "coalesce(earlier_bytes, 0) + bytes - size AS bytes_before",
    )


def _root_prefixes(
    local_prefixes: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one root row per conversation, with ``is_last`` set if it has no turns."""
    members = local_prefixes.filter("depth = 1").selectExpr(
        "conv_id", "false AS is_last"
    )
    if conversations is not None:
        conv_ids = (
            conversations.select(F.col("conv_id").cast("bigint")).dropna().distinct()
        )
        empty_convs = materialize_as_parquet(
            conv_ids.join(members, "conv_id", "left_anti")
        )
        members = members.unionByName(empty_convs.withColumn("is_last", F.lit(True)))
    return members.selectExpr(
        "*",
        *(f"0L AS {name}" for name in ("depth", "size", "bytes_before")),
        *(f"struct(0L AS high, 0L AS low) AS {name}" for name in ("node", "parent")),
    )


def _content_hash(seed: str) -> Column:
    return F.xxhash64(F.lit(seed), F.octet_length("role"), "role", "text")


def _filter_shared_candidates(prefixes: DataFrame) -> DataFrame:
    return prefixes.filter("may_share AND parent_may_share")


def _member_digests(members: DataFrame) -> DataFrame:
    """Hash each node's member ids.

    SHA-256 is sequential, so a node's ids stream through one task in pre-concatenated buckets.
    """

    def iter_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for node, buckets in groupby(rows, itemgetter("node")):
            hasher = hashlib.sha256(next(buckets)["ids"].encode())
            for bucket in buckets:
                hasher.update(b"," + bucket["ids"].encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while batch_rows := list(islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    return (
        members.groupBy("node", _range_bucket("conv_id").alias("stretch"))
        .agg(ids.alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "stretch")
        .mapInArrow(
            hash_partition, "node struct<high: bigint, low: bigint>, ends_sha256 string"
        )
    )


def _range_bucket(col_name: str) -> Column:
    return F.shiftright(F.col(col_name).cast("bigint"), _RANGE_BITS)


def _preceding_segments_window() -> WindowSpec:
    window = Window.partitionBy("conv_id").orderBy("segment")
    return window.rowsBetween(Window.unboundedPreceding, -1)
