"""Find the cores of large clusters of similar sets, where pairwise comparison can be skipped.

Two sets that contain ``a`` and ``b`` of a centre's ``c`` tokens share at least ``a + b - c``. Sets
close enough to a centre therefore form a clique, whose links can be counted without enumerating
them. Any centre gives exact results, but a good one gives a larger core, so the centre is the
tokens found in the majority of a small sample. When only connected components are needed, the
centre is the member most similar to that consensus, and the core is every member linked to it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinerank.llm.support.columns import uniform
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet

_CONSENSUS_SAMPLE_SIZE = 25


def find_cores(
    members: DataFrame,
    memberships: DataFrame,
    threshold: Fraction,
    min_weight: int,
    all_linked: bool,
) -> DataFrame:
    """Return each core member's ``content``, ``node`` and ``copies``, with its core id as ``cell``.

    A member is compared with the centre of its highest-weight group, provided that group's weight
    is at least ``min_weight``. A core is always connected, and is a clique if ``all_linked`` is set.
    """
    totals = memberships.groupBy("group").agg(F.sum("weight").alias("total"))
    eligible = skew_safe_join(
        memberships, totals.filter(F.col("total") >= min_weight), ["group"]
    )
    max_weight_group = F.max(F.struct("total", "group"))["group"].alias("cell")
    cells = materialize_as_parquet(eligible.groupBy("content").agg(max_weight_group))
    candidates = members.join(cells, "content")
    overlaps = _with_centre_overlap(
        candidates, _consensus_centres(candidates, cells.groupBy("cell").count())
    )
    num = threshold.numerator
    denom = threshold.denominator
    if all_linked:
        in_clique = (
            f"(2 * held - centre_size) * {num + denom} >= 2 * {num} * n_shingles"
        )
        core_members = overlaps.filter(in_clique)
    else:
        is_linked = f"held * {num + denom} >= {num} * (n_shingles + centre_size)"
        core_members = _with_centre_overlap(
            candidates, _hub_centres(overlaps, members)
        ).filter(is_linked)
    return materialize_as_parquet(
        core_members.select("content", "node", "copies", "cell")
    )


def intra_core_links(cores: DataFrame) -> DataFrame:
    """Return the link counts and roots that tiled comparison would produce within each core."""
    stats = cores.groupBy("cell").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    members = skew_safe_join(cores, stats, ["cell"])
    return members.selectExpr("content", "node", "size - copies AS n_links", "root")


def _consensus_centres(candidates: DataFrame, cell_sizes: DataFrame) -> DataFrame:
    is_sampled = (
        uniform(F.lit("voter"), "content") * F.col("count") < _CONSENSUS_SAMPLE_SIZE
    )
    sample = skew_safe_join(candidates, cell_sizes, ["cell"]).filter(is_sampled)
    token_counts = (
        sample.withColumn("token", F.explode("tokens")).groupBy("cell", "token").count()
    )
    sample_sizes = sample.groupBy("cell").agg(F.count("*").alias("n_voters"))
    majority = (
        token_counts.join(sample_sizes, "cell")
        .filter("2 * count > n_voters")
        .groupBy("cell")
    )
    return majority.agg(
        F.collect_list("token").alias("centre"), F.count("*").alias("centre_size")
    )


def _hub_centres(overlaps: DataFrame, members: DataFrame) -> DataFrame:
    jaccard = F.expr("held / (n_shingles + centre_size - held)")
    best = overlaps.groupBy("cell").agg(
        F.max(F.struct(jaccard, "content")).alias("best")
    )
    hubs = best.select("cell", "best.content").join(members, "content")
    return hubs.selectExpr("cell", "tokens AS centre", "n_shingles AS centre_size")


def _with_centre_overlap(candidates: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``held``, the number of tokens each member shares with its cell's centre."""
    overlap = F.size(F.array_intersect("tokens", "centre")).cast("bigint")
    return skew_safe_join(
        candidates, materialize_as_parquet(centres), ["cell"]
    ).withColumn("held", overlap)
