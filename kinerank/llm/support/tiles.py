"""Compare pairs within groups of any size in bounded tiles, then find connected components.

Items are deduplicated by ``content`` before comparison. Each resulting *member* is a row with that
``content``, its number of ``copies`` and their minimum ID as ``node``. Pairs are never shuffled: a
tile emits one row per linked member, with its link count and the smallest reachable node.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinerank.operators.graph import connected_components
from kinerank.operators.skew import skew_safe_join
from kinerank.scratch import materialize_as_parquet
from kinerank.tasks import spread

CompareFn = Callable[[pa.Table, pa.Table, np.ndarray], np.ndarray]

COMMON_CELL = 0
"""The fallback cell for members whose candidate matches cannot be narrowed down."""


def distinct_members(items_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate items by ``content``, which must determine ``columns``. Requires an ``id``."""
    return materialize_as_parquet(
        _filter_linkable(items_df)
        .groupBy("content")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(column).alias(column) for column in columns),
        )
    )


def with_chunks(
    memberships_df: DataFrame,
    weight: Column,
    capacity: int,
    must_meet: Callable[[Column], Column],
) -> DataFrame:
    """Split each ``cell`` of each ``group`` into chunks with a total weight of about ``capacity``.

    Adds each member's ``chunk`` and ``partners``, the chunks of the cells selected by ``must_meet``.
    Two members are compared if each selects the other's cell. Undersized cells are merged into
    ``COMMON_CELL``, which every member selects. Single-member groups are dropped.
    """

    def get_chunk_ids(cell: Column) -> Column:
        indices = F.sequence(F.lit(0), F.col("layout")[cell] - 1)
        return F.transform(indices, lambda index: F.xxhash64(cell, index))

    merged_cell = (
        F.when(2 * F.col("weight") >= capacity, F.col("cell"))
        .otherwise(COMMON_CELL)
        .alias("cell")
    )
    layouts_df = (
        memberships_df.groupBy("group", "cell")
        .agg(F.count("*").alias("size"), F.sum(weight).alias("weight"))
        .groupBy("group", merged_cell)
        .agg(
            F.sum("size").alias("size"),
            F.ceil(F.sum("weight") / capacity).alias("n_chunks"),
        )
        .groupBy("group")
        .agg(
            F.sum("size").alias("size"),
            F.expr("map_from_entries(collect_list(struct(cell, n_chunks))) AS layout"),
        )
    )
    members = skew_safe_join(
        memberships_df, layouts_df.filter("size > 1").drop("size"), ["group"]
    )
    assigned_cell = F.when(
        F.expr("map_contains_key(layout, cell)"), F.col("cell")
    ).otherwise(COMMON_CELL)
    chunk = F.xxhash64(
        assigned_cell, F.pmod(F.xxhash64("content"), F.col("layout")[assigned_cell])
    )
    candidate_cells = F.filter(
        F.map_keys("layout"), lambda cell: (cell == COMMON_CELL) | must_meet(cell)
    )
    partners = F.flatten(F.transform(candidate_cells, get_chunk_ids))
    return members.withColumns({"chunk": chunk, "partners": partners}).drop("layout")


def link_in_tiles(members: DataFrame, compare: CompareFn) -> DataFrame:
    """Compare each ``chunk`` with its ``partners``, each pair within one task, and return the links.

    ``compare(left, right, pair_mask)`` returns a boolean matrix of the selected pairs that match.
    """

    def link_tile(tile: pa.Table) -> pa.Table:
        left = tile.filter(pc.equal(tile["chunk"], tile["low"]))
        right = tile.filter(pc.equal(tile["chunk"], tile["high"]))
        if tile["low"][0] == tile["high"][0]:
            pair_mask = np.tri(len(tile), k=-1, dtype=bool)
        else:
            tile = pa.concat_tables([left, right])
            pair_mask = np.ones((len(left), len(right)), bool)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        if pair_mask.any():
            matches = compare(left, right, pair_mask)
            adjacency[: len(left), -len(right) :] = matches
            adjacency[-len(right) :, : len(left)] |= matches.T
        return _summarize_tile_links(tile, adjacency)

    tiles_df = (
        members.withColumn("other", F.explode("partners"))
        .withColumns(
            {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
        )
        .drop("partners", "other")
    )
    tile_key = "group", "low", "high"
    schema = "content binary, node bigint, n_links bigint, root bigint"
    return materialize_as_parquet(
        spread(tiles_df, *tile_key).groupBy(*tile_key).applyInArrow(link_tile, schema)
    )


def with_components(
    items_df: DataFrame, members: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add each item's ``n_links`` (including exact duplicates) and ``component_id``.

    The component ID is the smallest reachable ID. Items with null ``content`` or ``id`` have no links.
    """
    duplicates_df = members.filter("copies > 1").selectExpr(
        "content", "node", "copies - 1 AS n_links"
    )
    duplicate_edges_df = skew_safe_join(
        _filter_linkable(items_df), duplicates_df, ["content"]
    ).select("id", "node")
    components_df = connected_components(
        links_df.select("node", "root").union(duplicate_edges_df)
    )
    degrees_df = (
        duplicates_df.unionByName(links_df.drop("root"))
        .groupBy("content")
        .agg(F.sum("n_links").alias("n_links"))
    )
    with_degrees_df = skew_safe_join(items_df, degrees_df, ["content"], "left")
    result_df = skew_safe_join(
        with_degrees_df, components_df.toDF("id", "component_id"), ["id"], "left"
    )
    return result_df.withColumns(
        {
            "n_links": F.expr("IF(id IS NULL, 0, coalesce(n_links, 0))"),
            "component_id": F.coalesce("component_id", "id"),
        }
    )


def _filter_linkable(items_df: DataFrame) -> DataFrame:
    return items_df.filter("content IS NOT NULL AND id IS NOT NULL")


def _summarize_tile_links(tile: pa.Table, adjacency: np.ndarray) -> pa.Table:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    has_links = adjacency.any(axis=1)
    roots, unvisited = nodes.copy(), has_links.copy()
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)
        frontier = frontier[[nodes[frontier].argmin()]]
        root = nodes[frontier[0]]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return pa.table(
        {
            "content": tile["content"].filter(has_links),
            "node": nodes[has_links],
            "n_links": np.einsum("ij,j->i", adjacency[has_links], copies),
            "root": roots[has_links],
        }
    )
