"""Connected components of a graph given as an edge list with bigint node IDs."""

from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.operators.chains import resolve_chain_ends
from tillhouse.session import distribute_package
from tillhouse.sources.scratch import materialize, release

# Number of edges a task holds in memory at a time.
LINKS_PER_CHUNK = 1_000_000


def connected_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return every non-isolated node, in column `src`, with `group_id`, the minimum node ID in its component."""
    members = non_root_members(links, src, dst)
    roots = (
        members.select("group_id").distinct().selectExpr("group_id AS node", "group_id")
    )
    return members.union(roots)


def non_root_members(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return the `connected_components` rows, excluding the root (minimum node) of each component.

    Each pass hooks every node to its minimum neighbour and contracts the resulting trees into their
    roots. Two passes at least halve the nodes that still have edges, and no step collects a node's
    adjacency list, so neither long chains nor high-degree nodes become a bottleneck. The final pass runs
    once the remaining edges fit in one chunk.
    """
    edges = materialize(_normalize_edges(links, src, dst))
    members = edges.selectExpr("high AS node", "low AS group_id").limit(0)
    while num_chunks := ceil(edges.count() / LINKS_PER_CHUNK):
        stars = _contract_to_stars(edges.coalesce(num_chunks))
        if num_chunks == 1:
            members = _relabel_to_roots(members, stars.select("high", "low"))
            break
        stars = materialize(stars, replacing=edges)
        parents = materialize(stars.groupBy("high").agg(expr("min(low) AS low")))
        roots = resolve_chain_ends(parents, "high", "low")
        members = _relabel_to_roots(members, roots)
        root_edges = stars.join(roots.toDF("low", "low_root"), "low", "left").join(
            roots, "high"
        )
        edges = materialize(
            _normalize_edges(
                root_edges, "coalesce(low_root, low)", "end_node"
            ).distinct()
        )
        release(stars, parents)
    release(edges)
    return members.toDF(src, "group_id")


def local_connected_components(links: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node in each node's component, given in-memory edges as two rows of node indices."""
    parents = np.arange(num_nodes)
    while (links := links.compress(links[0] != links[1], axis=1)).size:
        np.minimum.at(parents, links.max(axis=0), links.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        links = parents[links]
    return parents


def _normalize_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    edges = links.selectExpr(
        f"least({src}, {dst}) AS low", f"greatest({src}, {dst}) AS high"
    )
    return edges.filter("low < high")


def _relabel_to_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    joined = members.join(roots.toDF("group_id", "root"), "group_id", "left")
    return materialize(
        joined.selectExpr("node", "coalesce(root, group_id) AS group_id").union(roots),
        replacing=members,
    )


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each partition's edges into star graphs with `low` < `high`, preserving connectivity.

    Like a combiner, a task replaces a chunk of its edges with one edge from each node to the minimum node
    of its component within that chunk.
    """

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            local_connected_components(indices.reshape(endpoints.shape), len(nodes))
        ]
        return pa.record_batch({"low": roots, "high": nodes}).filter(roots != nodes)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += len(batch)
            if num_edges > LINKS_PER_CHUNK:
                yield contract_chunk(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield contract_chunk(chunk)

    distribute_package(edges.sparkSession)
    return edges.mapInArrow(contract_partition, "low bigint, high bigint")


def links_by_shared_key(df: DataFrame, keys: Sequence[str], node: str) -> DataFrame:
    """Link each node to `hub`, the minimum node that shares its keys.

    This gives the same connectivity as linking all pairs, with at most one edge per input row.
    """
    node_ranges = df.groupBy(*keys).agg(
        *exprs(f"min({node}) AS hub", f"max({node}) AS highest")
    )
    hubs = materialize(node_ranges.filter("hub < highest").drop("highest"))
    return df.join(hubs, list(keys)).filter(f"{node} != hub")


def with_group_totals(members: DataFrame, *aggregates: str) -> DataFrame:
    """Add SQL aggregates over each `group_id` to the group's rows.

    The totals are materialized and joined back: Spark can broadcast or split that join, whereas
    a window would send a very large group to a single task.
    """
    return members.join(
        materialize(members.groupBy("group_id").agg(*exprs(*aggregates))), "group_id"
    )
