"""Traverse parent pointers to any depth, with cycle handling.

Both traversals use pointer jumping: each row extends its path with that of its farthest known ancestor.
Every pass multiplies the distance covered, so the number of passes is logarithmic in the depth.
A row with no next node joins to itself, which avoids the skew that null join keys would cause.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.sources.scratch import materialize

JUMPS_PER_PASS = 5


def resolve_lineages(nodes: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's `lineage`: the node followed by its ancestors, nearest first, without duplicates.

    `state` records where the traversal ended: `rooted` at a null parent, `dangling` at a parent missing
    from `nodes`, `in_cycle` back at the node itself, or `under_cycle` in a cycle among its ancestors.
    """
    # A path lists the distinct ancestors visited. Its last entry may be null, a missing node or the node itself.
    paths = nodes.selectExpr(f"{key} AS node", f"array({parent}) AS trail")
    max_depth = 1
    while True:
        joined = paths.toDF("node", "trail_0")
        for jump in range(1, JUMPS_PER_PASS + 1):
            join_condition = expr(
                f"coalesce(element_at(trail_{jump - 1}, -1), node) = node_{jump}"
            )
            joined = joined.join(
                paths.toDF(f"node_{jump}", f"trail_{jump}"), join_condition, "left"
            )
        subpaths = ", ".join(
            f"coalesce(trail_{jump}, trail_0)" for jump in range(JUMPS_PER_PASS + 1)
        )
        paths = materialize(
            joined.selectExpr("node", f"array_distinct(concat({subpaths})) AS trail"),
            replacing=paths,
        )
        max_depth *= JUMPS_PER_PASS + 1
        if paths.filter(f"size(trail) = {max_depth}").isEmpty():
            break

    state = """CASE WHEN element_at(trail, -1) IS NULL THEN 'rooted'
                    WHEN last_node IS NULL THEN 'dangling'
                    WHEN last_node = node THEN 'in_cycle'
                    ELSE 'under_cycle' END AS state"""
    ancestors = "if(last_node != node, trail, slice(trail, 1, size(trail) - 1))"
    resolved = paths.join(
        nodes.selectExpr(f"{key} AS last_node"),
        expr("element_at(trail, -1) = last_node"),
        "left",
    )
    return resolved.selectExpr(
        f"node AS {key}", f"concat(array(node), {ancestors}) AS lineage", state
    )


def resolve_chain_ends(edges: DataFrame, key: str, parent: str) -> DataFrame:
    """Return each node's `end_node`: its first ancestor that has no row of its own in `edges`.

    It is null if the chain reaches a null parent or enters a cycle. Only one pointer per node is
    kept, so this stays linear in size, whereas `resolve_lineages` grows with the depth.
    """
    pointers = edges.selectExpr(
        f"{key} AS node", f"{parent} AS reached", f"isnotnull({parent}) AS walking"
    )
    join_condition = expr("if(walking, reached, node) = ahead_node")
    previous_count = None
    while True:
        previous_pointers = pointers
        lookup = pointers.toDF("ahead_node", "ahead_reached", "ahead_walking")
        for _ in range(JUMPS_PER_PASS):
            pointers = pointers.join(lookup, join_condition, "left").selectExpr(
                "node",
                "if(walking AND ahead_node IS NOT NULL, ahead_reached, reached) AS reached",
                "walking AND coalesce(ahead_walking, false) AS walking",
            )
        pointers = materialize(pointers, replacing=previous_pointers)
        unresolved_count = pointers.filter("walking").count()
        # A terminating chain has a node at every distance from its end, so if a pass resolves no new node,
        # all remaining nodes lead into cycles.
        if unresolved_count in (0, previous_count):
            return pointers.selectExpr(
                f"node AS {key}", "if(walking, NULL, reached) AS end_node"
            )
        previous_count = unresolved_count
