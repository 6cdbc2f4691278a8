"""Test hierarchy traversal, connected components, pair counts and claim resolution against brute-force references."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.helpers import row_multiset, create_df, collect_rows
from tillhouse.operators import components, first_come, overlaps, pairs
from tillhouse.operators.chains import resolve_chain_ends, resolve_lineages
from tillhouse.operators.components import connected_components
from tillhouse.operators.first_come import resolve_claims
from tillhouse.reports.baskets import co_purchase_groups
from tillhouse.sources.scratch import materialize


def edge_case_parents():
    """Build a parent map covering hierarchy edge cases.

    Includes a 300-node chain, cycles of 36 and 50 nodes, descendants of a cycle, a self-loop,
    missing parents and random parent references.
    """
    rng = random.Random(3)
    parents = {node: node - 1 if node else None for node in range(300)}
    parents |= {400 + node: 400 + (node + 1) % 50 for node in range(50)} | {
        450: 420,
        451: 450,
    }
    parents |= {600 + node: 600 + (node + 1) % 36 for node in range(36)} | {
        500: 500,
        501: 500,
        502: -1,
        503: 502,
    }
    return parents | {
        node: rng.choice([None, -2, *range(1000, 1100)]) for node in range(1000, 1100)
    }


def walk_ancestors(parents, node):
    """Return the path from `node` through its ancestors and the parent reference that ended the traversal."""
    lineage = []
    while node in parents and node not in lineage:
        lineage.append(node)
        node = parents[node]
    return lineage, node


def test_resolve_lineages_handles_deep_hierarchies_and_cycles(spark):
    parents = edge_case_parents()
    result = resolve_lineages(
        create_df(spark, "id bigint, parent bigint", parents.items()), "id", "parent"
    )

    def build_expected_row(node):
        lineage, terminal = walk_ancestors(parents, node)
        states = {
            **dict.fromkeys(lineage, "under_cycle"),
            node: "in_cycle",
            None: "rooted",
        }
        return node, lineage, states.get(terminal, "dangling")

    assert sorted(collect_rows(result)) == [
        build_expected_row(node) for node in sorted(parents)
    ]


def test_resolve_chain_ends_returns_first_missing_ancestor(spark):
    parents = edge_case_parents() | {0: -3}
    terminals = {node: walk_ancestors(parents, node)[1] for node in parents}
    result = resolve_chain_ends(
        create_df(spark, "id bigint, parent bigint", parents.items()), "id", "parent"
    )
    assert dict(collect_rows(result)) == {
        node: None if terminal in parents else terminal
        for node, terminal in terminals.items()
    }


def reference_components(edges):
    component_by_node = {}
    for left, right in edges:
        if right not in component_by_node.get(left, ()):
            merged = component_by_node.get(left, {left}) | component_by_node.get(
                right, {right}
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


@pytest.mark.parametrize("links_per_chunk", [400, 100_000])
def test_connected_components_handles_long_paths_and_hubs(
    spark, monkeypatch, links_per_chunk
):
    monkeypatch.setattr(components, "LINKS_PER_CHUNK", links_per_chunk)
    rng = random.Random(4)
    path = rng.sample(range(-1000, 1000), 2000)
    edges = [
        *zip(path, path[1:]),
        *((2**40, spoke) for spoke in range(2000, 3000)),
        *((rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(500)),
        (9000, 9000),
    ]
    component_by_node = reference_components(edges)
    result = connected_components(
        create_df(spark, "a bigint, b bigint", edges), "a", "b"
    )
    assert sorted(collect_rows(result)) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )


class TestPairsWithLargeGroups:
    @pytest.fixture(autouse=True)
    def small_blocks(self, monkeypatch):
        monkeypatch.setattr(pairs, "BLOCK_SIZE", 8)
        monkeypatch.setattr(overlaps, "KINDS_PER_BLOCK", 5)

    @pytest.fixture
    def groups(self):
        rng = random.Random(5)
        sizes = [150, 60, 45, 12, 9, *(rng.randrange(1, 6) for _ in range(120))]
        groups = {key: rng.choices(range(70), k=size) for key, size in enumerate(sizes)}
        return groups | {-1: [*range(100, 140)], -2: [7] * 50}

    @pytest.fixture
    def rows(self, spark, groups):
        return create_df(
            spark,
            "basket int, id bigint",
            [(key, item) for key in groups for item in groups[key]],
        )

    @pytest.fixture
    def counts(self, groups):
        return Counter(
            pair
            for items in groups.values()
            for pair in combinations(sorted(set(items)), 2)
        )

    def test_every_pair_is_counted_once_per_group(self, rows, counts):
        assert row_multiset(pairs.count_pairs(rows, "basket", "id")) == Counter(
            (*pair, n) for pair, n in counts.items()
        )

    def test_large_groups_are_split_into_bounded_tiles(self, rows):
        tiles_df = pairs.build_tiles(
            rows, ["basket"], "id", pairs.find_large_groups(rows, "basket")
        )
        assert tiles_df.selectExpr("max(greatest(size(xs), size(ys)))").first()[0] <= 16

    @pytest.mark.parametrize("min_shared, percent", [(1, 5), (3, 40)])
    def test_co_purchase_groups_match_reference(
        self, rows, groups, counts, min_shared, percent
    ):
        item_support = Counter(item for items in groups.values() for item in set(items))
        thresholds = {
            item: max(100 * min_shared, percent * basket_count)
            for item, basket_count in item_support.items()
        }
        edges = [
            pair
            for pair, pair_count in counts.items()
            if 100 * pair_count >= max(map(thresholds.get, pair))
        ]
        degrees = Counter(item for pair in edges for item in pair)
        expected = Counter(
            (item, min(component), len(component), degrees[item])
            for item, component in reference_components(edges).items()
        )
        assert (
            row_multiset(
                co_purchase_groups(
                    rows.toDF("order_id", "product_id"), min_shared, percent
                )
            )
            == expected
        )

    def test_top_cooccurring_items_match_reference(self, rows, counts):
        neighbors = defaultdict(list)
        for (low, high), pair_count in counts.items():
            neighbors[low].append((-pair_count, high))
            neighbors[high].append((-pair_count, low))
        expected = Counter(
            (item, neighbor, -negated_count, rank)
            for item, candidates in neighbors.items()
            for rank, (negated_count, neighbor) in enumerate(
                sorted(candidates)[:3], start=1
            )
        )
        assert (
            row_multiset(pairs.top_cooccurring_items(rows, "basket", "id", 3))
            == expected
        )


def test_top_cooccurring_items_avoids_enumerating_all_pairs_in_large_group(spark):
    large_group_df = spark.range(300_000).selectExpr("0 AS basket", "id")
    result = pairs.top_cooccurring_items(large_group_df, "basket", "id", 2)
    assert sorted(collect_rows(result.groupBy("partner").count())) == [
        (0, 299_999),
        (1, 299_999),
        (2, 2),
    ]


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each intermediate table the operators materialize."""
    row_counts = []

    def materialize_and_count(df, replacing=None):
        materialized_df = materialize(df, replacing)
        row_counts.append(materialized_df.count())
        return materialized_df

    for module in (first_come, overlaps, pairs):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    return row_counts


def test_partially_overlapping_large_groups_do_not_materialize_all_pairs(
    spark, rows_written
):
    rng = random.Random(7)
    lines = [
        (basket, item) for basket in range(20) for item in rng.sample(range(1500), 600)
    ]
    lines_df = create_df(spark, "basket int, id bigint", lines)
    assert pairs.top_cooccurring_items(lines_df, "basket", "id", 5).count() == 5 * len(
        {item for _, item in lines}
    )
    assert pairs.find_strong_links(lines_df, "basket", "id", 3, 5).count() <= len(lines)
    assert max(rows_written) <= len(lines)


def test_long_conflict_chain_is_not_rematerialized_per_block(spark, rows_written):
    claims_df = spark.range(5000).selectExpr(
        "id AS turn", "explode(array(id, id + 1)) AS thing"
    )
    winners_df = resolve_claims(claims_df, ["turn"], ["thing"], claims_per_block=500)
    assert sorted(collect_rows(winners_df)) == [
        (priority,) for priority in range(0, 5000, 2)
    ]
    # Allow one write of the unresolved claims, two tables with one row per claimant, and the winners.
    # Rewriting after each block would write ten times as many rows.
    assert sum(rows_written) <= 10_000 + 2 * 5000 + 2500


@pytest.mark.parametrize(
    "claims_per_block, link_width", [(100_000, 2), (700, 2), (1200, 3)]
)
def test_resolve_claims_matches_sequential_allocation(
    spark, claims_per_block, link_width
):
    rng = random.Random(6)
    resource_requests = [
        [10_000 + start + offset for offset in range(link_width)]
        for start in range(1000)
    ]
    resource_requests += [
        list({0, *rng.sample(range(1, 300), 2)} - {rng.randrange(2)})
        for _ in range(600)
    ]
    priorities = sorted(rng.sample(range(4000), 1000)) + [
        rng.randrange(4000) for _ in range(600)
    ]
    claimants = sorted(zip(priorities, range(1600), resource_requests))

    allocated, winners = set(), []
    for priority, claimant, resources in claimants:
        if allocated.isdisjoint(resources):
            allocated.update(resources)
            winners.append((priority, claimant))

    claims = [
        (priority, claimant, resource)
        for priority, claimant, resources in claimants
        for resource in resources
    ]
    claims_df = create_df(spark, "turn bigint, claimant bigint, thing bigint", claims)
    assert (
        sorted(
            collect_rows(
                resolve_claims(
                    claims_df, ["turn", "claimant"], ["thing"], claims_per_block
                )
            )
        )
        == winners
    )
