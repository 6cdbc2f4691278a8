"""Count how often two items co-occur in a group, such as two products in one order.

No task holds more than one *tile* of a group. A small group is a single tile. A large group is split into
blocks, with one tile per pair of blocks. Large groups still produce many pairs, so these are enumerated only
when they are the output; `find_strong_links` and `top_cooccurring_items` avoid enumerating them.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from tillhouse.functions import exprs
from tillhouse.operators.balance import skew_join, repartition_for_fanout
from tillhouse.operators.components import local_connected_components
from tillhouse.operators.overlaps import OverlapIndex, TileAxis
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.shards import PART_COLUMN, ShardPlan, estimate_task_count
from tillhouse.sources.scratch import materialize

BLOCK_SIZE = 512

_PAIR_COLUMNS = ["low", "high"]


class _GroupStats(NamedTuple):
    """The keys of any `large` groups, plus statistics for sizing tasks. Pair counts are estimates."""

    large: DataFrame | None
    tasks: int
    pairs: int
    small_pairs: int


def _collect_group_stats(rows: DataFrame, key: str) -> _GroupStats:
    """Collect group statistics by key hash, which is cheaper to shuffle and never underestimates a group's size."""
    sizes = rows.groupBy(xxhash64(key)).agg(expr("count(*) AS size"))
    totals = sizes.selectExpr("size", "size * (size - 1) DIV 2 AS pairs").selectExpr(
        "max(size)",
        "sum(size)",
        "sum(pairs)",
        f"sum(pairs) FILTER (WHERE size <= {BLOCK_SIZE})",
    )
    max_size, row_count, pair_count, small_pair_count = (
        total or 0 for total in totals.first()
    )
    large_keys = find_large_groups(rows, key) if max_size > BLOCK_SIZE else None
    return _GroupStats(
        large_keys,
        estimate_task_count(rows.sparkSession, max(row_count, small_pair_count)),
        pair_count,
        small_pair_count,
    )


def find_large_groups(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the keys of groups with more than `BLOCK_SIZE` rows, or None if there are none."""
    large_keys = materialize(
        rows.groupBy(key).count().filter(f"count > {BLOCK_SIZE}").select(key)
    )
    return None if large_keys.isEmpty() else large_keys


def build_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    item: str,
    large_keys: DataFrame | None,
    num_tasks: int | None = None,
) -> DataFrame:
    """Collect each group's distinct items into tiles: the keys, `xs` and `ys` (null when `xs` pairs with itself).

    `large_keys` is the result of `find_large_groups` for this grouping, or for a coarser one by one of the keys.
    Small groups are aggregated in `num_tasks` tasks, defaulting to the session's shuffle partitioning.
    """
    keys, rows = list(keys), rows.select(*keys, item)
    if large_keys is None:
        return _tile_small_groups(rows, keys, item, num_tasks)
    small_rows, large_rows = _part(rows, large_keys)
    return _tile_small_groups(small_rows, keys, item, num_tasks).union(
        _tile_large_groups(large_rows, keys, item)
    )


def _part(rows: DataFrame, large_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into small-group rows and large-group rows."""
    (key,) = large_keys.columns
    return skew_join(rows, large_keys, key, "anti"), skew_join(
        rows, large_keys, key, "semi"
    )


def _tile_small_groups(
    rows: DataFrame, keys: list[str], item: str, num_tasks: int | None = None
) -> DataFrame:
    if num_tasks is not None:
        rows = rows.repartition(num_tasks, *keys)
    item_sets = (
        rows.groupBy(*keys)
        .agg(expr(f"collect_set({item}) AS xs"))
        .filter("size(xs) > 1")
    )
    return item_sets.withColumn("ys", lit(None).cast(item_sets.schema["xs"].dataType))


def _tile_large_groups(rows: DataFrame, keys: list[str], item: str) -> DataFrame:
    items = materialize(rows.hint("rebalance").distinct())
    block_counts = materialize(
        items.groupBy(*keys).agg(expr(f"ceil(count(*) / {BLOCK_SIZE}) AS blocks"))
    )
    tile_items = (
        repartition_for_fanout(items.join(block_counts, keys), *keys, item)
        .selectExpr(
            "*",
            f"pmod(xxhash64({item}), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .selectExpr(
            *keys,
            item,
            "own",
            "least(own, other) AS tile_x",
            "greatest(own, other) AS tile_y",
        )
    )
    return (
        repartition_for_fanout(tile_items, *keys, "tile_x", "tile_y")
        .groupBy(*keys, "tile_x", "tile_y")
        .agg(
            *exprs(
                *(
                    f"collect_list({item}) FILTER (WHERE own = tile_{axis}) AS {axis}s"
                    for axis in "xy"
                )
            )
        )
        .selectExpr(*keys, "xs", "if(tile_x = tile_y, NULL, ys) AS ys")
    )


def explode_pairs(tiles: DataFrame) -> DataFrame:
    """Explode the output of `build_tiles` into one row per item pair: the group keys, `low` and `high`."""
    keys = tiles.columns[:-2]
    return (
        tiles.selectExpr("*", "posexplode(xs) AS (place, x)")
        .selectExpr(*keys, "x", "explode(coalesce(ys, slice(xs, 1, place))) AS y")
        .selectExpr(*keys, "least(x, y) AS low", "greatest(x, y) AS high")
    )


def count_pairs(
    rows: DataFrame, key: str, item: str, names: DataFrame | None = None
) -> DataFrame:
    """Return each co-occurring item pair `low` < `high` with its number of `shared` groups.

    If `names`, an item-to-name lookup table, is given, only pairs of named items are returned, with `low_name`
    and `high_name`. `low_name` is joined in the counting tasks, which saves a shuffle of all pairs.
    """
    stats = _collect_group_stats(rows, key)
    shard_plan = ShardPlan.of(rows, item, stats.pairs)
    counts = _aggregate_pairs(
        explode_pairs(build_tiles(rows, [key], item, stats.large, stats.tasks)),
        shard_plan,
        *_PAIR_COLUMNS,
    )
    if names is None:
        return counts.drop(PART_COLUMN)
    with_low_name = shard_plan.look_up(counts, names.toDF("low", "low_name"), "low")
    return shard_plan.look_up(
        shard_plan.deal(with_low_name, "high", "low"),
        names.toDF("high", "high_name"),
        "high",
    )


def _aggregate_pairs(
    pairs: DataFrame, shard_plan: ShardPlan, first_col: str, second_col: str
) -> DataFrame:
    """Count the occurrences of each pair as `shared`, partitioned by `first_col` and its salt."""
    salted = shard_plan.deal(pairs.select(first_col, second_col), first_col, second_col)
    return salted.groupBy(first_col, PART_COLUMN, second_col).agg(
        expr("count(*) AS shared")
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each counted pair in both directions, as `item`, `partner` and `shared`."""
    directions = "array(struct(low AS item, high AS partner), struct(high AS item, low AS partner))"
    return pairs.selectExpr(f"inline({directions})", "shared")


def find_strong_links(
    rows: DataFrame, key: str, item: str, min_shared: int, min_percent: int
) -> DataFrame:
    """Link items that share at least `min_shared` groups and at least `min_percent` percent of each item's groups.

    Links are not enumerated. The returned (`item`, `partner`) edges have the same connected components as the
    full link graph, and an item's `links` values sum to its degree in that graph.
    """
    rows = rows.selectExpr(f"{key} AS group", f"{item} AS item")
    threshold_expr = (
        f"greatest({min_shared:d}, 1, (reach * {min_percent:d} + 99) DIV 100) AS need"
    )
    item_support = (
        rows.groupBy("item")
        .agg(expr("count(DISTINCT group) AS reach"))
        .selectExpr("*", threshold_expr)
    )
    rows = materialize(skew_join(rows, item_support.filter("reach >= need"), "item"))
    large_keys = find_large_groups(rows, "group")
    small_rows, large_rows = (
        (rows, None) if large_keys is None else _part(rows, large_keys)
    )
    small_pair_counts = (
        explode_pairs(
            _tile_small_groups(small_rows, ["group"], "struct(item, reach, need)")
        )
        .filter("least(low.reach, high.reach) >= greatest(low.need, high.need)")
        .groupBy(
            *exprs(
                "low.item AS low",
                "high.item AS high",
                "greatest(low.need, high.need) AS need",
            )
        )
        .agg(expr("count(*) AS shared"))
    )
    if large_keys is None:
        return symmetrize_pairs(small_pair_counts.filter("shared >= need")).selectExpr(
            "item", "partner", "1L AS links"
        )

    overlaps = OverlapIndex.of(large_rows.drop("reach"))
    small_group_links = symmetrize_pairs(
        overlaps.added_to(small_pair_counts).filter(
            "in_large < need AND in_large + shared >= need"
        )
    )
    tile_links = overlaps.by_tile(
        _summarize_tile_links, "kind bigint, root bigint, links bigint"
    )
    roots = overlaps.members.filter("item = lowest").selectExpr(
        "kind AS root", "item AS partner"
    )
    kind_links = skew_join(
        tile_links.groupBy("kind", "root").agg(expr("sum(links) AS links")),
        roots,
        "root",
    )
    large_group_links = skew_join(overlaps.members, kind_links, "kind").select(
        "item", "partner", "links"
    )
    return large_group_links.union(
        small_group_links.selectExpr("item", "partner", "1L")
    )


def _summarize_tile_links(
    counts: np.ndarray, rows: TileAxis, columns: TileAxis
) -> pa.RecordBatch:
    row_idx, col_idx = np.nonzero(
        counts >= np.maximum(rows.needs[:, None], columns.needs)
    )
    degrees = np.bincount(
        row_idx,
        columns.sizes[col_idx] - (rows.kinds[row_idx] == columns.kinds[col_idx]),
        len(rows.kinds),
    )
    # Number the columns first so that every component root is a column and each output edge joins a row to a column.
    roots = local_connected_components(
        np.stack([len(columns.kinds) + row_idx, col_idx]), sum(counts.shape)
    )[len(columns.kinds) :]
    linked = degrees > 0
    return pa.record_batch(
        {
            "kind": rows.kinds[linked],
            "root": columns.kinds[roots[linked]],
            "links": degrees[linked].astype(np.int64),
        }
    )


def top_cooccurring_items(
    rows: DataFrame, key: str, item: str, limit: int
) -> DataFrame:
    """Return the `limit` items that co-occur most often with each `item`, breaking ties by lowest item.

    The output columns are `item`, `partner`, `shared` and `place`. A candidate partner either shares a small
    group with the item, or is a top partner for the item's kind based on large groups alone.
    """

    def select_tile_top_k(
        counts: np.ndarray, rows: TileAxis, columns: TileAxis
    ) -> pa.RecordBatch:
        top_idx = np.argsort(-counts, axis=1, kind="stable")[:, : limit + 1]
        shared = np.take_along_axis(counts, top_idx, axis=1).ravel()
        data = {
            "own_kind": rows.kinds.repeat(top_idx.shape[1]),
            "kind": columns.kinds[top_idx.ravel()],
            "shared": shared,
        }
        return pa.record_batch(data).filter(shared > 0)

    order_by, rows = "shared DESC, partner", rows.selectExpr(
        f"{key} AS group", f"{item} AS item"
    )
    stats = _collect_group_stats(rows, "group")
    shard_plan = ShardPlan.of(rows, "item", 2 * stats.small_pairs)
    small_rows, large_rows = (
        (rows, None) if stats.large is None else _part(rows, stats.large)
    )
    small_pairs = explode_pairs(
        _tile_small_groups(small_rows, ["group"], "item", stats.tasks)
    )
    if stats.large is None:
        # Count and rank an item's partners in the same task, so only the top rows are shuffled again.
        counts = _aggregate_pairs(
            symmetrize_pairs(small_pairs.withColumn("shared", lit(1))),
            shard_plan,
            "item",
            "partner",
        )
        return top_per_group(
            counts.drop(PART_COLUMN), ["item"], order_by, limit, "place"
        )

    small_pair_counts = _aggregate_pairs(small_pairs, shard_plan, *_PAIR_COLUMNS).drop(
        PART_COLUMN
    )
    overlaps = OverlapIndex.of(large_rows.selectExpr("*", "1L AS need"))
    lowest_items = top_per_group(
        overlaps.members, ["kind"], "item", limit + 1, "place"
    ).selectExpr("kind", "item AS partner")
    top_per_tile = overlaps.by_tile(
        select_tile_top_k, "own_kind bigint, kind bigint, shared bigint"
    )
    kind_candidates = skew_join(top_per_tile, lowest_items, "kind").selectExpr(
        "own_kind AS kind", "partner", "shared"
    )
    top_per_kind = top_per_group(
        kind_candidates, ["kind"], order_by, limit + 1, "place"
    )
    candidates = (
        skew_join(overlaps.members, top_per_kind, "kind")
        .filter("item != partner")
        .select("item", "partner", "shared")
        .union(
            symmetrize_pairs(
                overlaps.added_to(small_pair_counts).withColumn(
                    "shared", expr("shared + in_large")
                )
            )
        )
    )
    by_pair = shard_plan.deal(candidates, "item", "partner").groupBy(
        "item", PART_COLUMN, "partner"
    )
    return top_per_group(
        by_pair.agg(expr("max(shared) AS shared")).drop(PART_COLUMN),
        ["item"],
        order_by,
        limit,
        "place",
    )
