"""Find substitute products by the Jaccard similarity of their characteristics.

A few hundred characteristics describe the whole catalogue, so a self-join on characteristic would be close to a
cross join. This module uses an LSH forest instead (Bawa, Condie and Ganesan, 2005). Each tree orders the members
of every set by one random permutation, then sorts the sets by the resulting lists. More similar sets tend to
share a longer prefix and sort closer together. Each set is compared only with its neighbours in each tree, so
the work is linear in the catalogue size, regardless of set size or the number of near-duplicates.
"""

from math import ceil, log, log1p

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.operators.balance import repartition_for_fanout
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.slices import range_slice_id
from tillhouse.session import shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

# The number of trees is chosen so that a pair at the similarity threshold shares a prefix of MIN_MATCHING_HASHES
# in at least one tree, except with probability MISS_PROBABILITY.
MIN_MATCHING_HASHES = 4
MISS_PROBABILITY = 0.01


def find_top_similar(
    links: DataFrame, limit: int = 5, min_percent: int = 60
) -> DataFrame:
    """Return each product's top `limit` matches with a similarity of at least `min_percent` percent.

    Similarities are exact, but the search is approximate and may miss a match.
    """
    matches = find_candidate_pairs(links, limit, min_percent).filter(
        f"shared * 100 >= united * {min_percent:d}"
    )
    symmetric = matches.distinct().selectExpr(
        "stack(2, low, high, high, low) AS (product_id, other_product_id)",
        "shared / united AS similarity",
    )
    return top_per_group(
        symmetric, ["product_id"], "similarity DESC, other_product_id", limit, "place"
    ).drop("place")


def find_candidate_pairs(links: DataFrame, reach: int, min_percent: int) -> DataFrame:
    """Pair each product with the next `reach` products in every tree, and compute intersection and union sizes."""
    if not 0 < min_percent <= 100 or reach < 1:
        raise ValueError(
            "the similarity must be a percentage above 0, and the limit at least 1"
        )
    num_trees = ceil(
        log(MISS_PROBABILITY)
        / log1p(-min(min_percent / 100, 0.99) ** MIN_MATCHING_HASHES)
    )
    # A product's set is bounded by the number of characteristics, not by the size of the catalogue.
    sets = links.groupBy("product_id").agg(
        expr("collect_set(characteristic_id) AS ids")
    )
    signatures = (
        materialize(repartition_for_fanout(sets, "product_id"))
        .selectExpr("*", f"explode(sequence(1, {num_trees})) AS tree")
        .selectExpr(
            "tree",
            "product_id",
            "sort_array(transform(ids, id -> xxhash64(tree, id))) AS members",
        )
    )
    order_by = ["tree", "members", "xxhash64(tree, product_id)"]
    sliced = signatures.withColumn(
        "slice",
        range_slice_id(signatures, order_by, shuffle_partitions(links.sparkSession)),
    )
    # The neighbours of a slice's last rows are in the following slices, each of which holds at least one row.
    first_rows = top_per_group(
        sliced, ["slice", "tree"], ", ".join(order_by), reach, "place"
    ).filter("slice > 0")
    preceding_slices = (
        f"explode(sequence(greatest(slice - {reach:d}, 0), slice - 1)) AS slice"
    )
    overlap_rows = first_rows.selectExpr(
        *signatures.columns, preceding_slices, "true AS carried"
    )
    padded = sliced.selectExpr("*", "false AS carried").union(overlap_rows)
    window = f"PARTITION BY slice, tree ORDER BY {', '.join(order_by)} ROWS BETWEEN 1 FOLLOWING AND {reach:d} FOLLOWING"
    return (
        padded.selectExpr(
            "*",
            f"collect_list(struct(product_id AS other, members AS its)) OVER ({window}) AS next",
        )
        .filter("NOT carried")
        .selectExpr("product_id", "members", "inline(next)")
        .selectExpr(
            "least(product_id, other) AS low",
            "greatest(product_id, other) AS high",
            "size(array_intersect(members, its)) AS shared",
            "size(members) + size(its) - shared AS united",
        )
    )


def similar_products(
    spark: SparkSession, data_dir: DataDir, limit: int = 5
) -> DataFrame:
    """Find up to `limit` substitutes for each product by the Jaccard similarity of their characteristics."""
    return find_top_similar(Shop(spark, data_dir).product_characteristics, limit)
