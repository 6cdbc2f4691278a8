"""Reports on the category hierarchy, of arbitrary depth, and the products assigned to it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.text import normalize_text
from tillhouse.operators.balance import skew_join
from tillhouse.operators.chains import resolve_chain_ends, resolve_lineages
from tillhouse.snapshot import category_links


def category_closure(categories: DataFrame) -> DataFrame:
    """Build the closure table: each category with its ancestors at their minimum depth, and itself at depth 0."""
    return (
        resolve_lineages(categories, "category_id", "parent_id")
        .selectExpr("category_id", "posexplode(lineage) AS (depth, ancestor_id)")
        .select("ancestor_id", "category_id", "depth")
    )


def category_roots(categories: DataFrame) -> DataFrame:
    """Return the `root_id` of every category that is a root or descends from one."""
    roots = categories.filter("parent_id IS NULL").selectExpr(
        "category_id", "category_id AS root_id"
    )
    top_ancestors = resolve_chain_ends(
        categories.filter("parent_id IS NOT NULL"), "category_id", "parent_id"
    )
    return roots.unionByName(
        top_ancestors.toDF("category_id", "root_id").join(roots, "root_id", "semi")
    )


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth, breadcrumb and leaf flag.

    `tree_state` is `rooted`, `dangling` (an ancestor is missing), `in_cycle` or `under_cycle`. Root, depth
    and breadcrumb are null unless the category is rooted.
    """
    lineages = resolve_lineages(categories, "category_id", "parent_id")
    # The size of the collected list is bounded by the depth of the category.
    sorted_path_sql = "sort_array(collect_list(struct(steps, category_name)), false)"
    paths = (
        lineages.filter("state = 'rooted'")
        .selectExpr("category_id", "posexplode(lineage) AS (steps, ancestor_id)")
        .join(
            categories.selectExpr("category_id AS ancestor_id", "category_name"),
            "ancestor_id",
        )
        .groupBy("category_id")
        .agg(
            *exprs(
                "max_by(ancestor_id, steps) AS root_id",
                "max(steps) AS depth",
                f"array_join({sorted_path_sql}.category_name, ' > ') AS breadcrumb",
            )
        )
    )
    parents = categories.selectExpr(
        "parent_id AS category_id", "true AS has_child"
    ).distinct()
    return (
        lineages.join(paths, "category_id", "left")
        .join(parents, "category_id", "left")
        .selectExpr(
            "category_id",
            "state AS tree_state",
            "root_id",
            "depth",
            "breadcrumb",
            "has_child IS NULL AS is_leaf",
        )
    )


def _inherit_characteristics(categories: DataFrame) -> DataFrame:
    """Return each category's direct and inherited characteristics, with the nearest category declaring each."""
    declared_characteristics = category_links(categories).toDF(
        "ancestor_id", "characteristic_id"
    )
    return (
        category_closure(categories)
        .join(declared_characteristics, "ancestor_id")
        .groupBy("category_id", "characteristic_id")
        .agg(
            *exprs(
                "min_by(ancestor_id, depth) AS source_category_id",
                "min(depth) AS depth",
            )
        )
    )


def inherited_category_characteristics(
    categories: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Return each category's direct and inherited characteristics that exist in `characteristics`."""
    return (
        _inherit_characteristics(categories)
        .join(characteristics, "characteristic_id")
        .selectExpr("category_id", "* EXCEPT (category_id)")
    )


def product_characteristic_gaps(
    products: DataFrame, product_characteristics: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return characteristics declared by a product's category or its ancestors but missing from the product."""
    expected = skew_join(products, _inherit_characteristics(categories), "category_id")
    return expected.join(
        product_characteristics, ["product_id", "characteristic_id"], "anti"
    ).select("product_id", "characteristic_id", "source_category_id")


def category_facet_counts(
    categories: DataFrame,
    products: DataFrame,
    product_characteristics: DataFrame,
    characteristics: DataFrame,
) -> DataFrame:
    """Return the product count and price range per facet in each category's subtree, for faceted navigation.

    A facet is a characteristic's type and name, ignoring case and trailing spaces. Each product belongs to
    only one category, so counts are aggregated per category and then rolled up the hierarchy.
    """
    facet_columns = ["facet_type", "facet_name"]
    facets = characteristics.select(
        "characteristic_id",
        normalize_text("characteristic_type"),
        normalize_text("characteristic_name"),
    ).toDF("characteristic_id", *facet_columns)
    category_stats = (
        skew_join(product_characteristics, facets, "characteristic_id")
        .select("product_id", *facet_columns)
        .distinct()
        .join(products, "product_id")
        .groupBy("category_id", *facet_columns)
        .agg(
            *exprs(
                "count(*) AS products",
                "min(selling_price) AS lowest",
                "max(selling_price) AS highest",
            )
        )
    )
    return (
        category_stats.join(category_closure(categories), "category_id")
        .groupBy(expr("ancestor_id AS category_id"), *facet_columns)
        .agg(
            *exprs(
                "sum(products) AS product_count",
                "min(lowest) AS min_price",
                "max(highest) AS max_price",
            )
        )
    )


def catalog_records(
    products: DataFrame,
    categories: DataFrame,
    product_characteristics: DataFrame,
    characteristics: DataFrame,
) -> DataFrame:
    """Return one denormalized record per product, with its breadcrumb and known characteristics sorted by id."""
    characteristic_sql = (
        "struct(characteristic_id, characteristic_type, characteristic_name)"
    )
    characteristics_by_product = (
        product_characteristics.join(characteristics, "characteristic_id")
        .groupBy("product_id")
        .agg(expr(f"sort_array(collect_set({characteristic_sql})) AS characteristics"))
    )
    return (
        skew_join(products, category_paths(categories), "category_id", "left")
        .join(characteristics_by_product, "product_id", "left")
        .selectExpr(
            "product_id",
            "product_name",
            "selling_price",
            "category_id",
            "breadcrumb",
            "coalesce(characteristics, array()) AS characteristics",
        )
    )
