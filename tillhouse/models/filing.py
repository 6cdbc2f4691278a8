"""Suggest a product's top-level category from its name and characteristics using naive Bayes.

The model is a table of counts. Subtracting a product's own contribution gives exactly the model trained
without it, so leave-one-out validation of every categorized product takes a single pass.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.operators.balance import repartition_for_fanout
from tillhouse.reports.catalog import category_roots
from tillhouse.schema import CATEGORIES, PRODUCT_CHARACTERISTICS, PRODUCTS
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

# Pseudo-count that smooths each token's category distribution toward that of the whole catalogue,
# so that rare tokens have little influence.
PRIOR_PRODUCTS = 10


class CategoryClassifier(NamedTuple):
    """Product counts per token and root category, and total product counts per root category."""

    token_counts: DataFrame
    root_sizes: DataFrame


def with_tokens(products: DataFrame, links: DataFrame) -> DataFrame:
    """Add `tokens`: the distinct lowercased words of the product name, plus one token per characteristic."""
    characteristic_tokens = links.groupBy("product_id").agg(
        expr("collect_set('#' || characteristic_id) AS marks")
    )
    words = (
        r"array_distinct(regexp_extract_all(lower(product_name), r'[\p{L}\p{N}]+', 0))"
    )
    return products.join(characteristic_tokens, "product_id", "left").selectExpr(
        *products.columns, f"concat({words}, coalesce(marks, array())) AS tokens"
    )


def fit_category_classifier(labelled: DataFrame) -> CategoryClassifier:
    """Fit the classifier by counting the `tokens` of products labelled with a `root_id`."""
    candidate = expr("root_id AS candidate")
    tokens = labelled.selectExpr("root_id", "explode(tokens) AS token")
    return CategoryClassifier(
        tokens.groupBy("token", candidate).agg(expr("count(*) AS with_token")),
        labelled.groupBy(candidate).agg(expr("count(*) AS size")),
    )


def predict_root_categories(
    products: DataFrame, model: CategoryClassifier
) -> DataFrame:
    """Return each product's `predicted_root_id` and `confidence`, based on its `tokens`.

    `root_id` is null for a new product. Otherwise it is the product's training label, and the product's own
    counts are excluded. A product with no known token falls back to the largest root category.
    """
    catalogue_stats = model.root_sizes.selectExpr(
        "struct(sum(size) AS size, slice(sort_array(collect_list(struct(size, candidate)), false), 1, 2) AS top)"
    ).scalar()
    other_product_count = "(catalogue.size - int(root_id IS NOT NULL))"
    predictions = (
        repartition_for_fanout(products, "product_id")
        .selectExpr("product_id", "root_id", "explode(tokens) AS token")
        .join(model.token_counts, "token")
        .join(model.root_sizes, "candidate")
        .withColumns(
            {
                name: expr(f"{name} - int(root_id <=> candidate)")
                for name in ("with_token", "size")
            }
        )
        .withColumn("catalogue", catalogue_stats)
        .filter("with_token > 0")
        .groupBy("product_id", "candidate", "size")
        .agg(
            expr(
                f"ln(size) + sum(log1p(with_token / size * {other_product_count} / {PRIOR_PRODUCTS})) AS score"
            )
        )
        .selectExpr(
            "*", "exp(score - max(score) OVER (PARTITION BY product_id)) AS odds"
        )
        .groupBy("product_id")
        .agg(
            *exprs(
                "max(struct(score, candidate)).candidate AS likeliest",
                "1 / sum(odds) AS certainty",
            )
        )
    )
    largest_root = """array_max(transform(catalogue.top,
        root -> struct(root.size - int(root.candidate <=> root_id) AS size, root.candidate AS candidate)))"""
    return (
        products.join(predictions, "product_id", "left")
        .withColumn("catalogue", catalogue_stats)
        .selectExpr(
            "product_id",
            "root_id",
            f"coalesce(likeliest, {largest_root}.candidate) AS predicted_root_id",
            f"coalesce(certainty, try_divide({largest_root}.size, {other_product_count}), 0) AS confidence",
        )
    )


def suggest_product_category(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict every categorized product's top-level category with its own label held out.

    Writes the model as `token_counts` and `root_sizes`, and the mismatches as `misfiled_products`.
    """
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "suggest_product_category",
        shop,
        (PRODUCTS, CATEGORIES, PRODUCT_CHARACTERISTICS),
        out_dir,
    )
    products_with_roots = shop.products.join(
        category_roots(shop.categories), "category_id"
    )
    labelled = materialize(
        with_tokens(products_with_roots, shop.product_characteristics).select(
            "product_id", "root_id", "tokens"
        )
    )
    model = CategoryClassifier(
        **output.publish_all(fit_category_classifier(labelled)._asdict())
    )
    suggestions = output.publish(
        "suggested_categories", predict_root_categories(labelled, model)
    )
    output.publish(
        "misfiled_products", suggestions.filter("predicted_root_id != root_id")
    )
    return suggestions


def file_new_products(
    spark: SparkSession, data_dir: DataDir, model_dir: str
) -> DataFrame:
    """Suggest a top-level category for each product that the model in `model_dir` was not trained on."""
    shop = Shop(spark, data_dir)
    model_output = Output(spark, model_dir)
    new_products = shop.products.join(
        model_output.read("suggested_categories"), "product_id", "anti"
    )
    unlabelled = with_tokens(new_products, shop.product_characteristics).selectExpr(
        "*", "bigint(NULL) AS root_id"
    )
    return predict_root_categories(
        unlabelled,
        CategoryClassifier(*map(model_output.read, CategoryClassifier._fields)),
    ).drop("root_id")
