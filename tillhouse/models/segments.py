"""Customer segmentation by k-means on the standardised logarithms of recency, frequency and spend (RFM)."""

from operator import itemgetter
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.defaults import SNAPSHOT_TIME
from tillhouse.functions import exprs
from tillhouse.functions.money import total
from tillhouse.functions.times import TimeLike, to_datetime, date_sql
from tillhouse.reports.lines import order_values
from tillhouse.schema import ORDER_DETAILS, PRODUCTS, SHOP_ORDERS
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop

_LOG_FEATURE_EXPRS = [
    f"log1p(greatest(double({name}), 0))"
    for name in ("recency_days", "order_count", "spend")
]


class SegmentModel(NamedTuple):
    """The feature scaling parameters and cluster centres needed to assign a customer to a segment."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @property
    def point_sql(self) -> str:
        scaled = (
            f"({expr} - {mean!r}D) / {stddev!r}D" if stddev else "0D"
            for expr, mean, stddev in zip(
                _LOG_FEATURE_EXPRS, self.means, self.deviations
            )
        )
        return f"array({', '.join(scaled)})"


def customer_measures(
    orders: DataFrame, order_details: DataFrame, products: DataFrame, as_of: TimeLike
) -> DataFrame:
    """Compute days since the last order, order count and spend for each customer with order lines."""
    recency = f"datediff({date_sql(as_of)}, to_date(max(order_date))) AS recency_days"
    return (
        order_values(orders, order_details, products)
        .groupBy("customer_id")
        .agg(*exprs(recency, "count(*) AS order_count"), total("value", "spend"))
    )


def fit_segments(measures: DataFrame, num_segments: int = 5) -> SegmentModel:
    """Fit the feature scaling and cluster centres. Too few distinct customers yield fewer than `num_segments`."""
    count, means, stddevs = measures.selectExpr(
        "count(*)",
        f"array({', '.join(f'coalesce(avg({expr}), 0)' for expr in _LOG_FEATURE_EXPRS)})",
        f"array({', '.join(f'if(min({expr}) < max({expr}), stddev_pop({expr}), 0)' for expr in _LOG_FEATURE_EXPRS)})",
    ).first()
    model = SegmentModel(means, stddevs, centres=[[0.0] * len(_LOG_FEATURE_EXPRS)])
    if not count:
        return model
    features = measures.select(
        array_to_vector(F.expr(model.point_sql)).alias("features")
    )
    centres = (
        KMeans(k=num_segments, seed=1, maxIter=30, tol=0.01)
        .fit(features)
        .clusterCenters()
    )
    return model._replace(
        centres=sorted((centre.tolist() for centre in centres), key=itemgetter(-1))
    )


def assign_segments(measures: DataFrame, model: SegmentModel) -> DataFrame:
    """Add each customer's `segment`, the nearest cluster centre. Segments are numbered from 0 by ascending spend."""
    distances = (
        " + ".join(
            f"pow(point[{axis}] - {coordinate!r}D, 2)"
            for axis, coordinate in enumerate(centre)
        )
        for centre in model.centres
    )
    candidates = ", ".join(
        f"struct({distance} AS distance, {n} AS segment)"
        for n, distance in enumerate(distances)
    )
    return measures.withColumn("point", F.expr(model.point_sql)).selectExpr(
        *measures.columns, f"array_min(array({candidates})).segment AS segment"
    )


def customer_segments(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    as_of: TimeLike = SNAPSHOT_TIME,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit five customer segments, save them as `segment_model.json`, and assign each customer to one.

    If `model_dir` points to the output of an earlier run, skips training and uses that run's segments.
    """
    shop = Shop(spark, data_dir)
    inputs = (SHOP_ORDERS, ORDER_DETAILS, PRODUCTS)
    output = Output.for_job(
        "customer_segments",
        shop,
        inputs,
        out_dir,
        as_of=to_datetime(as_of),
        model_dir=model_dir,
    )
    measures = output.publish(
        "customer_measures", customer_measures(*map(shop.read, inputs), as_of)
    )
    if model_dir is None:
        output.publish_figures("segment_model", **fit_segments(measures)._asdict())
    artifacts = Output(spark, model_dir or output.folder)
    return assign_segments(
        measures, SegmentModel(**artifacts.read_figures("segment_model"))
    )
