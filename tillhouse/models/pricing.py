"""Price elasticity of demand and profit-maximising price recommendations."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import exprs
from tillhouse.functions.times import microseconds_between_sql
from tillhouse.operators.balance import skew_join
from tillhouse.reports.lines import join_lines_to_orders
from tillhouse.reports.prices import price_periods, with_units_between
from tillhouse.schema import ORDER_DETAILS, PRICE_HISTORY, PRODUCTS, SHOP_ORDERS
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import DataDir, Shop

log = logging.getLogger(__name__)

MIN_PERIOD_DAYS = 7

# The Fisher information at which a product's own data has the same weight as its category prior: about 2,000
# order lines at prices 10% either side of the mean. The same applies between a category and the shop.
PRIOR_PRECISION = 20
TOLERANCE = 0.005
MAX_NEWTON_STEPS = 30
# Demand with an elasticity above this is treated as not decreasing with price.
INELASTIC_THRESHOLD = -0.1
# One in this many price periods is held out for evaluation.
HOLDOUT_MODULUS = 5

_PERIOD_DAYS_SQL = (
    f"{microseconds_between_sql('valid_from', 'valid_to')} / 86400e6 AS days"
)
_MAX_PRICE = 99_999_999.99


def category_elasticity(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    price_history: DataFrame,
) -> DataFrame:
    """Estimate each category's elasticity as the within-product least-squares slope of log daily units on log price.

    Only closed price periods of at least a week with a positive price and positive units are used.
    """
    periods = price_periods(products, price_history).filter(
        f"selling_price > 0 AND valid_to >= valid_from + INTERVAL {MIN_PERIOD_DAYS} DAYS"
    )
    moments = (
        with_units_between(
            periods,
            join_lines_to_orders(orders, order_details),
            units=("valid_from", "valid_to"),
        )
        .filter("units > 0")
        .selectExpr("*", _PERIOD_DAYS_SQL)
        .groupBy("product_id")
        .agg(
            *exprs(
                "count(*) AS periods",
                "covar_pop(ln(selling_price), ln(units / days)) * count(*) AS xy",
                "var_pop(ln(selling_price)) * count(*) AS xx",
                "min(selling_price) < max(selling_price) AS varied",
            )
        )
    )
    return (
        moments.filter("varied")
        .join(products, "product_id")
        .groupBy("category_id")
        .agg(
            *exprs(
                "count(*) AS product_count",
                "sum(periods) AS period_count",
                "try_divide(sum(xy), sum(xx)) AS elasticity",
            )
        )
    )


def sales_by_period(
    orders: DataFrame,
    order_details: DataFrame,
    products: DataFrame,
    price_history: DataFrame,
) -> DataFrame:
    """Return each price period with its `days` in the trading window, its order `lines` count and a `held_out` flag.

    Lines are counted rather than units, because a bulk order is no more informative about a price than any other.
    """
    trading_span = orders.selectExpr(
        "struct(min(order_date) AS opened, max(order_date) + INTERVAL 1 SECOND AS closed)"
    )
    periods = (
        price_periods(products, price_history)
        .withColumn("trading", trading_span.scalar())
        .selectExpr(
            "product_id",
            "double(selling_price) AS price",
            f"pmod(xxhash64(product_id, price_version), {HOLDOUT_MODULUS}) = 0 AS held_out",
            "greatest(valid_from, trading.opened) AS valid_from",
            "least(valid_to, trading.closed) AS valid_to",
        )
        .filter("price > 0 AND valid_to > valid_from")
    )
    lines = join_lines_to_orders(
        orders, order_details.filter("quantity > 0")
    ).withColumn("quantity", lit(1))
    line_counts = with_units_between(periods, lines, units=("valid_from", "valid_to"))
    return line_counts.selectExpr(
        "product_id", "price", "held_out", "units AS lines", _PERIOD_DAYS_SQL
    )


def fit_demand(periods: DataFrame, products: DataFrame) -> DataFrame:
    """Fit each product's `elasticity` and `level`, with daily order lines ~ Poisson(level * price ^ elasticity).

    Newton's method maximises the likelihood under hierarchical priors that shrink a product's elasticity toward its
    category's, and that toward the shop's. Less data means more shrinkage. Periods without sales are included.
    """
    estimates = products.selectExpr("product_id", "category_id", "0D AS elasticity")
    for _ in range(MAX_NEWTON_STEPS):
        derivatives = materialize(
            _likelihood_derivatives(periods, estimates), replacing=estimates
        )
        estimates = materialize(_newton_step(derivatives), replacing=derivatives)
        if estimates.filter(f"abs(step) > {TOLERANCE}").isEmpty():
            return estimates.selectExpr(
                "product_id", "elasticity - step AS elasticity", "level"
            )
    release(estimates)
    raise ArithmeticError(
        f"the elasticities did not settle in {MAX_NEWTON_STEPS} steps"
    )


def _likelihood_derivatives(periods: DataFrame, estimates: DataFrame) -> DataFrame:
    """Compute each product's optimal `level` and log-likelihood gradient and curvature at its current elasticity."""
    return (
        skew_join(
            periods,
            estimates.select("product_id", "category_id", "elasticity"),
            "product_id",
        )
        .selectExpr("*", "ln(price) AS x", "days * pow(price, elasticity) AS exposure")
        .groupBy("product_id", "category_id", "elasticity")
        .agg(
            *exprs(
                "sum(lines) AS lines",
                "sum(lines * x) AS lines_x",
                "max(x) - min(x) AS x_range",
                "sum(lines) / sum(exposure) AS level",
                "sum(exposure * x) / sum(exposure) AS mean_x",
                "sum(exposure * x * x) / sum(exposure) AS mean_xx",
            )
        )
        .selectExpr(
            "*",
            "lines_x - lines * mean_x AS pull",
            "lines * (mean_xx - mean_x * mean_x) AS information",
        )
    )


def _newton_step(derivatives: DataFrame) -> DataFrame:
    """Solve the quadratic approximation exactly: aggregate up to the shop level, then propagate estimates down."""
    prior = PRIOR_PRECISION
    shrinkage = f"{prior} / (information + {prior})"
    parent_aggs = exprs(
        f"sum(aim * {shrinkage}) AS aim",
        f"sum(information * {shrinkage}) AS information",
    )

    def shrink_toward(prior_mean: str) -> str:
        return f"(aim + {prior} * {prior_mean}) / (information + {prior})"

    by_product = derivatives.selectExpr("*", "pull + information * elasticity AS aim")
    by_category = by_product.groupBy("category_id").agg(*parent_aggs)
    shop_estimate = (
        by_category.agg(*parent_aggs).selectExpr(shrink_toward("0")).scalar()
    )
    category_estimate = f"{shrink_toward('in_shop')} AS in_category"
    by_category = by_category.withColumn("in_shop", shop_estimate).selectExpr(
        "category_id", category_estimate
    )
    full_step = f"{shrink_toward('in_category')} - elasticity AS full_step"
    # The curvature changes faster for products with a wider price range, so their steps are damped more.
    step = "coalesce(try_divide(sign(full_step) * log1p(abs(full_step) * x_range), x_range), full_step) AS step"
    with_steps = skew_join(by_product, by_category, "category_id").selectExpr(
        "*", full_step, step
    )
    return with_steps.selectExpr(
        "product_id", "category_id", "elasticity + step AS elasticity", "step", "level"
    )


def held_out_gain(periods: DataFrame, products: DataFrame) -> float | None:
    """Return the model's log-likelihood gain on held-out periods over a per-product constant-rate baseline."""
    training = periods.filter("NOT held_out")
    baseline = (
        training.groupBy("product_id")
        .agg(*exprs("sum(lines) / sum(days) AS constant"))
        .filter("constant > 0")
    )
    rates = fit_demand(training, products).join(baseline, "product_id")
    holdout = skew_join(periods.filter("held_out"), rates, "product_id")
    gain_sql = "sum(lines * ln(rate / constant) - days * (rate - constant))"
    return (
        holdout.selectExpr("*", "level * pow(price, elasticity) AS rate")
        .selectExpr(gain_sql)
        .first()[0]
    )


def optimize_prices(
    products: DataFrame, model: DataFrame, periods: DataFrame, order_details: DataFrame
) -> DataFrame:
    """Find the price that maximises each product's expected profit, and classify the result in `finding`.

    Up to the highest observed price, demand has the fitted elasticity e, and profit peaks at cost * e / (1 + e) if at
    all. Above it, elasticity is assumed to grow in proportion to price, which puts the peak at cost + highest / -e.
    The finding is `optimum` if the peak is within the observed price range, and `untried_optimum` if it is
    extrapolated. A product keeps its price if it has `no_sales`, or `no_optimum` because its demand is flat or its
    profit rises as the price approaches zero. The suggested price is never below cost.
    """
    price_ranges = periods.groupBy("product_id").agg(
        *exprs("min(price) AS lowest", "max(price) AS highest")
    )
    line_sizes = (
        order_details.filter("quantity > 0")
        .groupBy("product_id")
        .agg(*exprs("avg(quantity) AS line_size"))
    )
    peak = f"""CASE WHEN level = 0 OR elasticity > {INELASTIC_THRESHOLD} THEN NULL
                    WHEN shipping_price - highest / elasticity >= highest THEN shipping_price - highest / elasticity
                    WHEN shipping_price > 0 THEN shipping_price * elasticity / (1 + elasticity) END AS peak"""
    finding = """CASE WHEN coalesce(level, 0) = 0 THEN 'no_sales' WHEN peak IS NULL THEN 'no_optimum'
                      WHEN peak BETWEEN lowest AND highest THEN 'optimum' ELSE 'untried_optimum' END AS finding"""
    suggested_price = (
        f"least(greatest(coalesce(peak, selling_price), shipping_price), {_MAX_PRICE})"
    )

    def daily_profit_sql(price: str) -> str:
        response = f"exp(elasticity * (ln(least({price}, highest)) + greatest({price} / highest - 1, 0)))"
        return (
            f"coalesce(level * {response} * line_size, 0) * ({price} - shipping_price)"
        )

    return (
        products.join(model, "product_id", "left")
        .join(price_ranges, "product_id", "left")
        .join(line_sizes, "product_id", "left")
        .selectExpr(
            "*",
            peak,
            finding,
            f"CAST({suggested_price} AS decimal(10,2)) AS suggested_price",
        )
        .selectExpr(
            "product_id",
            "selling_price",
            "suggested_price",
            "finding",
            "elasticity",
            f"{daily_profit_sql('selling_price')} AS daily_profit_now",
            f"{daily_profit_sql('suggested_price')} AS daily_profit_suggested",
        )
    )


def price_elasticity(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the price elasticity of units ordered for each category."""
    shop = Shop(spark, data_dir)
    return category_elasticity(
        shop.orders, shop.order_details, shop.products, shop.price_history
    )


def recommend_prices(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Return each product's profit-maximising selling price and its expected daily profit.

    Writes `demand_model`, and `evaluation.json` with the model's gain over a constant rate on held-out periods.
    """
    shop = Shop(spark, data_dir)
    output = Output.for_job(
        "recommend_prices",
        shop,
        (SHOP_ORDERS, ORDER_DETAILS, PRODUCTS, PRICE_HISTORY),
        out_dir,
    )
    periods = materialize(
        sales_by_period(
            shop.orders, shop.order_details, shop.products, shop.price_history
        )
    )
    model, gain = run_concurrently(
        spark,
        lambda: output.publish("demand_model", fit_demand(periods, shop.products)),
        lambda: held_out_gain(periods, shop.products),
    )
    log.info("log-likelihood gained over a constant rate on held-out periods: %s", gain)
    output.publish_figures("evaluation", held_out_gain=gain)
    return optimize_prices(shop.products, model, periods, shop.order_details)
