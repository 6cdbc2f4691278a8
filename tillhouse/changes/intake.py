"""Order intake: accept or reject each request as a whole, then derive the rows to write for the accepted ones.

`validate_orders` gives each request a rejection `reason`, which is null if it is accepted. The downstream
functions consume its result, so materialize it when calling more than one of them.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import exprs
from tillhouse.functions.order_ids import order_id_for
from tillhouse.operators.constraints import with_parent_lookup
from tillhouse.operators.first_come import resolve_claims
from tillhouse.schema import ORDER_REQUESTS, RECEIVED
from tillhouse.sources.scratch import materialize

OnBlocked = Literal["reject", "flag"]

LINK_KEY = ["product_id", "characteristic_id"]

# Messages returned to the caller when an order is rejected.
BLOCKED_MESSAGE = "This customer is blocked and can not make an order"
ERROR_PREFIX = "An error occurred while registering the order."

_REJECTION_MESSAGES = {
    "unknown_customer": "The customer does not exist",
    "null_line_field": "A product, quantity or characteristic is missing",
    "unknown_product": "The product does not exist",
    "unknown_characteristic": "The characteristic does not exist",
    "duplicate_link": "A product is already linked to the characteristic",
}


def screen_blocked_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Deduplicate requests and add `customer_known` and `was_blocked`. A null `is_blocked` means not blocked."""
    return _with_customer_flags(requests.dropDuplicates(["request_id"]), customers)


def _with_customer_flags(requests: DataFrame, customers: DataFrame) -> DataFrame:
    flagged = with_parent_lookup(
        requests,
        "customer_id",
        customers,
        "customer_id",
        "customer_known",
        ["is_blocked"],
    )
    return flagged.selectExpr(
        "* EXCEPT (is_blocked)", "customer_known AND is_blocked <=> true AS was_blocked"
    )


def explode_basket_entries(requests: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per basket entry, with `keep_columns`, a 1-based `line_number` and the entry's fields."""
    return requests.selectExpr(
        *keep_columns, "posexplode(basket) AS (place, entry)"
    ).selectExpr(*keep_columns, "place + 1 AS line_number", "entry.*")


def validate_orders(
    requests: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    characteristics: DataFrame,
    on_blocked: OnBlocked = "reject",
) -> DataFrame:
    """Deduplicate and validate requests, adding `was_blocked`, the rejection `reason` and the failing `line_number`.

    The reason is the first match among `blocked_customer`, `unknown_customer`, `null_line_field`,
    `unknown_product` and `unknown_characteristic`. With `on_blocked="flag"` a blocked customer may order.
    Empty baskets, repeated products and non-positive quantities are valid.
    """
    if on_blocked not in ("reject", "flag"):
        raise ValueError(f"on_blocked must be 'reject' or 'flag', not {on_blocked!r}")
    blocked_sql = "was_blocked" if on_blocked == "reject" else "false"
    # Both sides are already partitioned by request_id, so this join does not shuffle the baskets again.
    checked = requests.dropDuplicates(["request_id"]).join(
        _first_entry_errors(requests, products, characteristics), "request_id", "left"
    )
    return _with_customer_flags(checked, customers).selectExpr(
        *ORDER_REQUESTS.columns,
        "was_blocked",
        f"""CASE WHEN {blocked_sql} THEN 'blocked_customer'
                 WHEN NOT customer_known THEN 'unknown_customer'
                 ELSE elt(int(fault >> 32), 'null_line_field', 'unknown_product', 'unknown_characteristic')
            END AS reason""",
        f"if(customer_known AND NOT {blocked_sql}, int(fault & 2147483647), NULL) AS line_number",
    )


def _first_entry_errors(
    requests: DataFrame, products: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Return, per invalid basket, the rank of its highest-priority error and the first line with that error.

    Both are packed into the bigint `fault` so that `min` uses a hash aggregate; a struct would need a sort aggregate.
    """
    entries = explode_basket_entries(requests, "request_id", "seq")
    entries = with_parent_lookup(
        entries, "product_id", products, "product_id", "product_known"
    )
    entries = with_parent_lookup(
        entries,
        "characteristic_id",
        characteristics,
        "characteristic_id",
        "value_known",
    )
    rank = """CASE WHEN product_id IS NULL OR quantity IS NULL OR characteristic_id IS NULL THEN 1
                   WHEN NOT product_known THEN 2
                   WHEN NOT value_known THEN 3 END"""
    return (
        entries.selectExpr("request_id", f"{rank} AS rank", "line_number")
        .filter("rank IS NOT NULL")
        .groupBy("request_id")
        .agg(expr("min(bigint(rank) << 32 | line_number) AS fault"))
    )


def reject_duplicate_links(validated: DataFrame, links: DataFrame) -> DataFrame:
    """Reject requests that would duplicate a product-characteristic link, with reason `duplicate_link`.

    A pair is a duplicate if it repeats in the basket, exists in `links`, or belongs to an earlier accepted request.
    The result is the same as processing the requests sequentially, ordered by `seq` and then `request_id`.
    """
    order_by = ["seq", "request_id"]
    link_keys_sql = "transform(basket, entry -> concat(entry.product_id, ',', entry.characteristic_id))"
    candidates = accepted_requests(validated).filter(
        f"size(array_distinct({link_keys_sql})) = size(basket)"
    )
    claims = explode_basket_entries(candidates, *order_by).select(*order_by, *LINK_KEY)
    conflicting_ids = claims.join(links, LINK_KEY, "semi").select("request_id")
    accepted = resolve_claims(
        materialize(claims.join(conflicting_ids, "request_id", "anti")),
        order_by,
        LINK_KEY,
    )
    reason_sql = (
        "coalesce(reason, if(size(basket) > 0 AND won IS NULL, 'duplicate_link', NULL))"
    )
    return (
        validated.join(
            accepted.selectExpr("request_id", "true AS won"), "request_id", "left"
        )
        .withColumn("reason", expr(reason_sql))
        .drop("won")
    )


def accepted_requests(validated: DataFrame) -> DataFrame:
    """Return the accepted requests with their derived `order_id`."""
    return validated.filter("reason IS NULL").withColumn(
        "order_id", order_id_for("request_id")
    )


def order_headers(validated: DataFrame) -> DataFrame:
    """Return one order header per accepted request, dated by `requested_at`. Empty baskets get a header too."""
    return accepted_requests(validated).selectExpr(
        "request_id",
        "order_id",
        "customer_id",
        "requested_at AS order_date",
        f"'{RECEIVED}' AS order_status",
    )


def order_lines(validated: DataFrame) -> DataFrame:
    """Return one order line per basket entry of each accepted request. Repeated products are not merged."""
    return explode_basket_entries(
        accepted_requests(validated), "request_id", "order_id"
    ).select("request_id", "line_number", "order_id", "product_id", "quantity")


def new_links(validated: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links in accepted requests that are not in `links`, each with its first request and request count."""
    entries = explode_basket_entries(
        validated.filter("reason IS NULL"), "seq", "request_id"
    )
    return (
        entries.select(*LINK_KEY, "seq", "request_id")
        .distinct()
        .groupBy(*LINK_KEY)
        .agg(
            *exprs(
                "min(struct(seq, request_id)).request_id AS first_request_id",
                "count(*) AS request_count",
            )
        )
        .join(links, LINK_KEY, "anti")
    )


def order_rejections(validated: DataFrame) -> DataFrame:
    """Return each rejected request with its reason, failing line number and the message for the caller."""
    when_clauses = " ".join(
        f"WHEN '{reason}' THEN '{message}'"
        for reason, message in _REJECTION_MESSAGES.items()
    )
    location_sql = "coalesce(concat(' (basket entry ', line_number, ')'), '')"
    error_sql = f"concat('{ERROR_PREFIX} ', CASE reason {when_clauses} END, {location_sql}, '.')"
    return validated.filter("reason IS NOT NULL").selectExpr(
        "request_id",
        "customer_id",
        "reason",
        "line_number",
        f"if(reason = 'blocked_customer', '{BLOCKED_MESSAGE}', {error_sql}) AS message",
    )
