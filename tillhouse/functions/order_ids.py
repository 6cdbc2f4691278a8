"""Deterministic order ids derived from the request id, stable across task retries and reruns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace


def order_id_for(request_id: str) -> Column:
    """Build a version 8 UUID from 14 hash digits and all 16 hex digits of the request id.

    The embedded id guarantees uniqueness, the hash prefix gives a uniform distribution, and the
    version prevents collisions with the random (version 4) order ids generated by the shop.
    """
    hex_digits = expr(
        f"concat(left(md5(string({request_id})), 14), lpad(lower(hex({request_id})), 16, '0'))"
    )
    return regexp_replace(
        hex_digits, "(.{8})(.{4})(.{3})(.{3})(.{12})", "$1-$2-8$3-8$4-$5"
    )


def is_generated_order_id(order_id: str) -> Column:
    """Check whether an order id has the UUID version used by `order_id_for`."""
    return expr(f"substr({order_id}, 15, 1) = '8'")
