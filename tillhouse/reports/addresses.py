"""Reports on each customer's primary address history.

`seq` determines a change's precedence and `changed_at` its effective time. The two orderings may differ.
"""

from pyspark.sql import DataFrame

from tillhouse.operators.asof import join_as_of
from tillhouse.operators.ordered import Max, Min, with_running_aggregates
from tillhouse.sources.scratch import materialize

_ADDRESS_COLUMNS = ("address_id", "city", "country", "zipcode")


def _primary_address_changes(address_changes: DataFrame) -> DataFrame:
    """Return changes that mark an address as primary, with the time each is first overwritten as `rewritten_at`."""
    changes = address_changes.select(
        "seq", "changed_at", "customer_id", "is_primary", *_ADDRESS_COLUMNS
    ).distinct()
    return with_running_aggregates(
        materialize(changes),
        ["address_id"],
        ["seq"],
        descending=True,
        rewritten_at=Min("changed_at"),
    ).filter("is_primary")


def primary_address_periods(address_changes: DataFrame) -> DataFrame:
    """Return primary address validity periods. Each ends when the address is overwritten or another becomes primary."""
    primary_changes = materialize(_primary_address_changes(address_changes))
    return (
        with_running_aggregates(
            primary_changes,
            ["customer_id"],
            ["seq"],
            descending=True,
            replaced_at=Min("changed_at"),
        )
        .selectExpr(
            "seq",
            "customer_id",
            "address_id",
            "city",
            "country",
            "changed_at AS valid_from",
            "least(rewritten_at, replaced_at) AS valid_to",
        )
        .filter("valid_to IS NULL OR valid_to > valid_from")
    )


def order_primary_address(orders: DataFrame, address_changes: DataFrame) -> DataFrame:
    """Return each order with its customer's primary address as of the order date, or nulls if there was none."""
    joined = join_as_of(
        orders.select("order_id", "customer_id", "order_date"),
        _primary_address_changes(address_changes),
        "customer_id",
        ("changed_at", "<=", "order_date"),
        claim=Max(f"struct(seq, rewritten_at, {', '.join(_ADDRESS_COLUMNS)})"),
    )
    address_exprs = (
        f"if(claim.rewritten_at <= order_date, NULL, claim.{name}) AS {name}"
        for name in _ADDRESS_COLUMNS
    )
    return joined.selectExpr("order_id", "customer_id", *address_exprs)
