"""Track the bulk changes applied to a data directory, so that rerunning one on its own output is a no-op."""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillhouse.schema import Field, Kind, Table
from tillhouse.sources.tables import Shop

LOGGED_CHANGES = Table(
    "logged_changes", (Field("parameters", Kind.TEXT),), key=("parameters",)
)


def is_change_logged(shop: Shop, parameters: Mapping[str, object]) -> bool:
    """Return whether a change with these exact parameters has already been applied to the input."""
    if not shop.locate(LOGGED_CHANGES):
        return False
    return (
        not shop.read(LOGGED_CHANGES)
        .intersect(_build_log_entry(shop, parameters))
        .isEmpty()
    )


def append_change(shop: Shop, parameters: Mapping[str, object]) -> dict[str, DataFrame]:
    """Return the log with this change appended, to be published alongside the updated tables."""
    return {
        LOGGED_CHANGES.name: shop.read_optional(LOGGED_CHANGES)
        .union(_build_log_entry(shop, parameters))
        .distinct()
    }


def _build_log_entry(shop: Shop, parameters: Mapping[str, object]) -> DataFrame:
    return shop.spark.sql(
        "SELECT :text AS parameters", {"text": json.dumps(parameters, default=str)}
    )
