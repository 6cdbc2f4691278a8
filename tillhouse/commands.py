"""Registry of all jobs and reports that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillhouse.audits import queries as audits
from tillhouse.models import (
    demand,
    filing,
    matching,
    offers,
    pricing,
    risk,
    segments,
    similarity,
)
from tillhouse.plans import (
    addresses,
    exports,
    loads,
    migration,
    orders,
    previews,
    product_totals,
    products,
    retention,
    shop_batch,
    updates,
)
from tillhouse.reports import queries as reports
from tillhouse.streaming import addresses as address_streams
from tillhouse.streaming import imports as import_streams
from tillhouse.streaming import orders as order_streams
from tillhouse.streaming import pricing as pricing_streams
from tillhouse.streaming import products as product_streams
from tillhouse.streaming import reports as report_streams

Command = Callable[..., DataFrame]

_JOB_MODULES = (
    shop_batch,
    updates,
    retention,
    orders,
    addresses,
    products,
    product_totals,
    loads,
    exports,
    migration,
)
_STREAM_MODULES = (
    order_streams,
    address_streams,
    product_streams,
    pricing_streams,
    import_streams,
    report_streams,
)
_MODEL_MODULES = (similarity, offers, segments, demand, risk, pricing, filing, matching)


def discover_commands(module: ModuleType) -> dict[str, Command]:
    """Return the module's public functions whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


COMMANDS = {
    name: command
    for module in (
        *_JOB_MODULES,
        previews,
        reports,
        audits,
        *_STREAM_MODULES,
        *_MODEL_MODULES,
    )
    for name, command in discover_commands(module).items()
}
