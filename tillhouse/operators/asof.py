"""As-of joins: enrich each row with aggregates of the events before or after its timestamp."""

from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame

from tillhouse.operators.ordered import MergeableAggregate, with_running_aggregates
from tillhouse.sources.scratch import materialize

Comparison = Literal["<", "<=", ">", ">="]

# Sort position of an event relative to a probe row with the same timestamp. Probe rows sort at 0.
_EVENT_TIE_ORDER = {"<": 1, "<=": -1, ">": -1, ">=": 1}


def join_as_of(
    probes: DataFrame,
    events: DataFrame,
    key: str,
    condition: tuple[str, Comparison, str],
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add to each probe row the aggregates of the events that share its key and satisfy `condition`.

    `condition` is (event time, comparison, probe time), for example `("changed_at", "<=", "order_date")`.

    A range join would compare every probe of a key with every event of that key. Instead both sides are
    unioned into one timeline and scanned once, so the work grows with their combined row count.
    """
    event_time, comparison, probe_time = condition
    timeline = probes.selectExpr(
        "*", f"{probe_time} AS _time", "0 AS _side"
    ).unionByName(
        events.selectExpr(
            key,
            f"{event_time} AS _time",
            f"{_EVENT_TIE_ORDER[comparison]} AS _side",
            *(
                f"{aggregate.value} AS _{name}"
                for name, aggregate in aggregates.items()
            ),
        ),
        allowMissingColumns=True,
    )
    # The hash allows rows with the same key and timestamp to be split across slices.
    tie_break = f"hash({', '.join(timeline.columns)})"
    aggregated = with_running_aggregates(
        materialize(timeline),
        [key],
        ["_time", "_side", tie_break],
        descending=comparison.startswith(">"),
        **{
            name: replace(aggregate, value=f"_{name}")
            for name, aggregate in aggregates.items()
        },
    )
    return aggregated.filter("_side = 0").select(*probes.columns, *aggregates)
