"""Replay all four feeds on one timeline, validating each write against the state left by earlier writes.

Rows are never deleted, so a write's parent exists if and only if it was already stored or was inserted at an
earlier step. Events therefore get a global step number, each inserted row is tagged with its step, and the
tables are processed in dependency order, parents first, with the same set-based operators as the individual feeds.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse import schema
from tillhouse.changes import intake
from tillhouse.changes.addresses import VERSIONED_COLUMNS, apply_changes
from tillhouse.changes.products import (
    apply_assignments,
    latest_assignments,
    superseded_prices,
)
from tillhouse.concurrency import run_concurrently, map_concurrently
from tillhouse.functions import exprs
from tillhouse.functions.times import TimeLike, time_sql
from tillhouse.imports import loading
from tillhouse.imports.parsing import OTHER_TARGET, check_rows
from tillhouse.operators.balance import skew_join
from tillhouse.operators.chains import resolve_chain_ends
from tillhouse.operators.constraints import with_parent_lookup
from tillhouse.operators.ordered import Max, with_running_aggregates, with_row_number
from tillhouse.operators.ranking import top_per_group
from tillhouse.operators.writes import insert
from tillhouse.schema import Feed, Table
from tillhouse.sources.scratch import materialize


class ReplayResult(NamedTuple):
    """The ten tables keyed by name, and the rejected writes with `feed`, `seq`, `target_table` and `reason`."""

    tables: dict[str, DataFrame]
    refused: DataFrame


def replay(
    stored: Mapping[Table, DataFrame],
    feeds: Mapping[Feed, DataFrame],
    as_of: TimeLike | None = None,
) -> ReplayResult:
    """Apply the writes received up to `as_of` to the stored tables, or all writes if `as_of` is None."""
    return _ReplayRunner(stored, feeds, assign_timeline_steps(feeds, as_of)).run()


def assign_timeline_steps(
    feeds: Mapping[Feed, DataFrame], as_of: TimeLike | None = None
) -> DataFrame:
    """Assign a global `step` to each event, identified by `feed`, `event` (its key) and `feed_seq`.

    Timestamps can be out of order, but a feed is always processed in `seq` order, so an event's effective time
    is the running maximum timestamp of its feed. Ties between feeds are broken by feed name.
    """
    feed_events = [
        df.selectExpr(f"'{feed.name}'", feed.key[0], "seq", feed.time_column)
        for feed, df in feeds.items()
    ]
    events = materialize(
        reduce(DataFrame.union, feed_events)
        .toDF("feed", "event", "feed_seq", "at")
        .distinct()
    )
    timeline = with_running_aggregates(
        events, ["feed"], ["feed_seq", "event"], latest=Max("at")
    ).selectExpr("feed", "event", "feed_seq", "greatest(at, latest) AS taken_at")
    if as_of is not None:
        timeline = timeline.filter(f"taken_at <= {time_sql(as_of)}")
    return materialize(
        with_row_number(
            materialize(timeline), ["taken_at", "feed", "feed_seq", "event"], "step"
        )
    )


class _ReplayRunner:
    """Runs a single replay. Within this class, `seq` always means the step on the global timeline."""

    def __init__(
        self,
        stored: Mapping[Table, DataFrame],
        feeds: Mapping[Feed, DataFrame],
        steps: DataFrame,
    ):
        self.spark = steps.sparkSession
        self.stored = stored
        self.feeds = feeds
        self.steps = steps
        self.checked = materialize(check_rows(self._taken(schema.IMPORT_ROWS)))
        self.admitted: dict[Table, DataFrame] = {}
        self.imported: dict[Table, DataFrame] = {}

    def run(self) -> ReplayResult:
        run_concurrently(
            self.spark,
            lambda: self._admit(schema.CUSTOMERS),
            lambda: self._admit(schema.CHARACTERISTIC_VALUES),
            self._admit_catalog,
        )
        requests, updates, changes, *_ = run_concurrently(
            self.spark,
            self._settle_orders,
            lambda: self._check_parent(schema.PRODUCT_UPDATES, schema.PRODUCTS),
            lambda: self._check_parent(schema.ADDRESS_CHANGES, schema.CUSTOMERS),
            self._admit_addresses,
            lambda: map_concurrently(
                self.spark,
                self._admit,
                (schema.CATEGORY_CHARACTERISTICS, schema.PRICE_HISTORY),
            ),
        )
        validated_dfs = [
            self.checked.filter(f"target_table = '{OTHER_TARGET}'"),
            *self.admitted.values(),
            requests.withColumn("target_table", lit(schema.SHOP_ORDERS.name)),
            updates.withColumn("target_table", lit(schema.PRODUCTS.name)),
            changes.withColumn("target_table", lit(schema.ADDRESSES.name)),
        ]
        outcomes = reduce(
            DataFrame.union,
            (df.select("seq", "target_table", "reason") for df in validated_dfs),
        )
        return ReplayResult(
            self._tables(
                requests, loading.accepted_rows(updates), loading.accepted_rows(changes)
            ),
            self._with_feed_seq(outcomes.filter("reason IS NOT NULL")),
        )

    def _taken(self, feed: Feed) -> DataFrame:
        """Return a feed's deduplicated events that are on the timeline, with `seq` set to the global step."""
        events = self.feeds[feed]
        feed_steps = self.steps.filter(f"feed = '{feed.name}'")
        numbered = events.dropDuplicates(list(feed.key)).join(
            feed_steps, expr(f"{feed.key[0]} = event")
        )
        return numbered.withColumn("seq", col("step")).select(*events.columns)

    def _with_feed_seq(self, df: DataFrame) -> DataFrame:
        """Add each row's source `feed` and restore its original per-feed `seq`."""
        step_lookup = self.steps.selectExpr("step AS seq", "feed", "feed_seq")
        return df.join(step_lookup, "seq").selectExpr(
            "feed", "feed_seq AS seq", *df.drop("seq").columns
        )

    def _dated(self, table: Table) -> DataFrame:
        """Union a table's stored and imported rows. Imported rows carry their insertion step in `since`."""
        inserted = self.imported[table].withColumnRenamed("seq", "since")
        return self.stored[table].unionByName(inserted, allowMissingColumns=True)

    def _admit(self, table: Table, reserved_keys: DataFrame | None = None) -> None:
        """Validate a table's import rows. `reserved_keys` holds the keys in use and defaults to the stored rows."""
        existing = self.stored[table] if reserved_keys is None else reserved_keys
        self._record(
            table,
            loading.validate_constraints(self.checked, table, existing, self._dated),
            existing,
        )

    def _record(self, table: Table, validated: DataFrame, existing: DataFrame) -> None:
        self.admitted[table] = validated
        self.imported[table] = loading.rows_to_insert(validated, table, existing)

    def _admit_catalog(self) -> None:
        table = schema.CATEGORIES
        stored = self.stored[schema.CATEGORIES]
        self._record(
            table,
            _validate_categories_in_order(
                loading.select_table_rows(self.checked, table), stored
            ),
            stored,
        )
        self._admit(schema.PRODUCTS)

    def _admit_addresses(self) -> None:
        """Validate address imports, assigning ids above all ids in the feed so that later changes cannot collide."""
        changes = self.feeds[schema.ADDRESS_CHANGES]
        stored = self.stored[schema.ADDRESSES]
        self._admit(
            schema.ADDRESSES,
            stored.select("address_id").union(changes.select("address_id")),
        )

    def _check_parent(self, feed: Feed, parent: Table) -> DataFrame:
        (key,) = parent.key
        flagged = with_parent_lookup(
            self._taken(feed), key, self._dated(parent), key, "found"
        )
        return materialize(
            flagged.selectExpr(
                "* EXCEPT (found)", "if(found, NULL, 'orphan') AS reason"
            )
        )

    def _settle_orders(self) -> DataFrame:
        """Validate the order requests, then the imports into the three tables that orders also write to."""
        parents = map(
            self._dated,
            (schema.CUSTOMERS, schema.PRODUCTS, schema.CHARACTERISTIC_VALUES),
        )
        requests = materialize(
            intake.validate_orders(self._taken(schema.ORDER_REQUESTS), *parents)
        )
        accepted = intake.accepted_requests(requests)
        run_concurrently(
            self.spark,
            lambda: self._admit_orders(accepted),
            lambda: self._admit_product_links(accepted),
        )
        return requests

    def _admit_orders(self, accepted: DataFrame) -> None:
        new_order_ids = accepted.selectExpr("order_id", "seq AS since")
        reserved_keys = self.stored[schema.SHOP_ORDERS].unionByName(
            new_order_ids, allowMissingColumns=True
        )
        self._admit(schema.SHOP_ORDERS, reserved_keys)
        parents = {
            schema.SHOP_ORDERS: self._dated(schema.SHOP_ORDERS).unionByName(
                new_order_ids, allowMissingColumns=True
            ),
            schema.PRODUCTS: self._dated(schema.PRODUCTS),
        }
        table = schema.ORDER_DETAILS
        stored = self.stored[schema.ORDER_DETAILS]
        self._record(
            table,
            loading.validate_constraints(
                self.checked, table, stored, parents.__getitem__
            ),
            stored,
        )

    def _admit_product_links(self, accepted: DataFrame) -> None:
        table = schema.PRODUCT_CHARACTERISTICS
        stored = self.stored[schema.PRODUCT_CHARACTERISTICS]
        order_links = (
            intake.explode_basket_entries(accepted, "seq")
            .groupBy(*table.key)
            .agg(expr("min(seq) AS ordered_at"))
        )
        df = loading.validate_constraints(
            self.checked, table, stored, self._dated
        ).join(order_links, intake.LINK_KEY, "left")
        self._record(
            table,
            materialize(loading.reject(df, expr("ordered_at < seq"), "duplicate")),
            stored,
        )

    def _tables(
        self, requests: DataFrame, updates: DataFrame, changes: DataFrame
    ) -> dict[str, DataFrame]:
        imported = self.imported
        tables = {
            table: loading.append_loaded_rows(self.stored[table], df, table)
            for table, df in imported.items()
            if table not in (schema.ADDRESSES, schema.PRICE_HISTORY)
        }
        new_price_history = superseded_prices(
            tables[schema.PRODUCTS], updates
        ).unionByName(
            imported[schema.PRICE_HISTORY].select(*schema.PRICE_HISTORY.columns)
        )
        tables[schema.PRICE_HISTORY] = self.stored[schema.PRICE_HISTORY]
        inserts = {
            schema.PRICE_HISTORY: self._with_feed_seq(new_price_history),
            schema.SHOP_ORDERS: intake.order_headers(requests),
            schema.ORDER_DETAILS: intake.order_lines(requests),
            schema.PRODUCT_CHARACTERISTICS: intake.new_links(
                requests, tables[schema.PRODUCT_CHARACTERISTICS]
            ),
        }
        tables |= {
            table: insert(tables[table], df, table) for table, df in inserts.items()
        }
        tables[schema.PRODUCTS] = apply_assignments(
            tables[schema.PRODUCTS], latest_assignments(updates)
        )
        tables[schema.CATEGORIES] = loading.merge_category_links(
            tables[schema.CATEGORIES], imported[schema.CATEGORY_CHARACTERISTICS]
        )
        tables[schema.ADDRESSES] = apply_changes(
            self.stored[schema.ADDRESSES],
            changes.select(*VERSIONED_COLUMNS).union(
                imported[schema.ADDRESSES].select(*VERSIONED_COLUMNS)
            ),
        )
        return {
            name: tables[table].select(*table.columns)
            for name, table in schema.TABLES.items()
        }


def _validate_categories_in_order(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Validate category inserts, requiring each parent to exist already. A rejected insert may be retried.

    A row is an orphan if no remaining insert of its parent precedes it. Removing it cascades, at any depth, to
    rows that depend only on it. Once no orphans are left, the first remaining insert of each id is accepted.
    """
    candidates = loading.accepted_rows(inserts).join(stored, "category_id", "anti")
    remaining = with_parent_lookup(
        candidates, "parent_id", stored, "category_id", "found"
    ).selectExpr(
        "seq",
        "category_id",
        "if(found OR parent_id = category_id, NULL, parent_id) AS needs",
    )
    while True:
        earliest_inserts = (
            top_per_group(remaining, ["category_id"], "seq", 2, "attempt")
            .groupBy(expr("category_id AS needs"))
            .agg(
                *exprs("min(seq) AS first", "max(if(attempt = 2, seq, NULL)) AS second")
            )
        )
        dependencies = materialize(
            skew_join(remaining, earliest_inserts, "needs", "left").selectExpr(
                *remaining.columns,
                "needs IS NOT NULL AND coalesce(first > seq, true) AS stranded",
                "if(first < seq AND coalesce(second > seq, true), first, NULL) AS only_support",
            )
        )
        orphans = dependencies.filter("stranded").selectExpr("seq AS stranded_seq")
        if orphans.isEmpty():
            break
        chain_ends = resolve_chain_ends(
            dependencies.filter("only_support IS NOT NULL"), "seq", "only_support"
        )
        retained = dependencies.join(chain_ends, "seq", "left").join(
            orphans, expr("coalesce(end_node, seq) = stranded_seq"), "anti"
        )
        remaining = retained.select(*remaining.columns)

    new_categories = dependencies.groupBy("category_id").agg(expr("min(seq) AS since"))
    existing = stored.select("category_id").unionByName(
        new_categories, allowMissingColumns=True
    )
    flagged = with_parent_lookup(
        inserts, "category_id", existing, "category_id", "taken"
    )
    flagged = with_parent_lookup(flagged, "seq", dependencies, "seq", "stands")
    validated = loading.reject(
        loading.reject(flagged, col("taken"), "duplicate"), expr("NOT stands"), "orphan"
    )
    return materialize(validated.select(*inserts.columns))
