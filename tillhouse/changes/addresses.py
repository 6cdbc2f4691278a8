"""Address table maintenance: a new primary address demotes the customer's previous one.

A change with `is_primary` true is a *primary claim*. An address is primary if and only if its latest change is
its customer's latest claim. Claims are computed over all changes, including superseded ones,
so that unsetting or reassigning a primary address does not restore an earlier one.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct

from tillhouse.operators.balance import filter_by_keys, skew_join
from tillhouse.operators.ranking import latest_per_key
from tillhouse.schema import ADDRESSES, Field, Kind, Table
from tillhouse.sources.tables import Shop

VERSIONED_COLUMNS = [*ADDRESSES.columns, "seq"]
# Whether a row is a primary claim. Expects the previous version of the row in the `old` struct.
BECAME_PRIMARY = (
    "is_primary AND NOT (old.is_primary <=> true AND old.customer_id <=> customer_id)"
)

ADDRESS_VERSIONS = Table(
    "address_versions",
    (
        Field("address_id", Kind.ID),
        Field("seq", Kind.ID, nullable=True),
        Field("imported", Kind.FLAG),
    ),
    key=("address_id",),
)
PRIMARY_CLAIMS = Table(
    "primary_claims",
    (Field("customer_id", Kind.ID), Field("seq", Kind.ID, nullable=True)),
    key=("customer_id",),
)


def latest_primary_claims(changes: DataFrame) -> DataFrame:
    """Return, per customer, the `seq` of the latest change that made one of their addresses primary."""
    return (
        changes.filter("is_primary").groupBy("customer_id").agg(expr("max(seq) AS seq"))
    )


def demote_superseded(df: DataFrame, claims: DataFrame) -> DataFrame:
    """Set `is_primary` to false on primary rows whose `seq` is not in `claims`. Null flags stay null."""
    # Join on seq, which is unique, to avoid skew from customers with many addresses.
    flagged = df.join(claims.selectExpr("seq", "true AS holds"), "seq", "left")
    return flagged.withColumn(
        "is_primary", expr("if(is_primary, holds IS NOT NULL, is_primary)")
    ).select(*df.columns)


def versioned_addresses(changes: DataFrame) -> DataFrame:
    """Build the address table from `changes`, keeping the `seq` of each row's latest write."""
    latest = latest_per_key(changes.select(*VERSIONED_COLUMNS), ["address_id"], "seq")
    return demote_superseded(latest, latest_primary_claims(changes))


def single_primary_address(changes: DataFrame) -> DataFrame:
    """Build the address table from `changes`, with at most one primary address per customer."""
    return versioned_addresses(changes).drop("seq")


def select_affected_rows(
    changes: DataFrame, addresses: DataFrame, claims: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the stored addresses that `merge_changes` may update or demote, and the stored claims it needs."""
    new_claims = changes.filter("is_primary")
    demotion_candidates = filter_by_keys(
        addresses.filter("is_primary"), new_claims, "customer_id"
    )
    affected_ids = changes.select("address_id").union(
        demotion_candidates.select("address_id")
    )
    return filter_by_keys(addresses, affected_ids, "address_id"), filter_by_keys(
        claims, new_claims, "customer_id"
    )


def merge_changes(
    addresses: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the upserts that merge `changes` into a versioned address table, given its `latest_primary_claims`.

    `action` is `insert`, `update`, `demote`, or `touch` when only `seq` advances; `was_primary` is the previous
    flag. Late and duplicate changes are allowed. The merge is idempotent: reapplying changes returns no rows.
    """
    effective_claims = (
        latest_primary_claims(changes)
        .join(
            claims.selectExpr("customer_id", "seq AS stored_seq"), "customer_id", "left"
        )
        .selectExpr("customer_id", "greatest(seq, stored_seq) AS seq")
    )
    latest = latest_per_key(changes.select(*VERSIONED_COLUMNS), ["address_id"], "seq")
    row_struct = f"struct({', '.join(ADDRESSES.columns)})"
    upserts = (
        demote_superseded(latest, effective_claims)
        .join(
            addresses.selectExpr(
                "address_id", "seq AS old_seq", f"{row_struct} AS old"
            ),
            "address_id",
            "left",
        )
        .filter("old_seq IS NULL OR old_seq < seq")
        .selectExpr(
            *VERSIONED_COLUMNS,
            f"CASE WHEN old IS NULL THEN 'insert' WHEN old = {row_struct} THEN 'touch' ELSE 'update' END AS action",
            "old.is_primary AS was_primary",
        )
    )
    incoming_versions = (
        changes.groupBy("address_id").agg(expr("max(seq)")).toDF("new_id", "new_seq")
    )
    demoted = (
        addresses.filter("is_primary")
        .join(effective_claims.toDF("customer_id", "claim_seq"), "customer_id")
        .filter("claim_seq > seq")
        .join(incoming_versions, expr("new_id = address_id AND new_seq > seq"), "anti")
        .withColumn("is_primary", lit(False))
        .selectExpr(*VERSIONED_COLUMNS, "'demote' AS action", "true AS was_primary")
    )
    return upserts.union(demoted)


def merge_claims(claims: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each customer's latest primary claim across the stored `claims` and `changes`."""
    return (
        claims.unionByName(latest_primary_claims(changes))
        .groupBy("customer_id")
        .agg(expr("max(seq) AS seq"))
    )


def apply_upserts(addresses: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert the output of `merge_changes` into a versioned address table."""
    return addresses.join(upserts, "address_id", "anti").unionByName(
        upserts.select(*VERSIONED_COLUMNS)
    )


def apply_changes(addresses: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `changes` to an unversioned address table, treating every change as newer than the existing rows."""
    return upsert_addresses(
        addresses, single_primary_address(changes), latest_primary_claims(changes)
    )


def upsert_addresses(
    addresses: DataFrame, upserts: DataFrame, claims: DataFrame
) -> DataFrame:
    """Apply `upserts` and demote the other primary addresses of the customers in `claims`."""
    retained = (
        addresses.join(upserts, "address_id", "anti")
        .join(
            claims.selectExpr("customer_id", "true AS replaced"), "customer_id", "left"
        )
        .withColumn(
            "is_primary", expr("if(is_primary AND replaced, false, is_primary)")
        )
    )
    return retained.select(*ADDRESSES.columns).union(upserts.select(*ADDRESSES.columns))


class AddressBook(NamedTuple):
    """The address table and the metadata that later jobs need to handle late and duplicate changes.

    `versions` holds the `seq` of each address's latest write, and whether its id was assigned by an import rather than
    by the feed. `claims` holds each customer's latest claim. Every job that writes addresses publishes all three.
    """

    addresses: DataFrame
    versions: DataFrame
    claims: DataFrame

    @classmethod
    def stored(cls, shop: Shop) -> Self:
        """Read the state published by earlier jobs. It is empty before the first run."""
        return cls(
            *map(shop.read_optional, (ADDRESSES, ADDRESS_VERSIONS, PRIMARY_CLAIMS))
        )

    @classmethod
    def from_feed(cls, changes: DataFrame) -> Self:
        return cls(
            single_primary_address(changes),
            feed_versions(changes),
            latest_primary_claims(changes),
        )

    @classmethod
    def of(cls, shop: Shop) -> Self:
        """Read the stored state if it exists; otherwise build it from the shop's change feed."""
        return (
            cls.stored(shop)
            if shop.locate(ADDRESSES)
            else cls.from_feed(shop.address_changes)
        )

    def tables(self) -> dict[str, DataFrame]:
        return {
            table.name: df
            for table, df in zip((ADDRESSES, ADDRESS_VERSIONS, PRIMARY_CLAIMS), self)
        }

    def clashing(self, changes: DataFrame, how: str = "semi") -> DataFrame:
        """Return the changes whose `address_id` collides with an id assigned by an import."""
        return skew_join(changes, self.versions.filter("imported"), "address_id", how)

    def merged(self, changes: DataFrame) -> Self:
        """Merge changes, skipping id collisions. The new state is unaffected by batch boundaries or duplicates."""
        changes = self.clashing(changes, "anti")

        def drop_stale_rows(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
            stored_versions = stored.selectExpr(
                f"{key} AS known_key", "seq AS known_seq"
            )
            return df.join(
                stored_versions, expr(f"{key} = known_key AND seq <= known_seq"), "anti"
            )

        latest = latest_per_key(
            changes.select(*VERSIONED_COLUMNS), ["address_id"], "seq"
        )
        new_claims = drop_stale_rows(
            latest_primary_claims(changes), self.claims, "customer_id"
        )
        upserts = demote_superseded(
            drop_stale_rows(latest, self.versions, "address_id"), new_claims
        )
        addresses = upsert_addresses(self.addresses, upserts, new_claims)
        return self._after(addresses, changes.selectExpr("*", "false AS imported"))

    def rewritten(self, addresses: DataFrame) -> Self:
        """Return the state after a writer other than the feed has replaced the table with `addresses`.

        Those writes are ordered after every change seen so far, and before any change with a higher `seq`.
        """
        max_seq = self.versions.selectExpr("max(seq)").scalar()
        row_struct = struct(*ADDRESSES.columns)
        previous = self.addresses.select("address_id", row_struct.alias("old"))
        changed = addresses.join(previous, "address_id", "left").filter(
            ~row_struct.eqNullSafe(col("old"))
        )
        metadata_columns = {
            "seq": max_seq,
            "imported": isnull("old"),
            "is_primary": expr(BECAME_PRIMARY),
        }
        return self._after(addresses, changed.withColumns(metadata_columns))

    def _after(self, addresses: DataFrame, writes: DataFrame) -> Self:
        versions = self.versions.union(
            writes.select(*ADDRESS_VERSIONS.columns)
        ).groupBy("address_id")
        latest_versions = versions.agg(
            expr("max(seq) AS seq"), expr("max(imported) AS imported")
        )
        return AddressBook(
            addresses, latest_versions, merge_claims(self.claims, writes)
        )


def feed_versions(changes: DataFrame) -> DataFrame:
    """Return the `versions` of an address table built only from `changes`."""
    return changes.groupBy("address_id").agg(
        expr("max(seq) AS seq"), expr("false AS imported")
    )
