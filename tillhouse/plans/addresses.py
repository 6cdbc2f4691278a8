"""Jobs that build the address table from its change feed."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes import addresses
from tillhouse.defaults import SNAPSHOT_TIME
from tillhouse.functions.times import TimeLike, time_sql
from tillhouse.operators.writes import change_images
from tillhouse.schema import ADDRESS_CHANGES, ADDRESSES
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop


def single_primary_address(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Write and return the address table, where each new primary address demotes the previous one."""
    shop = Shop(spark, data_dir)
    output = Output.for_job("single_primary_address", shop, [ADDRESS_CHANGES], out_dir)
    return output.publish_all(
        addresses.AddressBook.from_feed(shop.address_changes).tables()
    )[ADDRESSES.name]


def merge_address_increment(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    since: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Merge address changes at or after `since` into the prior snapshot and return the changed rows.

    The prior snapshot is written to `before/`. Each address table is published with `primary_claims`, which
    subsequent merges need to handle late-arriving changes.
    """
    shop = Shop(spark, data_dir)
    history = shop.address_changes.filter(f"changed_at < {time_sql(since)}")
    increment = shop.address_changes.filter(f"changed_at >= {time_sql(since)}")
    output = Output.for_job(
        "merge_address_increment", shop, [ADDRESS_CHANGES], out_dir, since=since
    )

    snapshot_tables = {
        ADDRESSES.name: addresses.versioned_addresses(history),
        addresses.PRIMARY_CLAIMS.name: addresses.latest_primary_claims(history),
    }
    snapshot, claims = output.subfolder("before").publish_all(snapshot_tables).values()
    affected = addresses.select_affected_rows(increment, snapshot, claims)
    upserts = output.publish(
        "address_upserts", addresses.merge_changes(*affected, increment)
    )
    merged = addresses.apply_upserts(snapshot, upserts)
    state = addresses.AddressBook(
        merged,
        addresses.feed_versions(merged),
        addresses.merge_claims(claims, increment),
    )
    output.publish_all(state.tables())
    return upserts.filter("action != 'touch'").select(
        "address_id", "action", "customer_id", "was_primary", "is_primary"
    )


def address_change_images(
    spark: SparkSession, data_dir: DataDir, since: TimeLike = SNAPSHOT_TIME
) -> DataFrame:
    """Return the old and new values of every address that existed before `since` and now differs."""
    changes = Shop(spark, data_dir).address_changes
    before = addresses.single_primary_address(
        changes.filter(f"changed_at < {time_sql(since)}")
    )
    return change_images(
        before, addresses.single_primary_address(changes), ADDRESSES.key
    )
