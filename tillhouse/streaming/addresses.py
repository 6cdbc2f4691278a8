"""Maintain the address table from a change stream that may contain late or duplicate events."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.changes.addresses import merge_changes
from tillhouse.operators.balance import lookup_by_key
from tillhouse.operators.ranking import latest_per_key
from tillhouse.schema import ADDRESS_CHANGES, ADDRESSES
from tillhouse.sources.batches import BatchTable, append_all
from tillhouse.sources.output import Output
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop
from tillhouse.streaming.job import BATCH_BYTES, StreamJob


def _get_latest_addresses(upserts: DataFrame) -> DataFrame:
    """Return the latest record per address. A demotion reuses the original row's `seq` and wins the tie."""
    return latest_per_key(upserts, ["address_id"], "struct(seq, NOT is_primary)")


def _get_latest_primary_claims(claims: DataFrame) -> DataFrame:
    return latest_per_key(
        claims.select("customer_id", "seq", "address_id"), ["customer_id"], "seq"
    )


class PrimaryAddressUpserts(StreamJob):
    """Upserts each changed address, along with any primary address that it demotes.

    Only the address in a customer's latest primary claim can be demoted, so both tables need only key lookups.
    """

    feeds = (ADDRESS_CHANGES,)

    def __init__(self, shop: Shop, output: Output):
        super().__init__(shop, output)
        address_ddl = f"{ADDRESSES.ddl}, seq bigint"
        claim_ddl = "customer_id bigint, seq bigint, address_id bigint"
        self.addresses = BatchTable(
            output, ADDRESSES.name, address_ddl, "address_id", _get_latest_addresses
        )
        self.claims = BatchTable(
            output,
            "primary_claims",
            claim_ddl,
            "customer_id",
            _get_latest_primary_claims,
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        new_claims_df = batch_df.filter("is_primary")
        existing_claims_df = materialize(
            _get_latest_primary_claims(
                lookup_by_key(
                    self.claims.entries(batch_id), new_claims_df, "customer_id"
                )
            )
        )
        affected_ids_df = batch_df.select("address_id").union(
            existing_claims_df.select("address_id")
        )
        existing_addresses_df = materialize(
            _get_latest_addresses(
                lookup_by_key(
                    self.addresses.entries(batch_id), affected_ids_df, "address_id"
                )
            )
        )
        merged_df = merge_changes(existing_addresses_df, existing_claims_df, batch_df)
        append_all(
            batch_id,
            {
                self.addresses: merged_df,
                self.claims: _get_latest_primary_claims(new_claims_df),
            },
        )

    def result(self) -> DataFrame:
        return self.addresses.read().drop("seq")


def stream_primary_address(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    inbox: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply pending changes and return the address table, with at most one primary address per customer."""
    return PrimaryAddressUpserts.caught_up(
        spark, data_dir, out_dir, inbox, batch_bytes
    ).result()
