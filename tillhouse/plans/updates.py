"""Batch job that applies update statements to any of the ten tables."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse import snapshot
from tillhouse.changes.addresses import AddressBook
from tillhouse.changes.updates import Statement, apply_statement
from tillhouse.defaults import SNAPSHOT_TIME
from tillhouse.functions.times import TimeLike, to_datetime
from tillhouse.plans import change_log
from tillhouse.schema import ADDRESSES, Table
from tillhouse.sources.output import Output
from tillhouse.sources.tables import DataDir, Shop

QUARANTINE = "refused_updates"

_HAS_THREE_UNPAID_ORDERS = """customer_id IN (
    SELECT customer_id FROM shop_orders WHERE lower(rtrim(order_status)) = 'unpaid'
    GROUP BY customer_id HAVING count(*) >= 3)"""
_PARENT_CATEGORY_SQL = "SELECT max(parent_id) FROM categories WHERE categories.category_id = products.category_id"

# Default maintenance updates. Some violate constraints: Cancelled is not a valid status, and customers with the
# same last name would get duplicate emails.
MAINTENANCE_STATEMENTS = (
    Statement(
        "shop_orders",
        "lower(rtrim(order_status)) = 'received'",
        {"order_status": "'Payment Approved'"},
    ),
    Statement(
        "shop_orders",
        "lower(rtrim(order_status)) = 'unpaid'",
        {"order_status": "'Cancelled'"},
    ),
    Statement("customers", _HAS_THREE_UNPAID_ORDERS, {"is_blocked": "true"}),
    Statement("customers", "is_blocked", {"email": "last_name || '@blocked.example'"}),
    Statement(
        "products",
        "true",
        {
            "product_name": "product_name || ' - Changed Price'",
            "selling_price": "selling_price + 1.00",
        },
    ),
    Statement("products", "true", {"category_id": _PARENT_CATEGORY_SQL}),
)


def apply_checked_updates(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    statements: Sequence[Statement | str] = MAINTENANCE_STATEMENTS,
    changed_at: TimeLike = SNAPSHOT_TIME,
) -> DataFrame:
    """Apply update statements in order, enforcing constraints, and return each matched row's validation result.

    A statement may be given as a JSON object with a table, a condition and assignments. The updated tables are
    published along with `refused_updates`. The job is idempotent: rerunning it on its own output with the same
    statements and `changed_at` matches no rows.
    """
    shop, statements = Shop(spark, data_dir), [
        Statement.of(statement) for statement in statements
    ]
    if not statements:
        raise ValueError("give at least one statement")
    parameters = {
        "statements": [asdict(statement) for statement in statements],
        "changed_at": to_datetime(changed_at),
    }
    inputs = (
        snapshot.get_source_table(shop, table)
        for statement in statements
        for table in statement.needed_tables
    )
    output = Output.for_job(
        "apply_checked_updates", shop, inputs, out_dir, **parameters
    )
    if change_log.is_change_logged(shop, parameters):
        statements = [replace(statement, condition="false") for statement in statements]

    read_stored_table, updated_tables, validation_results = (
        snapshot.make_table_reader(shop),
        {},
        [],
    )

    def read_current_table(table: Table) -> DataFrame:
        return (
            updated_tables[table]
            if table in updated_tables
            else read_stored_table(table)
        )

    for statement_no, statement in enumerate(statements, start=1):
        update_result = apply_statement(statement, read_current_table, changed_at)
        updated_tables |= update_result.tables
        metadata_exprs = (
            f"{statement_no} AS statement_no",
            f"'{statement.table}' AS table_name",
        )
        validation_results.append(
            update_result.verdicts.selectExpr(*metadata_exprs, "*")
        )

    all_results = reduce(DataFrame.union, validation_results)
    tables = {table.name: df for table, df in updated_tables.items()}
    if ADDRESSES in updated_tables:
        tables |= AddressBook.of(shop).rewritten(updated_tables[ADDRESSES]).tables()
    audit_tables = {
        QUARANTINE: all_results.filter("reason IS NOT NULL"),
        **change_log.append_change(shop, parameters),
    }
    output.publish_all(tables | audit_tables)
    return all_results.select("statement_no", "row_key", "reason", "value_after")
