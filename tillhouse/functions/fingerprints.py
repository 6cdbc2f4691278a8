"""Fingerprints for comparing groups of rows without collecting them."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def multiset_fingerprint(*columns: str) -> Column:
    """Return an aggregate that fingerprints a group by its row count (`size`) and two sums of 64-bit hashes.

    The sums are order-independent, account for duplicates and support partial aggregation. The probability
    that two different groups collide on both is about one in 2^128.
    """
    columns_sql = ", ".join(columns)
    sums = (
        f"sum(CAST(xxhash64({salt}, {columns_sql}) AS decimal(20,0))) AS sum_{salt}"
        for salt in (1, 2)
    )
    return expr(f"struct(count(*) AS size, {', '.join(sums)})")
