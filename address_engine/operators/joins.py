"""A lookup join that stays balanced when a few keys hold many rows.

Source rows are skewed: one hub address can hold a large share of them, and
a plain shuffle join sends all rows of that key to one task.  ``lookup_join``
salts only the hot keys: each row of a hot key gets a salt in ``[0, n)`` from
a hash of the row, each lookup row of a hot key is repeated once per salt,
and the join runs on ``(key, salt)``.  Cold keys keep salt 0.  The result is
exact - every row meets its key's lookup row exactly once - and needs a
single pass over the rows.

Hot keys are those holding at least ``share`` of the rows; there are at most
``1 / share`` of them, so the list is collected to the driver with that
bound checked, and the repeated lookup rows number at most ``n / share``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys above this share of the rows are salted.
HOT_KEY_SHARE = 0.001
# Number of salts a hot key's rows are spread over.
SALTS = 64


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Keys of ``df`` holding at least ``share`` of its rows (at most 1/share keys).

    NULL keys are kept in the result; ``hot_list`` drops them.  (Filtering
    them here would be pushed below the projections that compute the key.)
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # The total is summed from the counts, so the rows are read once.
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(share)).select(key)


def hot_keys_from_counts(counts: DataFrame, key: str, count_col: str, share: float = HOT_KEY_SHARE) -> DataFrame:
    """Hot keys from a table that already holds a row count per key."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.filter(F.col(count_col) >= total * F.lit(share)).select(key)


def hot_list(hot: DataFrame, share: float = HOT_KEY_SHARE) -> list:
    """The hot keys as a list, checked against their bound of ``1 / share`` (+1 for NULL)."""
    bound = int(1 / share) + 1
    keys = [r[0] for r in hot.limit(bound + 1).collect()]
    if len(keys) > bound:
        raise AssertionError("more hot keys than their share allows")
    return [k for k in keys if k is not None]


def lookup_join(rows: DataFrame, lookup: DataFrame, key: str, share: float = HOT_KEY_SHARE,
                hot: DataFrame | None = None, salts: int = SALTS) -> DataFrame:
    """Left join ``rows`` to ``lookup`` (unique on ``key``), salting hot keys.

    ``rows`` keeps its row count: each row gets the matching lookup columns or
    NULLs.  Hot keys are counted from ``rows`` unless the caller, who may
    already know the row count per key, passes ``hot``.
    """
    keys = hot_list(hot if hot is not None else hot_keys(rows, key, share), share)
    # A NULL key matches nothing, so its rows may go anywhere: they are always spread.
    is_hot = F.col(key).isNull() | F.col(key).isin(keys) if keys else F.col(key).isNull()
    salt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))).otherwise(F.lit(0))
    salted_rows = rows.withColumn("_salt", salt.cast("int"))
    spread = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    salted_lookup = lookup.withColumn("_salt", spread)
    return salted_rows.join(salted_lookup, [key, "_salt"], "left").drop("_salt")
