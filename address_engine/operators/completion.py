"""Filling in missing postal codes and countries from rows of the same street and city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.functions import cleaning as fx
from address_engine.schemas import ADDRESS_FIELDS

FILLED = ("postal_code", "country")


def completed(distinct: DataFrame) -> DataFrame:
    """``distinct`` with missing fields filled where only one value is known, plus ``completed_key``.

    Smallest and largest known value of each street and city are a partial
    aggregate.  They are equal if there is just one, which then fills the gaps.
    """
    known = distinct.groupBy("street", "city").agg(
        *[f(c).alias(f"_{n}_{c}") for c in FILLED for n, f in (("min", F.min), ("max", F.max))])
    rows = distinct.join(known, ["street", "city"])
    only = {c: F.when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.col(f"_min_{c}")) for c in FILLED}
    rows = rows.withColumns({c: F.coalesce(F.col(c), v) for c, v in only.items()})
    return rows.select(*distinct.columns, fx.address_key().alias("completed_key"))


def merged(rows: DataFrame, key: str = "completed_key") -> DataFrame:
    """One row per changed address, named by ``key``, with the source rows and addresses behind it."""
    return rows.groupBy(F.col(key).alias("address_key"), *ADDRESS_FIELDS).agg(
        F.min("first_source_id").alias("first_source_id"), F.sum("n_source_rows").alias("n_source_rows"),
        F.count(F.lit(1)).alias("n_addresses"))
