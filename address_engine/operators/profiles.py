"""Profiles of valid and rejected addresses: counts, spellings, hubs and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from address_engine.functions import time as tf
from address_engine.schemas import ADDRESS_FIELDS


def address_dimension(valid: DataFrame) -> DataFrame:
    """One row per address key with first/last use, row count and distinct source ids."""
    return valid.groupBy("address_key", *ADDRESS_FIELDS).agg(
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("source_id").alias("n_source_ids"),
    )


def rows_and_addresses(valid: DataFrame, by: list[str]) -> DataFrame:
    """Valid rows and distinct keys per group; the distinct count is planned as
    two partial aggregates, so a large group costs no single task its size."""
    return valid.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("address_key").alias("n_addresses")
    )


def top_addresses(valid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most rows (ties by key), ranked from 1."""
    counts = valid.groupBy("address_key", *ADDRESS_FIELDS).agg(F.count(F.lit(1)).alias("n_rows"))
    top = counts.orderBy(F.col("n_rows").desc(), F.col("address_key").asc()).limit(n)
    # The window sees at most ``n`` rows.
    w = Window.orderBy(F.col("n_rows").desc(), F.col("address_key").asc())
    return top.select(F.row_number().over(w).alias("rank"), "address_key", *ADDRESS_FIELDS, "n_rows")


def frequent_addresses(valid: DataFrame, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the valid rows, with their row counts.

    Counting is a partial aggregate, so the map side sends at most one row per
    key and partition; the total is summed from the same counts (a scalar
    subquery whose shuffle is reused), so the rows are read once.
    """
    counts = valid.groupBy("address_key").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * F.lit(min_share)).select(
        "address_key", F.col("_n").cast("double").alias("approx_n_rows")
    )


def postal_code_conflicts(distinct: DataFrame) -> DataFrame:
    """(street, city, country) groups recorded with two or more postal codes."""
    g = distinct.groupBy("street", "city", "country").agg(
        F.array_sort(F.collect_set("postal_code")).alias("postal_codes"),
        F.sum("n_source_rows").alias("n_source_rows"),
    )
    g = g.withColumn("n_postal_codes", F.size("postal_codes").cast("bigint"))
    return g.filter(F.col("n_postal_codes") >= 2).select(
        "street", "city", "country", "postal_codes", "n_postal_codes", "n_source_rows"
    )


def first_seen(valid: DataFrame) -> DataFrame:
    """Smallest ``created_at`` per key."""
    return valid.groupBy("address_key").agg(F.min("created_at").alias("first_created"))


def new_per_day(valid: DataFrame) -> DataFrame:
    return first_seen(valid).groupBy(tf.utc_date("first_created").alias("first_day")).agg(
        F.count(F.lit(1)).alias("n_new_addresses")
    )


def backlog_by_age(first: DataFrame, now) -> DataFrame:
    """Addresses per whole days between their first appearance and ``now``."""
    age = F.floor(tf.micros_between("first_created", F.lit(now)) / F.lit(tf.MICROS_PER_DAY)).cast("int")
    return first.groupBy(age.alias("age_days")).agg(F.count(F.lit(1)).alias("n_addresses"))
