"""Profiles of the cleaned source addresses, for monitoring the source system."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine.operators import cleaning as clean_ops
from address_engine.operators import dedup, profiles
from address_engine.plans import sql
from address_engine.plans.cleaning import distinct_addresses, valid_keyed
from address_engine.sources.tables import Tables

BACKLOG_NOW = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_keyed(spark, tables_dir)


def address_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses with first and last use and how often each was used."""
    return profiles.address_dimension(_valid(spark, tables_dir))


ADDRESS_DIMENSION_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT address_key, any_value(street) AS street, any_value(city) AS city, any_value(postal_code) AS postal_code,
       any_value(country) AS country, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       count(*) AS n_rows, count(DISTINCT source_id) AS n_source_ids
FROM valid GROUP BY address_key
"""


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected source rows per cleaned country and reason."""
    t = Tables(spark, tables_dir)
    rows = clean_ops.validate_addresses(clean_ops.clean_addresses(t.raw(), t.rules()))
    return clean_ops.only_rejected(rows).groupBy("country", "reject_reason").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


REJECT_REASON_COUNTS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT country, reject_reason, count(*) AS n_rows FROM cleaned WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""


def duplicate_factor_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows per distinct address, by cleaned country."""
    out = profiles.rows_and_addresses(_valid(spark, tables_dir), ["country"])
    return out.withColumn("rows_per_address", F.col("n_rows") / F.col("n_addresses"))


DUPLICATE_FACTOR_BY_COUNTRY_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT country, count(*) AS n_rows, count(DISTINCT address_key) AS n_addresses,
       count(*) / count(DISTINCT address_key) AS rows_per_address
FROM valid GROUP BY country
"""


def country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows and distinct addresses per cleaned country value."""
    return profiles.rows_and_addresses(_valid(spark, tables_dir), ["country"])


COUNTRY_SPELLINGS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT country, count(*) AS n_rows, count(DISTINCT address_key) AS n_addresses FROM valid GROUP BY country
"""


def top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten addresses with the most source rows."""
    return profiles.top_addresses(_valid(spark, tables_dir), 10)


TOP_ADDRESSES_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT CAST(row_number() OVER (ORDER BY n_source_rows DESC, address_key) AS INTEGER) AS rank, address_key,
       street, city, postal_code, country, n_source_rows AS n_rows
FROM distinct_addresses ORDER BY n_source_rows DESC, address_key LIMIT 10
"""


def postal_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street and city pairs recorded with several postal codes."""
    return profiles.postal_code_conflicts(distinct_addresses(spark, tables_dir))


POSTAL_CODE_CONFLICTS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT street, city, country, list_sort(list(DISTINCT postal_code) FILTER (WHERE postal_code IS NOT NULL)) AS postal_codes,
       count(DISTINCT postal_code) AS n_postal_codes, sum(n_source_rows) AS n_source_rows
FROM distinct_addresses GROUP BY street, city, country HAVING count(DISTINCT postal_code) >= 2
"""


def new_addresses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses appearing for the first time, per UTC day."""
    return profiles.new_per_day(_valid(spark, tables_dir))


NEW_ADDRESSES_PER_DAY_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT CAST(first_created AT TIME ZONE 'UTC' AS DATE) AS first_day, count(*) AS n_new_addresses
FROM (SELECT address_key, min(created_at) AS first_created FROM valid GROUP BY address_key) GROUP BY 1
"""


def pending_backlog_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending addresses by whole days since they first appeared, as of 2024-07-01 UTC."""
    t = Tables(spark, tables_dir)
    first = profiles.first_seen(_valid(spark, tables_dir))
    pending = dedup.exclude_existing(first, t.results())
    return profiles.backlog_by_age(pending, BACKLOG_NOW)


PENDING_BACKLOG_BY_AGE_SQL = sql.CLEANED_ROWS + """
SELECT CAST(floor((epoch_us(TIMESTAMPTZ '2024-07-01 00:00:00+00') - epoch_us(min(v.created_at))) / 86400000000.0)
            AS INTEGER) AS age_days_, 1 AS one
FROM valid v WHERE v.address_key IN (SELECT address_key FROM pending) GROUP BY v.address_key
""".replace("SELECT CAST(floor", "SELECT age_days_ AS age_days, count(*) AS n_addresses FROM (SELECT CAST(floor", 1) + \
    ") GROUP BY age_days_"


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid addresses per cleaned country (HyperLogLog++, 1% deviation)."""
    return _valid(spark, tables_dir).groupBy("country").agg(
        F.approx_count_distinct("address_key", rsd=0.01).cast("double").alias("approx_n_addresses")
    )


def approx_top_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses carrying at least one percent of valid source rows, found in one pass.

    The counts are exact: a partial aggregate already sends only one row per
    address and partition.
    """
    return profiles.frequent_addresses(_valid(spark, tables_dir), 0.01)


def rejected_rows_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected source rows per UTC day of creation and reason, to date problems in the source feed."""
    from address_engine.functions import time as tf

    t = Tables(spark, tables_dir)
    rows = clean_ops.only_rejected(clean_ops.validate_addresses(clean_ops.clean_addresses(t.raw(), t.rules())))
    return rows.groupBy(tf.utc_date("created_at").alias("day"), "reject_reason").agg(F.count(F.lit(1)).alias("n_rows"))


REJECTED_ROWS_BY_DAY_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, reject_reason, count(*) AS n_rows FROM cleaned
WHERE reject_reason IS NOT NULL GROUP BY 1, 2
"""
