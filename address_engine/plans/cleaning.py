"""Cleaning jobs: from raw source rows to the distinct addresses still to look up."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine.operators import cleaning as clean_ops
from address_engine.operators import cleaning as ops
from address_engine.operators import completion, dedup
from address_engine.operators.geocoding import build_queries as add_queries
from address_engine.plans import sql
from address_engine.plans.common import keyed_rows, new_work_dir, save
from address_engine.sources import sinks
from address_engine.sources.tables import Tables

FIELDS = ["street", "city", "postal_code", "country"]


def clean_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, repeats kept, with its four address fields cleaned."""
    t = Tables(spark, tables_dir)
    return ops.clean_addresses(t.raw(), t.rules()).select("source_id", "loaded_at", *FIELDS)


CLEAN_ADDRESSES_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT source_id, loaded_at, street, city, postal_code, country FROM cleaned
"""


def validate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row, cleaned, with the first reason it cannot be geocoded (NULL if valid).

    Valid and rejected rows are saved as two outputs in the run's work folder.
    """
    valid, rejected = split_rows(spark, tables_dir)
    return valid.unionByName(rejected)


def split_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Valid and rejected rows, cleaned, both saved from one pass over the source; every row is in exactly one."""
    t = Tables(spark, tables_dir)
    rows = ops.validate_addresses(ops.clean_addresses(t.raw(), t.rules())).select("source_id", "loaded_at", *FIELDS, "reject_reason")
    return sinks.write_split(rows, posixpath.join(new_work_dir(spark, "validate_addresses"), "rows"),
                             F.col("reject_reason").isNull(), ("valid", "rejected"))


VALIDATE_ADDRESSES_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT source_id, loaded_at, street, city, postal_code, country, reject_reason FROM cleaned
"""


def valid_keyed(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Valid rows with their key.

    The key of a valid row is never NULL; saying so (``coalesce``) keeps joins
    on it from inferring a not-null filter that would be pushed into the scan
    and re-run the cleaning rules there.
    """
    rows = clean_ops.only_valid(keyed_rows(spark, tables_dir, raw))
    return rows.withColumn("address_key", F.coalesce(F.col("address_key"), F.lit("")))


def address_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid row, repeats kept, with its address key."""
    return valid_keyed(spark, tables_dir).select("source_id", "loaded_at", "address_key", *FIELDS)


ADDRESS_KEYS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT source_id, loaded_at, address_key, street, city, postal_code, country FROM valid
"""


def distinct_addresses(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    return dedup.dedupe_addresses(valid_keyed(spark, tables_dir, raw))


def clean_source(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct valid addresses and rejected rows, both saved from one pass over the source."""
    path = posixpath.join(new_work_dir(spark, "cleaning_run"), "summary")
    addresses, rejected = sinks.write_split(dedup.summarize_rows(keyed_rows(spark, tables_dir)), path,
                                            F.col("address_key").isNotNull(), ("addresses", "rejected"))
    return dedup.distinct_from_summary(addresses), dedup.rejected_from_summary(rejected)


def cleaning_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses with their first source id and row count; no lookups."""
    return clean_source(spark, tables_dir)[0]


CLEANING_RUN_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT address_key, street, city, postal_code, country, first_source_id, n_source_rows FROM distinct_addresses
"""


def complete_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid addresses after filling in postal codes and countries known from other rows.

    The second output, ``completed_keys`` in the run's work folder, has every
    address key with the key of its completed address.
    """
    work = new_work_dir(spark, "complete_addresses")
    distinct = save(distinct_addresses(spark, tables_dir), posixpath.join(work, "distinct"))
    rows = save(completion.completed(distinct), posixpath.join(work, "completed"))
    rows.select("address_key", "completed_key").write.parquet(posixpath.join(work, "completed_keys"))
    return completion.merged(rows)


COMPLETE_ADDRESSES_SQL = sql.CLEANED_ROWS_NO_RESULTS + """,
known AS (
  SELECT street, city, CASE WHEN count(DISTINCT postal_code) = 1 THEN min(postal_code) END AS only_postal_code,
         CASE WHEN count(DISTINCT country) = 1 THEN min(country) END AS only_country
  FROM distinct_addresses GROUP BY street, city
),
filled AS (
  SELECT street, city, coalesce(postal_code, only_postal_code) AS postal_code, coalesce(country, only_country) AS country,
         first_source_id, n_source_rows
  FROM distinct_addresses JOIN known USING (street, city)
)
SELECT sha256(street || '|' || city || '|' || coalesce(postal_code, '') || '|' || coalesce(country, '')) AS address_key,
       street, city, postal_code, country, min(first_source_id) AS first_source_id,
       CAST(sum(n_source_rows) AS BIGINT) AS n_source_rows, count(*) AS n_addresses
FROM filled GROUP BY street, city, postal_code, country
"""


def cleaning_run_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The second output of a cleaning run: every rejected raw row with its reason."""
    return clean_source(spark, tables_dir)[1]


def pending_lookups(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Distinct valid addresses whose key is not in the result table yet."""
    t = Tables(spark, tables_dir)
    return dedup.exclude_existing(distinct_addresses(spark, tables_dir, raw), t.results())


PENDING_LOOKUPS_SQL = sql.CLEANED_ROWS + """
SELECT address_key, street, city, postal_code, country, first_source_id, n_source_rows FROM pending
"""


def build_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request text of every pending address."""
    return add_queries(pending_lookups(spark, tables_dir)).select("address_key", "query")


BUILD_QUERIES_SQL = sql.CLEANED_ROWS + """
SELECT address_key, concat_ws(', ', street, postal_code, city, country) AS query FROM pending
"""


CLEANING_RUN_REJECTS_SQL = sql.CLEANED_ROWS_NO_RESULTS + """
SELECT source_id, loaded_at, street, city, postal_code, country, reject_reason FROM cleaned
WHERE reject_reason IS NOT NULL
"""
