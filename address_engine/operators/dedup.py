"""Duplicate removal and the existence check against the result table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.schemas import ADDRESS_FIELDS


def dedupe_addresses(valid: DataFrame) -> DataFrame:
    """One row per ``address_key`` with its fields, smallest source id and row count.

    A partial aggregate runs before the shuffle, so a hub address that holds a
    large share of the rows is reduced to one row per input partition first.
    The fields are a function of the key, so grouping by them as well changes
    nothing but keeps the aggregation buffers fixed-width (a hash aggregate).
    """
    return valid.groupBy("address_key", *ADDRESS_FIELDS).agg(
        F.min("source_id").alias("first_source_id"),
        F.count(F.lit(1)).alias("n_source_rows"),
    )


def exclude_existing(df: DataFrame, results: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``address_key`` is not in the result table.

    An anti join rather than ``NOT IN``, whose NULL semantics would drop every
    row.  No broadcast hint: the result table grows without bound, and
    adaptive execution broadcasts it only when its measured size is small.
    """
    return df.join(results.select("address_key"), "address_key", "left_anti")


def distinct_results(results: DataFrame) -> DataFrame:
    """One stored row per key: the earliest ``geocoded_at`` of its duplicates."""
    cols = [c for c in results.columns if c not in ("address_key", "geocoded_at")]
    # A row without a time stamp sorts last instead of being skipped.
    order = F.struct(F.col("geocoded_at").isNull(), F.col("geocoded_at"))
    earliest = F.min_by(F.struct(*cols), order)
    return results.groupBy("address_key").agg(
        earliest.alias("_row"), F.min("geocoded_at").alias("geocoded_at")
    ).select("address_key", *[F.col(f"_row.{c}").alias(c) for c in cols], "geocoded_at")


def summarize_rows(keyed: DataFrame) -> DataFrame:
    """Distinct valid addresses and rejected rows from one pass over keyed rows.

    Valid rows are grouped by address (``address_key`` set, as in
    ``dedupe_addresses``); rejected rows by their own content
    (``reject_reason``, ``source_id`` and ``loaded_at`` set), so copies of a
    rejected row become one row with ``n_source_rows`` copies.  One scan, one
    partial aggregate and one shuffle produce both outputs of a cleaning run.
    """
    rejected = F.col("address_key").isNull()
    return keyed.groupBy(
        "address_key", *ADDRESS_FIELDS, "reject_reason",
        F.when(rejected, F.col("source_id")).alias("rejected_source_id"),
        F.when(rejected, F.col("loaded_at")).alias("rejected_loaded_at"),
    ).agg(F.min("source_id").alias("first_source_id"), F.count(F.lit(1)).alias("n_source_rows"))


def distinct_from_summary(summary: DataFrame) -> DataFrame:
    return summary.filter(F.col("address_key").isNotNull()).select(
        "address_key", *ADDRESS_FIELDS, "first_source_id", "n_source_rows")


def rejected_from_summary(summary: DataFrame) -> DataFrame:
    """Rejected rows, copies repeated, with their reason."""
    r = summary.filter(F.col("reject_reason").isNotNull())
    return r.select(
        F.col("rejected_source_id").alias("source_id"), F.col("rejected_loaded_at").alias("loaded_at"),
        *ADDRESS_FIELDS, "reject_reason", F.explode(F.sequence(F.lit(1), F.col("n_source_rows"))).alias("_copy"),
    ).drop("_copy")
