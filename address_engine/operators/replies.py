"""Operators over the log of recorded geocoder replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.functions import replies as rx


def with_status(df: DataFrame, body: str = "body", out: str = "status") -> DataFrame:
    """Add the reply status read from ``body`` (NULL when undecodable)."""
    return df.withColumn(out, rx.reply_status(rx.parsed(body)))


def status_summary(latest: DataFrame) -> DataFrame:
    """Number of queries per reply status, NULL a group of its own."""
    return with_status(latest).groupBy("status").agg(F.count(F.lit(1)).alias("n_queries"))


def attempt_history(responses: DataFrame) -> DataFrame:
    """Per query: distinct attempts and the first and last attempt's body and time.

    Rows sharing query and ``fetched_at`` are copies, so ``min_by`` and
    ``max_by`` pick a unique body; both are partial aggregates.
    """
    return responses.groupBy("query").agg(
        F.count_distinct("fetched_at").alias("n_attempts"),
        F.min_by("body", "fetched_at").alias("first_body"),
        F.max_by("body", "fetched_at").alias("last_body"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def retry_history(responses: DataFrame) -> DataFrame:
    """Queries fetched at two or more times, with their first and last status."""
    h = attempt_history(responses).filter(F.col("n_attempts") >= 2)
    h = with_status(with_status(h, "first_body", "first_status"), "last_body", "last_status")
    return h.select("query", "n_attempts", "first_status", "last_status", "first_fetched_at", "last_fetched_at")


def chronic_failures(responses: DataFrame) -> DataFrame:
    """Queries tried at two or more times that never returned status ``ok``."""
    s = with_status(responses)
    g = s.groupBy("query").agg(
        F.count_distinct("fetched_at").alias("n_attempts"),
        F.bool_or(F.coalesce(F.col("status") == "ok", F.lit(False))).alias("_ever_ok"),
        F.max_by("status", "fetched_at").alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return g.filter((F.col("n_attempts") >= 2) & ~F.col("_ever_ok")).select(
        "query", "n_attempts", "last_status", "last_fetched_at"
    )


def undecodable(latest: DataFrame) -> DataFrame:
    """Replies whose body is NULL, not valid JSON, or JSON that is not an object."""
    v = rx.parsed("body")
    return latest.filter(~rx.is_object(v)).select(
        "query", "fetched_at", "body", F.length("body").cast("bigint").alias("body_chars")
    )
