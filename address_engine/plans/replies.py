"""Jobs over the reply log: current replies, health, retries and quarantine."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from address_engine.operators import geocoding, replies
from address_engine.plans import sql
from address_engine.plans.common import new_work_dir, save
from address_engine.sources.tables import Tables


def latest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reply per request text, with the number of attempts."""
    return geocoding.latest_responses(Tables(spark, tables_dir).responses())


LATEST_RESPONSES_SQL = """
SELECT query, arg_max_null(body, fetched_at) AS body, max(fetched_at) AS fetched_at, count(*) AS n_attempts
FROM responses GROUP BY query
"""



def response_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries per status of their current reply."""
    return replies.status_summary(latest_responses(spark, tables_dir))


RESPONSE_STATUS_SUMMARY_SQL = f"""
WITH latest AS (SELECT query, arg_max_null(body, fetched_at) AS body FROM responses GROUP BY query)
SELECT {sql.json_status('body')} AS status, count(*) AS n_queries FROM latest GROUP BY 1
"""


def retry_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries fetched more than once and how their status changed."""
    return replies.retry_history(Tables(spark, tables_dir).responses())


RETRY_HISTORY_SQL = f"""
WITH h AS (
  SELECT query, count(DISTINCT fetched_at) AS n_attempts, arg_min_null(body, fetched_at) AS fb,
         arg_max_null(body, fetched_at) AS lb, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM responses GROUP BY query
)
SELECT query, n_attempts, {sql.json_status('fb')} AS first_status, {sql.json_status('lb')} AS last_status,
       first_fetched_at, last_fetched_at
FROM h WHERE n_attempts >= 2
"""


def chronic_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries tried repeatedly that never got an ``ok`` reply."""
    return replies.chronic_failures(Tables(spark, tables_dir).responses())


CHRONIC_FAILURES_SQL = f"""
WITH s AS (SELECT query, fetched_at, {sql.json_status('body')} AS status FROM responses)
SELECT query, count(DISTINCT fetched_at) AS n_attempts, arg_max_null(status, fetched_at) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM s GROUP BY query
HAVING count(DISTINCT fetched_at) >= 2 AND NOT bool_or(coalesce(status = 'ok', false))
"""


def malformed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current replies that cannot be decoded, written aside and read back."""
    bad = replies.undecodable(latest_responses(spark, tables_dir))
    return save(bad, posixpath.join(new_work_dir(spark, "malformed_responses"), "quarantine"))


MALFORMED_RESPONSES_SQL = f"""
WITH latest AS (SELECT query, arg_max_null(body, fetched_at) AS body, max(fetched_at) AS fetched_at
                FROM responses GROUP BY query)
SELECT query, fetched_at, body, CAST(length(body) AS BIGINT) AS body_chars FROM latest
WHERE {sql.json_object('body')} IS NULL
"""
