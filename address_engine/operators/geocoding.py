"""Turning pending addresses into requests and looking them up.

Two providers share one output shape, one row per pending address with a
``body`` column:

* recorded - a table of earlier replies, joined on the request text;
* live     - a caller-supplied service, called from ``mapInPandas`` with a
  per-partition share of the request rate and bounded retries.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from address_engine.functions import cleaning as fx


def build_queries(pending: DataFrame) -> DataFrame:
    """Add ``query``, the request text of each address."""
    return pending.withColumn("query", fx.query_text())


def latest_responses(responses: DataFrame) -> DataFrame:
    """One current reply per request text: the one with the latest ``fetched_at``.

    ``max_by`` is a partial aggregate, so a request retried many times costs
    one row per partition before the shuffle.  ``n_attempts`` counts all rows.
    """
    latest = F.max_by(F.struct("body", "fetched_at"), "fetched_at")
    return responses.groupBy("query").agg(latest.alias("_r"), F.count(F.lit(1)).alias("n_attempts")).select(
        "query", F.col("_r.body").alias("body"), F.col("_r.fetched_at").alias("fetched_at"), "n_attempts"
    )


def replies_for(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The current reply of each request text that is requested.

    The reply log is first reduced to the requested texts (a semi join), then
    aggregated; both steps partition the log by ``query``, so the log is
    shuffled once and only the requested part is aggregated.
    """
    wanted = responses.join(requests.select("query"), "query", "left_semi")
    return latest_responses(wanted)


def geocode_recorded(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Look every request up in ``replies`` (unique on ``query``).

    Exactly one output row per input row: ``body`` is the reply and ``found``
    tells whether one exists.  A shuffle join on the request text; neither
    side is broadcast because both grow with the number of addresses.
    """
    r = replies.select("query", "body", F.lit(True).alias("found"))
    return requests.join(r, "query", "left").withColumn("found", F.coalesce("found", F.lit(False)))


class RetryableError(Exception):
    """A transient failure of the geocoding service (timeouts, rate limiting)."""


class FatalError(Exception):
    """A failure that must stop the job, such as rejected credentials."""


ERROR_BODY = '{"status": "error", "candidates": []}'


def call_with_retries(lookup: Callable[..., str], query, max_attempts: int, backoff_s: float,
                      sleep: Callable[[float], None] = time.sleep) -> tuple[str, int]:
    """Call ``lookup(query)``; retry transient failures with exponential backoff.

    Returns the body and the number of attempts.  After ``max_attempts``
    transient failures the reply becomes an ``error`` status body, which the
    next run retries.  ``FatalError`` propagates and fails the job.
    """
    for attempt in range(1, max_attempts + 1):
        try:
            return lookup(query), attempt
        except RetryableError:
            if attempt == max_attempts:
                return ERROR_BODY, attempt
            sleep(backoff_s * (2 ** (attempt - 1)) * (1 + random.random()))
    return ERROR_BODY, max_attempts


class RateLimiter:
    """At most ``rate`` calls per second in one process (a simple pacing clock)."""

    def __init__(self, rate: float, clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep):
        self.interval = 1.0 / rate if rate > 0 else 0.0
        self.clock, self.sleep = clock, sleep
        self.next_at = None

    def wait(self) -> None:
        now = self.clock()
        if self.next_at is not None and now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval


LIVE_COLUMNS = [
    T.StructField("body", T.StringType()),
    T.StructField("found", T.BooleanType()),
    T.StructField("attempts", T.IntegerType()),
]


def geocode_live(requests: DataFrame, provider_factory: Callable[[], Callable[[str], str]], partitions: int,
                 max_qps: float, max_attempts: int = 4, backoff_s: float = 0.5,
                 details: str | None = None) -> DataFrame:
    """Look every request up through a live service.

    ``provider_factory`` runs on the executor once per partition and returns
    a ``query -> body`` callable; credentials are read there and never enter
    a column, a plan or a log.  If ``details`` names a column, its value is
    passed to the callable beside the request text.  The requests are spread over ``partitions``
    tasks and each paces itself to ``max_qps / partitions`` calls a second,
    which bounds the total rate as long as one such job runs at a time.
    Request columns pass through; ``body``, ``found`` and ``attempts`` are added.

    Calls are side effects: the caller must save the output once (see
    ``plans.geocode_run``) before using it twice, and should run this job
    without speculative execution.
    """
    per_task = max_qps / max(partitions, 1)
    out_schema = T.StructType(list(requests.schema.fields) + LIVE_COLUMNS)

    def lookup_partition(batches: Iterator) -> Iterator:
        import pandas as pd

        lookup = None
        limiter = RateLimiter(per_task)

        def paced(request: tuple) -> str:
            limiter.wait()  # retries count against the rate as well
            return lookup(*request)

        for pdf in batches:
            if lookup is None:
                lookup = provider_factory()
            bodies, attempts = [], []
            for q in zip(*[pdf[c] for c in (["query", details] if details else ["query"])]):
                body, n = call_with_retries(paced, q, max_attempts, backoff_s)
                bodies.append(body)
                attempts.append(n)
            yield pdf.assign(body=bodies, found=[True] * len(pdf), attempts=pd.Series(attempts, dtype="int32"))

    return requests.repartition(partitions, "address_key").mapInPandas(lookup_partition, out_schema)
