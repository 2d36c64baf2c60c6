"""Geocoding through a live service instead of recorded replies."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.operators import geocoding
from address_engine.plans.geocode_run import GeocodeRun, run_geocoding
from address_engine.sources.tables import CleaningRules, path_exists


def run_live_geocoding(raw: DataFrame, rules: CleaningRules, target: str, run_dir: str,
                       provider_factory: Callable[[], Callable[[str], str]], partitions: int, max_qps: float,
                       max_attempts: int = 4, backoff_s: float = 0.5, parts: int = 16,
                       details: DataFrame | None = None, stored: str | None = None) -> GeocodeRun:
    """The whole algorithm with lookups sent to a live service.

    Only pending addresses (valid, distinct, not yet stored) are sent, each
    once.  They are sent in ``parts``, and each part's replies are saved in
    ``run_dir`` before the next one starts, so a restarted run with the same
    ``run_dir`` repeats at most the part that was under way.  Replies
    that still failed after the retries are stored as status ``error`` and
    the address is looked up again by the next run.

    ``details (query, details)``, if given, holds what the service is told
    about a request beside its text.  ``stored`` is as in ``run_geocoding``.

    Speculative execution would send some requests twice, so it must be off.
    """
    if raw.sparkSession.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError("turn off spark.speculation for live lookups: duplicate task attempts repeat requests")

    def lookup(reqs: DataFrame) -> DataFrame:
        spark, saved = reqs.sparkSession, []
        requests = posixpath.join(run_dir, "live", "requests")
        if not path_exists(spark, posixpath.join(requests, "_SUCCESS")):
            known = reqs if details is None else reqs.join(details, "query", "left")
            known.write.mode("overwrite").parquet(requests)
        reqs = spark.read.parquet(requests)
        for k in range(parts):
            path = posixpath.join(run_dir, "live", f"part-{k:04d}")
            if not path_exists(spark, posixpath.join(path, "_SUCCESS")):
                part = reqs.filter(F.pmod(F.xxhash64("address_key"), F.lit(parts)) == k)
                replies = geocoding.geocode_live(part, provider_factory, partitions, max_qps, max_attempts, backoff_s,
                                                 None if details is None else "details")
                replies.write.mode("overwrite").parquet(path)
            saved.append(path)
        return spark.read.parquet(*saved)

    empty = raw.sparkSession.createDataFrame([], "query string, body string, fetched_at timestamp")
    return run_geocoding(raw, rules, empty, target, run_dir, lookup=lookup, stored=stored)
