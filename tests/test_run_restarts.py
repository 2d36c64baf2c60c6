"""Incremental runs that are stopped and restarted, reply bodies and pacing, on hand-written rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from address_engine.functions import replies
from address_engine.operators import geocoding
from address_engine.plans import runs
from address_engine.sources import versioned
from address_engine.sources.tables import Tables, read_results


@pytest.mark.parametrize("body, valid", [
    ('{"status":"ok","candidates":[]}', True), (' {"status":"ok"} ', True), ("null", True), ("[1, 2]", True),
    ('{"status":"ok"} trailing', False), ('{"a":1}{"b":2}', False), ('{"status":', False), ("", False),
    ("1,2", False), ('1,"c":2', False), ("<html>", False), (None, False),
])
def test_only_whole_json_values_are_decoded(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(replies.parsed("body").isNotNull()).first()[0] is valid


def test_restarted_run_leaves_later_rows_to_the_next(spark, sf_dir, tmp_path):
    t = Tables(spark, sf_dir)
    day = dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)
    early = t.raw().filter(F.col("loaded_at") <= F.lit(day))
    target, run_dir = runs.start_run(spark, "restart")
    state = str(tmp_path / "cutoff")
    real, calls = runs.versioned.write_version, []

    def stop(*args):
        calls.append(args)
        raise RuntimeError("stopped")

    runs.versioned.write_version = stop
    try:
        with pytest.raises(RuntimeError, match="stopped"):
            runs.incremental_geocoding(early, t, target, run_dir, state)
    finally:
        runs.versioned.write_version = real
    runs.incremental_geocoding(t.raw(), t, target, run_dir, state)
    recorded = versioned.read_current(spark, state, runs.CUTOFF_SCHEMA).first()[0]
    assert recorded == early.agg(F.max("loaded_at")).first()[0]
    runs.incremental_geocoding(t.raw(), t, target, run_dir + "-next", state)
    whole, whole_dir = runs.start_run(spark, "whole")
    runs.incremental_geocoding(t.raw(), t, whole, whole_dir, str(tmp_path / "other"))
    got, want = (set(r[0] for r in read_results(spark, x).select("address_key").collect()) for x in (target, whole))
    assert got == want


def test_every_attempt_waits_for_its_turn(spark, monkeypatch):
    waits = []

    class Clock(geocoding.RateLimiter):
        def wait(self):
            waits.append(1)

    tries = []

    def service():
        def lookup(query):
            tries.append(query)
            raise geocoding.RetryableError
        return lookup

    monkeypatch.setattr(geocoding, "RateLimiter", Clock)
    caught = {}

    class Requests:
        schema = spark.createDataFrame([("k", "q")], "address_key string, query string").schema

        def repartition(self, *_):
            return self

        def mapInPandas(self, fn, _):
            caught["fn"] = fn

    import pandas as pd

    geocoding.geocode_live(Requests(), service, 1, 1.0, max_attempts=3, backoff_s=0.0)
    out = list(caught["fn"](iter([pd.DataFrame({"address_key": ["k"], "query": ["q"]})])))
    assert out[0]["attempts"].tolist() == [3] and len(waits) == len(tries) == 3
