"""Live lookups, restarts, CSV exports and partitioned exports."""

import os

from address_engine.operators import geocoding
from address_engine.plans import runs
from address_engine.plans.live import run_live_geocoding
from address_engine.sources import csv, versioned
from address_engine.sources.tables import Tables, read_results
from tests.oracle import rows_of_spark


def test_retries_then_error_body():
    calls = []

    def flaky(q):
        calls.append(q)
        raise geocoding.RetryableError("made-up timeout")

    body, n = geocoding.call_with_retries(flaky, "q", 3, 0.0, sleep=lambda s: None)
    assert n == 3 and len(calls) == 3 and '"error"' in body

    answers = iter([geocoding.RetryableError("once"), "ok-body"])

    def once(q):
        a = next(answers)
        if isinstance(a, Exception):
            raise a
        return a

    assert geocoding.call_with_retries(once, "q", 3, 0.0, sleep=lambda s: None) == ("ok-body", 2)


def test_fatal_errors_are_not_retried():
    def bad_key(q):
        raise geocoding.FatalError("made-up rejected credential")

    try:
        geocoding.call_with_retries(bad_key, "q", 3, 0.0, sleep=lambda s: None)
    except geocoding.FatalError:
        return
    raise AssertionError("a fatal error must propagate")


def test_rate_limiter_paces_calls():
    now = [0.0]
    slept = []

    def sleep(s):
        slept.append(s)
        now[0] += s

    lim = geocoding.RateLimiter(10.0, clock=lambda: now[0], sleep=sleep)
    for _ in range(21):
        lim.wait()
    assert abs(now[0] - 2.0) < 1e-9


def test_live_run_matches_recorded_run(spark, odd_dir, tmp_path):
    t = Tables(spark, odd_dir)
    latest = {r.query: r.body for r in geocoding.latest_responses(t.responses()).collect()}

    def replay():
        # A service that answers from the recorded replies; missing ones fail transiently.
        def lookup(q):
            if q in latest:
                return latest[q]
            raise geocoding.RetryableError("no reply")
        return lookup

    target, run_dir = runs.start_run(spark, "test_live")
    run = run_live_geocoding(t.raw(), t.rules(), target, run_dir, replay, 4, 1e6, max_attempts=2, backoff_s=0.0,
                             stored=t.path("geocoded_addresses"))
    assert run.replies.groupBy("address_key").count().filter("count > 1").count() == 0
    stored = read_results(spark, odd_dir.replace("odd", "odd") + "/geocoded_addresses.parquet")
    assert run.replies.join(stored, "address_key", "left_semi").count() == 0
    assert sorted(rows_of_spark(run.appended)) == sorted(rows_of_spark(runs.geocode_run(spark, odd_dir)))


def test_csv_round_trip_is_exact(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).raw()
    folder = str(tmp_path / "export")
    csv.write_addresses_csv(raw, folder)
    back = csv.read_addresses_csv(spark, folder)
    assert sorted(rows_of_spark(back)) == sorted(rows_of_spark(raw))


def test_csv_keeps_odd_values(spark, tmp_path):
    # Made-up rows with the values a CSV round trip tends to break.
    rows = [(1, '  lead "quoted", trail\t', "", "00950", None, None, None),
            (2, "line\nbreak nbsp", None, "0", "na", None, None)]
    df = spark.createDataFrame(rows, "source_id bigint, street string, city string, postal_code string, "
                                     "country string, created_at timestamp, loaded_at timestamp")
    folder = str(tmp_path / "odd")
    csv.write_addresses_csv(df, folder)
    assert sorted(map(tuple, csv.read_addresses_csv(spark, folder).collect())) == sorted(rows)
