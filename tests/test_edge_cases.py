"""Hand-written rows, including odd ones, run through the operators."""

import json

from address_engine.functions import replies as rx
from address_engine.operators import cleaning, dedup, geocoding, matching
from address_engine.sources.tables import CleaningRules

RULES = CleaningRules(
    placeholders=("", "-", "n/a", "none", "null", "unknown"),
    abbreviations=(("ave", "avenue"), ("blvd", "boulevard"), ("ln", "lane"), ("rd", "road"), ("st", "street")),
)
SCHEMA = "source_id bigint, street string, city string, postal_code string, country string"


def clean(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return cleaning.keyed_rows(df, RULES).orderBy("source_id").collect()


def test_cleaning_rules(spark):
    rows = [
        (1, "5 St. John Rd.", "Łódź", "00-950", "NA"),
        (2, "12\tOak  St", " CITY ", "n-one", None),
        (3, "12345", "x", None, None),
        (4, None, None, None, None),
        (5, "Main St", None, "ab 1", "de"),
        (6, "st", "c", "-", "unknown"),
        (7, "#3 Elm Ln,", "c", "//", ""),
    ]
    out = {r.source_id: r for r in clean(spark, rows)}
    assert (out[1].street, out[1].city, out[1].postal_code, out[1].country) == ("5 st john road", "łódź", "00950", "na")
    assert (out[2].street, out[2].city, out[2].postal_code) == ("12 oak street", "city", None)
    assert out[3].reject_reason == "bad_street"
    assert out[4].reject_reason == "missing_street"
    assert out[5].reject_reason == "missing_city" and out[5].postal_code == "ab1"
    assert (out[6].street, out[6].postal_code, out[6].country, out[6].reject_reason) == ("st", None, None, None)
    assert (out[7].street, out[7].postal_code, out[7].country) == ("3 elm lane", None, None)
    assert out[3].address_key is None and out[1].address_key is not None


def test_cleaning_is_idempotent_and_ignores_case_and_spacing(spark):
    rows = [(1, "  Oak   Rd. ", "BERLIN", "10 115", "Germany"), (2, "oak road", "berlin", "10115", "germany"),
            (3, "12/3 Oak St", "b", None, None), (4, "12-3 Oak St", "b", None, None)]
    first = clean(spark, rows)
    again = clean(spark, [(r.source_id, r.street, r.city, r.postal_code, r.country) for r in first])
    assert [(r.street, r.city, r.postal_code, r.country) for r in first] == \
        [(r.street, r.city, r.postal_code, r.country) for r in again]
    assert first[0].address_key == first[1].address_key
    assert first[2].address_key != first[3].address_key


def test_key_distinguishes_null_positions(spark):
    rows = [(1, "a st", "c", "x", None), (2, "a st", "c", None, "x"), (3, "a st", "c", None, None)]
    keys = [r.address_key for r in clean(spark, rows)]
    assert len(set(keys)) == 3


def test_decomposed_accent_is_a_different_address(spark):
    rows = [(1, "1 rue", "caf\u00e9", None, None), (2, "1 rue", "cafe\u0301", None, None)]
    out = clean(spark, rows)
    assert out[1].city == "cafe\u0301"
    assert out[0].address_key != out[1].address_key


def test_dedupe_does_not_depend_on_partitioning(spark):
    rows = [(i, "Oak St" if i % 3 else "OAK ST.", "c", None, None) for i in range(1, 200)]
    df = cleaning.only_valid(cleaning.keyed_rows(spark.createDataFrame(rows, SCHEMA), RULES))
    a = dedup.dedupe_addresses(df).collect()
    b = dedup.dedupe_addresses(df.repartition(7)).collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]
    assert a[0].n_source_rows == 199 and a[0].first_source_id == 1


def test_missing_result_table_leaves_everything_pending(spark, tmp_path):
    from address_engine.sources.tables import read_results

    rows = spark.createDataFrame([(1, "a st", "c", None, None)], SCHEMA)
    valid = dedup.dedupe_addresses(cleaning.only_valid(cleaning.keyed_rows(rows, RULES)))
    assert dedup.exclude_existing(valid, read_results(spark, str(tmp_path / "absent"))).count() == 1


def _accept(spark, bodies, precisions=rx.DEFAULT_PRECISIONS):
    rows = [(f"k{i}", b, b is not False) for i, b in enumerate(bodies)]
    df = spark.createDataFrame([(k, None if b is False else b, f) for k, b, f in rows],
                               "address_key string, body string, found boolean")
    return {r.address_key: r for r in matching.accept_matches(df, precisions).collect()}


def cand(**kw):
    base = {"formatted_address": "x", "lat": 1.0, "lon": 2.0, "precision": "exact", "partial": False}
    base.update(kw)
    return base


def test_outcomes(spark):
    bodies = [
        json.dumps({"status": "ok", "candidates": [cand(lat=90, lon=-180)]}),      # bounds inclusive
        json.dumps({"status": "OK", "candidates": [cand()]}),                      # status kept exactly
        json.dumps({"status": "ok", "candidates": [cand(partial=None)]}),
        json.dumps({"status": "ok", "candidates": [{"formatted_address": "x", "lat": 1, "lon": 2, "precision": "exact"}]}),
        json.dumps({"status": "ok", "candidates": [cand(lat="1.0")]}),             # ill-typed number
        json.dumps({"status": "ok", "candidates": [cand(precision="street"), cand(lat=3.0)]}),
        json.dumps({"status": "error", "candidates": []}),
        '{"status":',
        None,
        False,                                                                      # no recorded reply
        json.dumps({"status": 5, "candidates": [cand()]}),
        json.dumps([{"status": "ok"}]),
        json.dumps({"status": "ok", "candidates": [cand(formatted_address=None)]}),
        json.dumps({"status": "ok", "candidates": [cand(lat=90.000001)]}),
        json.dumps({"status": "ok", "candidates": [cand(precision=None)]}),
        json.dumps({"status": "ok", "candidates": {"a": 1}}),
        "<html>made-up error page</html>",
    ]
    out = _accept(spark, bodies)
    expect = ["accepted", "no_match", "partial", "partial", "bad_coordinates", "accepted", "error", "malformed",
              "malformed", "error", "malformed", "malformed", "no_match", "bad_coordinates", "imprecise",
              "no_match", "malformed"]
    assert [out[f"k{i}"].outcome for i in range(len(bodies))] == expect
    assert out["k5"].pos == 1 and out["k5"].lat == 3.0
    assert out["k0"].lat == 90.0 and out["k0"].lon == -180.0
    assert out["k1"].formatted_address is None
    street = _accept(spark, [bodies[5]], ("exact", "street"))
    assert street["k0"].pos == 0 and street["k0"].precision == "street"


def test_each_reply_is_parsed_once(spark):
    rows = spark.createDataFrame([("k", "{}", True)], "address_key string, body string, found boolean")

    def parsers(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("parseJson")

    once = parsers(rows.select(rx.parsed("body")))
    assert once > 0
    assert parsers(matching.accept_matches(rows)) == once
    assert parsers(matching.decode_responses(rows)) == once


def test_decode_keeps_empty_replies(spark):
    df = spark.createDataFrame([("a", json.dumps({"status": "ok", "candidates": []}), True),
                                ("b", json.dumps({"status": "ok", "candidates": [cand(), cand()]}), True),
                                ("c", None, False)], "address_key string, body string, found boolean")
    rows = sorted((r.address_key, r.pos, r.status) for r in matching.decode_responses(df).collect())
    assert rows == [("a", None, "ok"), ("b", 0, "ok"), ("b", 1, "ok"), ("c", None, "error")]


def test_query_text_skips_nulls(spark):
    df = spark.createDataFrame([("5 st john road", "00950", "łódź", "na"), ("a", None, "c", None)],
                               "street string, postal_code string, city string, country string")
    assert [r.query for r in geocoding.build_queries(df).collect()] == ["5 st john road, 00950, łódź, na", "a, c"]
