"""Jobs with two outputs, tables replaced as a whole, large rule tables and replies that repeat a member name."""

import os
from collections import Counter

import pytest
from address_engine.operators import cleaning as ops
from address_engine.operators import matching
from address_engine.sources import versioned
from address_engine.sources.tables import CleaningRules, Tables


def rows(df):
    return Counter(map(str, df.collect()))


def test_a_table_can_be_replaced_after_an_interrupted_write(spark, tmp_path):
    root, df = str(tmp_path / "table"), spark.createDataFrame([(1,)], "n long")
    versioned.write_version(df, root)
    os.makedirs(versioned.version_path(root, 2))  # as a write that never finished leaves it
    versioned.write_version(df.selectExpr("n + 1 AS n"), root)
    assert versioned.read_current(spark, root, "n long").first().n == 2
    assert versioned.versions(spark, root) == [1, 3]


def test_twenty_thousand_rules(spark, sf_dir):
    """Rules made up so that the tables are too large for literals; the true ones are among them."""
    t = Tables(spark, sf_dir)
    tokens = spark.read.parquet(t.path("placeholders")).unionByName(spark.range(20_000).selectExpr("concat('no value ', id) AS token"))
    pairs = spark.read.parquet(t.path("abbreviations")).unionByName(
        spark.range(20_000).selectExpr("concat('zz', id) AS abbr", "concat('long', id) AS expansion"))
    rules = CleaningRules.from_frames(tokens, pairs)
    assert rules.tokens is not None and not rules.placeholders
    assert rows(ops.keyed_rows(t.raw(), rules)) == rows(ops.keyed_rows(t.raw(), t.rules()))
    odd = spark.createDataFrame([("5 Oak zz7", "No value 12", "no-value 3", None)], "street string, city string, postal_code string, country string")
    assert tuple(ops.clean_addresses(odd, rules).first()) == ("5 oak long7", None, "novalue3", None)


@pytest.mark.parametrize("body, status, lats", [
    ('{"status":"error","status":"ok","candidates":[{"lat":1,"lat":2.5,"lon":"x"}, 5]}', "ok", [2.5, None]),
    ('{"status":"ok","x":{"y":1,"y":2}}', "ok", [None]),
    ('{"status":"ok","status":7,"candidates":{"a":1}}', None, [None]),
    ('{"status":"ok","status":"ok"} x', None, [None]), ('{"status":"ok","status":"ok"},{"b":1}', None, [None]),
    ('{"status":"ok","status":"ok"}],[1', None, [None]), ('{"status":"ok","status":', None, [None]),
    ('[{"status":"ok","status":"ok"}]', None, [None]),
])
def test_the_last_of_repeated_members_holds(spark, body, status, lats):
    found = matching.decode_responses(spark.createDataFrame([("k", body, True)], "address_key string, body string, found boolean")).collect()
    assert [(r.status, r.lat) for r in sorted(found, key=lambda r: r.pos or 0)] == [(status, x) for x in lats]
