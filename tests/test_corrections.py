"""Corrections learnt from other source rows."""

import random

import pytest

from address_engine.operators import corrections
from address_engine.plans import corrections as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.unify_countries, jobs.UNIFY_COUNTRIES_SQL),
    (jobs.correct_spellings, jobs.CORRECT_SPELLINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert assert_same(job(spark, d), duck(d), sql) > 0


def test_country_chains_end_at_the_last_name(spark, tmp_path):
    # Made-up values: d is another spelling of c, c of b, b of a.
    rows = [(f"{s} road", "x", "1", c) for c, n in (("a", 8), ("b", 7), ("c", 4), ("d", 2)) for s in range(n)]
    rows += [(f"{s} lane", "x", "1", "e") for s in range(3)] + [("0 road", "x", None, "f"), ("0 road", "x", "1", None)]
    df = spark.createDataFrame(rows, "street string, city string, postal_code string, country string")
    got = {tuple(r) for r in corrections.country_names(df, str(tmp_path / "work")).collect()}
    assert got == {("b", "a"), ("c", "a"), ("d", "a")}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_usual_spellings_match_brute_force(spark):
    rnd = random.Random(3)
    words = {"".join(rnd.choice("aéb") for _ in range(rnd.randint(1, 6))) for _ in range(300)}
    long = "".join(rnd.choice("abc") for _ in range(64))  # words around the length from which keys are hashed
    words |= {long[:-1], long, long + "x", long + "xy", "y" + long[1:]}
    rows = [(c, w, rnd.choice([1, 2, 10, 20, 100, 1000])) for w in sorted(words) for c in ("here", "there")]
    df = spark.createDataFrame(rows, "city string, word string, weight long")
    want = {}
    for city, w, n in rows:
        near = [(-m, v) for c, v, m in rows if c == city and len(w) >= 4 and m >= 10 * n and one_edit(w, v)]
        if near:
            want[f"{city}|{w}"] = min(near)[1]
    assert {r.place: r.usual for r in corrections.spellings(df).collect()} == want
