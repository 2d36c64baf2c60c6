import hashlib

import pytest

from address_engine.operators import linkage
from address_engine.operators.components import connected_components
from address_engine.operators.joins import lookup_join
from address_engine.plans import linkage as jobs
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_near_duplicates_match_brute_force(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    n = assert_same(jobs.near_duplicate_addresses(spark, d), duck(d), jobs.NEAR_DUPLICATE_ADDRESSES_SQL)
    assert n > 0


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_alias_clusters_match_transitive_closure(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(jobs.alias_clusters(spark, d), duck(d), jobs.ALIAS_CLUSTERS_SQL)


def test_blocking_finds_every_one_edit_pair(spark):
    # Streets one edit apart at the start, middle and end, with accents and
    # a composed/decomposed pair, plus pairs two edits apart that must not link.
    streets = ["oak street", "oak streets", "ok street", "oak stret", "aok street", "oak strèet",
               "oak stréet", "1 main road", "2 main road", "12 main road", "x", "y", "xy"]
    rows = [(f"k{i:02d}", s, "c", None, None) for i, s in enumerate(streets)]
    df = spark.createDataFrame(rows, "address_key string, street string, city string, postal_code string, country string")
    got = {(r.key_a, r.key_b, r.street_distance) for r in linkage.near_duplicates(df).collect()}

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    want = {(ka, kb, lev(sa, sb)) for ka, sa, *_ in rows for kb, sb, *_ in rows if ka < kb and lev(sa, sb) <= 1}
    assert got == want


def test_candidate_pairs_are_formed_once_and_not_gathered(spark):
    from address_engine.operators.probabilistic import candidate_pairs

    streets = ["a", "b", "ab", "cb", "oak street", "oak streets", "elm street", "oak avenue", "oak street", "ash streets"]
    rows = [(f"k{i}", s, "c", None, None, None) for i, s in enumerate(streets)]
    df = spark.createDataFrame(rows, "address_key string, street string, city string, postal_code string, country string, place_id string")
    pairs = candidate_pairs(df)
    got = [(r.a_address_key, r.b_address_key) for r in pairs.collect()]

    def share(s, t):
        n = max(len(s), len(t)) - 1
        h = n // 2
        return min(len(s), len(t)) >= n and (s[:h] == t[:h] or s[len(s) - (n - h):] == t[len(t) - (n - h):])

    want = [(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and share(a[1], b[1])]
    assert sorted(got) == sorted(want)
    # Pairs outnumber addresses by far: one join makes them and nothing regroups them.
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1 and "Aggregate" not in plan


def test_components_on_a_long_chain(spark, tmp_path):
    # Hashed names put the chain in no helpful order.
    n = 1500
    name = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(n)]
    nodes = spark.createDataFrame([(x,) for x in name] + [("lonely",)], "node string")
    edges = spark.createDataFrame([(name[i + 1], name[i]) for i in range(n - 1)], "src string, dst string")
    labels = linkage.clusters(connected_components(nodes, edges, str(tmp_path / "work")))
    got = {r.node: (r.label, r.cluster_size) for r in labels.collect()}
    assert got.pop("lonely") == ("lonely", 1)
    assert len(got) == n and set(got.values()) == {(min(name), n)}


def test_lookup_join_spreads_null_and_hot_keys(spark):
    rows = spark.range(40_000).selectExpr("id", "CASE WHEN id % 2 = 0 THEN NULL WHEN id % 4 = 1 THEN 'hub' ELSE 'k' || id END AS key")
    lookup = spark.createDataFrame([("hub", 1), ("k3", 2)], "key string, v int")
    joined = lookup_join(rows, lookup.repartition(2), "key")
    assert joined.count() == 40_000
    got = {r[0]: r[1] for r in joined.groupBy("v").count().collect()}
    assert got == {None: 29_999, 1: 10_000, 2: 1}


def test_em_recovers_generating_parameters():
    import itertools
    import math

    from address_engine.operators.probabilistic import LEVELS, fit_em

    sizes = list(LEVELS.values())
    lam = 0.2
    m = [[0.7, 0.2, 0.07, 0.03], [0.8, 0.15, 0.05], [0.85, 0.1, 0.05], [0.6, 0.05, 0.35]]
    u = [[0.02, 0.08, 0.3, 0.6], [0.1, 0.3, 0.6], [0.5, 0.2, 0.3], [0.01, 0.3, 0.69]]
    n = 1_000_000
    patterns = []
    for gamma in itertools.product(*[range(s) for s in sizes]):
        p = lam * math.prod(m[k][g] for k, g in enumerate(gamma)) + \
            (1 - lam) * math.prod(u[k][g] for k, g in enumerate(gamma))
        patterns.append((gamma, round(p * n)))
    got_lam, got_m, got_u = fit_em(patterns, iterations=2000, tol=1e-12)
    assert abs(got_lam - lam) < 0.02
    assert abs(got_m[0][0] - m[0][0]) < 0.05 and abs(got_u[0][3] - u[0][3]) < 0.05


def test_probabilistic_linkage_scores_every_near_duplicate(spark, odd_dir):
    scored = jobs.probabilistic_address_linkage(spark, odd_dir)
    near = jobs.near_duplicate_addresses(spark, odd_dir)
    missing = near.join(scored, ["key_a", "key_b"], "left_anti").count()
    assert missing == 0
    assert scored.filter("match_probability IS NULL OR match_probability < 0 OR match_probability > 1").count() == 0
    exact = scored.filter("street_level = 0 AND postal_level = 0 AND country_level = 0").agg({"match_probability": "min"})
    far = scored.filter("street_level = 3").agg({"match_probability": "max"})
    e, f = exact.first()[0], far.first()[0]
    if e is not None and f is not None:
        assert e > f
