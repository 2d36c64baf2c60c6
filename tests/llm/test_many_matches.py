"""Texts with very many matches, and the running totals that place them."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from address_engine.llm import licenses, privacy, simhash
from address_engine.llm.text import running


def test_running_totals(spark):
    rnd = random.Random(1)
    rows = [(n, [rnd.randint(-5, 9) for _ in range(n)]) for n in (0, 1, 2, 63, 64, 65, 128, 4095, 4097, 9000)]
    df = spark.createDataFrame(rows, "n int, v array<int>")
    got = df.select("n", running(F.col("v"), lambda a, b: a + b, F.lit(0)).alias("sums"),
                    running(F.col("v"), F.greatest, F.lit(-9)).alias("tops")).collect()
    for (_, v), r in zip(rows, got):
        assert r.sums == list(itertools.accumulate(v, initial=0))[:-1]
        assert r.tops == list(itertools.accumulate(v, max, initial=-9))[:-1]


def test_every_match_of_a_long_text_has_its_place(spark):
    # Made-up addresses and notices.
    n = 20_000
    text = " ".join(f"é user{i}@example.org license mit" for i in range(n))
    df = spark.createDataFrame([(1, text)], "doc_id int, text string")
    found = df.select(privacy.entities(F.col("text")).alias("e")).select(F.transform("e", lambda x: F.struct(x["start"], x["end"])).alias("e")).first().e
    assert len(found) == n and all(text[a:b] == f"user{i}@example.org" for i, (a, b) in enumerate(found))
    notices = licenses.scan_licenses(df).select("detections").first().detections
    assert [(d.first, d.last) for d in notices if d.label == "mit" and not d.suppressed] == [(6 * i + 4, 6 * i + 5) for i in range(n)]


def test_neighbours_match_brute_force():
    rnd = np.random.default_rng(2)
    values = rnd.integers(0, 1 << 63, 700, dtype=np.uint64)
    values[300:350] = values[:50] ^ (np.uint64(1) << rnd.integers(0, 64, 50).astype(np.uint64))
    values[350:380] = values[:30] ^ np.uint64(7)
    values[0] = 0
    distance = np.bitwise_count(values[:, None] ^ values[None, :])
    for bits in (0, 2, 4):
        for own, queries in ((None, values[:200]), (200, values[200:456])):
            got = simhash.neighbours(values, queries, bits, own)
            got = np.unpackbits(got.view(np.uint8), axis=1, bitorder="little")[:, :700].astype(bool)
            want = distance[:200] <= bits if own is None else distance[200:456] <= bits
            if own is not None:
                want[np.arange(256), 200 + np.arange(256)] = False
            assert (got == want).all()
