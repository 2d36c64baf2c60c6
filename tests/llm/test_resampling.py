"""Importance resampling against a plain version that counts every text on its own."""

import hashlib
import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from address_engine.llm import jobs, resampling
from tests.llm.plain import terms

SCHEMA = "doc_id long, text string"
# Made-up texts: none, empty, blank, odd characters, repeats, ties and a long one.
DOCS = [(1, None), (2, ""), (3, " \n "), (4, "word"), (5, "Alpha beta GAMMA " * 9), (6, "alpha beta gamma " * 9), (7, "É é x\x00y 12 " * 8),
        (7, "É é x\x00y 12 " * 8), (None, "beta alpha " * 15), (8, "long words here and there " * 3000)]


def plain(docs, target, percent=25, min_words=20, max_n=2, buckets=10_000):
    def found(text):
        w = terms(text)
        return [crc32(" ".join(w[k: k + n]).encode()) % buckets for n in range(1, max_n + 1) for k in range(len(w) - n + 1)]

    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(found(text))
    for _, text in target:
        t.update(found(text))
    total, wanted = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (wanted + buckets))))

    rows = []
    for i, text in docs:
        own = found(text)
        weight = sum(map(gain, own)) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(terms(text))])
    fit = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, r in enumerate(fit[: len(fit) * percent // 100], 1):
        r[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def result(df):
    return sorted((tuple(r) for r in df.select("i", "n_features", "weight", "score", "rank").collect()), key=str)


@pytest.mark.parametrize("options", [{}, {"percent": 60, "min_words": 0, "max_n": 3, "buckets": 7}, {"percent": 100, "max_n": 1}])
def test_odd_texts(spark, options):
    target = [(1, "alpha beta"), (2, None), (3, "")]
    got = resampling.resample(spark.createDataFrame(DOCS, SCHEMA), spark.createDataFrame(target, SCHEMA), **options)
    assert result(got) == plain(DOCS, target, **options)


def test_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs, target = ([tuple(r)[:2] for r in jobs.read(spark, folder, t).select(i, "text").collect()]
                    for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = sorted((tuple(r) for r in jobs.target_resampling(spark, folder).collect()), key=str)
    assert got == plain(docs, target)


def test_empty_tables(spark):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(DOCS, SCHEMA)
    assert resampling.resample(none, some).count() == 0
    assert result(resampling.resample(some, none)) == plain(DOCS, [])


def test_chunks_do_not_change_features(monkeypatch):
    texts = [(t or "").encode() for _, t in DOCS[:9]]

    def all_features():
        found = Counter()
        for n, text, bucket in resampling.features(texts, 3, 1000):
            found.update(zip([n] * len(text), text.tolist(), bucket.tolist()))
        return found

    whole = all_features()
    monkeypatch.setattr(resampling, "CHUNK", 5)
    assert all_features() == whole


def test_similar_documents_are_preferred(spark):
    """Half of these made-up documents share the target's words; so should most of those drawn."""
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(rng.choice(["oak", "elm", "ash", "fir"] if k % 2 else ["red", "blue", "pink", "grey"], 200))) for k in range(400)]
    drawn = resampling.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1, "oak elm ash fir " * 50)], SCHEMA))
    chosen = [r.i for r in drawn.filter("rank IS NOT NULL").collect()]
    assert len(chosen) == 100 and sum(i % 2 for i in chosen) >= 85  # 50 without weights
