"""Toxic passages and their places, on texts made up for this test from neutral stand-in words."""

import random

import pytest
from pyspark.sql import functions as F

from address_engine.llm import jobs

BAD = ["grumblefrot", "snarkwozzle", "blivetgrunt"]  # made-up words that stand in for insults


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("toxic")), random.Random(7)
    plain = ["river", "house", *("".join(rng.choices("aeioulmnrst", k=6)) for _ in range(600))]
    docs, labels = [], []
    for k in range(600):
        words = rng.choices(plain, k=60)
        if k % 4 == 0:
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(BAD)
        docs.append((k, " ".join(words)))
        labels.append((k, int(k % 4 == 0)))
    docs += [(1000, None), (1001, ""), (1002, "river 😀 GRUMBLEFROT, snarkwozzle house"), (1002, "river"), (None, "blivetgrunt")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_places_of_toxic_words(spark, tables):
    text = {(r.doc_id, r.text) for r in jobs.read(spark, tables, "documents").collect()}
    found = jobs.toxicity_scores(spark, tables).collect()
    assert len(found) == len(text)
    by = {r.doc_id: r for r in found if r.doc_id is not None and r.doc_id < 1002}
    for i, t in text:
        if i is None or i >= 1002:
            continue
        r = by[i]
        marked = [t[int(a): int(b)] for a, b in (s.split(":") for s in r.spans.split(",") if s)]
        assert all(any(w in m for w in BAD) for m in marked)
        assert (r.predicted == 1) == bool(marked) == (i < 1000 and i % 4 == 0)
    odd = {r.spans for r in found if r.doc_id == 1002}
    assert odd == {"", "8:32"}  # code points, end exclusive


def test_no_documents_or_labels(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        jobs.read(spark, tables, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.toxicity_scores(spark, str(tmp_path)).count() == 0
