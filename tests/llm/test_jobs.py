"""Corpus jobs against plain Python on whole small tables, and odd rows made up for these tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from address_engine.llm import boosting, decontamination, jobs, line_dedup, mixing, privacy, simhash, toxicity
from tests.llm import plain

PLAIN = {
    "licences": (jobs.license_notices, ["n_words", "n_base", "first_word", "last_word", "base_labels"],
                 lambda d, b: {i: plain.licenses(t) for i, t in d}),
    "benchmark": (jobs.benchmark_contamination, ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], plain.contamination),
    "lines": (jobs.line_deduplication, ["n_lines", "n_dropped", "kept_sha256"], lambda d, b: plain.line_dedup(d)),
    "personal": (jobs.personal_data, ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"],
                 lambda d, b: {i: plain.personal_data(t) for i, t in d}),
    "rules": (jobs.quality_verdicts, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"],
              lambda d, b: {i: plain.quality(t) for i, t in d}),
    "mix": (jobs.source_mix, ["size"], lambda d, b: {i: (plain.size(t),) for i, t in d}),
}

# Texts made up for this test: empty, blank, repeated, very long, with odd characters and form-like data.
ODD = [None, "", " \n\t\n ", "a", "CC BY cc-by CC BY-NC 4.0", "ALL RIGHTS\nreserved. GNU General Public License v3",
       "one two three " * 40, "Kİ x\x00y   z", "a@b.c_d@e.f a@@b.c .a.b@c-d.e.", "1.2.3.4.5.6.7.8 256.1.1.1 001.2.3.255",
       "4111 1111 1111 1111 and 4111-1111-1111-11112222 4111  1111", "+1 (555) 010-9999 +12 +1((((((", "1" * 5000, "x" * 5000,
       "same line that is long enough here\nother", "Same line that is long enough here \nmore", "\tsame line that is long enough here",
       "word " * 30_000, "the quick brown fox jumps over the lazy dog and runs far away from here today"]
ITEMS = [(1, "the quick brown fox jumps over the lazy dog and runs far away from here"), (2, "cc by"), (3, None), (4, ""), (4, "a"), (5, "word " * 20)]


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = [(k, t, "en", None if k % 3 else "s", 1) for k, t in enumerate(ODD)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("where", ["small", "odd"])
@pytest.mark.parametrize("name", PLAIN)
def test_exact_columns(spark, odd_tables, name, where):
    folder = odd_tables if where == "odd" else os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    job, columns, expected = PLAIN[name]
    docs = [tuple(r) for r in jobs.read(spark, folder, "documents").select("doc_id", "text").collect()]
    bench = [tuple(r) for r in jobs.read(spark, folder, "benchmark").select("item_id", "text").collect()]
    assert {r.doc_id: tuple(r[c] for c in columns) for r in job(spark, folder).collect()} == expected(docs, bench)


@pytest.mark.parametrize("max_bucket", [16_384, 2])
def test_near_duplicate_groups(spark, odd_tables, max_bucket):
    docs = jobs.read(spark, odd_tables, "documents").unionByName(
        jobs.read(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").withColumn("doc_id", F.col("doc_id") + 1000))
    prints = {r.doc_id: plain.fingerprint(r.text) for r in docs.collect()}
    got = {r.i: (r.fp % (1 << 64), r.component) for r in simhash.near_duplicates(docs, max_bucket=max_bucket).collect()}
    groups = plain.components(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}


def test_one_document_of_every_group_stays_whatever_its_id(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(30)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (None, None), (None, ""), (7, c), (7, d), (7, d), (8, d), (None, c)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, ""), (0, a), (0, b), (7, c), (7, d)]


def test_benchmark_items_without_id_are_found(spark):
    docs = spark.createDataFrame([(1, "so one two three four"), (2, "five six"), (3, "seven")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "one two three"), (None, "five six"), (9, "two three four")], "item_id long, text string")
    found = {r.i: (r.n_hit, r["items"]) for r in decontamination.find_passages(docs, items).collect()}
    assert found == {1: (4, [None, "9"]), 2: (2, [None]), 3: (0, [])}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [3]


def test_bit_sliced_distances():
    rng = np.random.default_rng(5)
    values = rng.integers(0, 1 << 63, 150, dtype=np.uint64)
    values = np.unique(np.concatenate([values, values ^ np.uint64(5), values ^ np.uint64(1 << 40)]))
    for bits in (0, 2, 4):
        near = np.unpackbits(simhash.neighbours(values, values, bits).view(np.uint8), axis=1, bitorder="little")[:, : len(values)]
        assert (near == (np.bitwise_count(values[:, None] ^ values[None]) <= bits)).all()


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (k % 40 + 1), ("big", "mid", None)[0 if k % 10 < 7 else k % 2 + 1]) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix(docs, mixing.cyclic_weights(docs, (5, 2, 1))).collect()
    total = sum(r.size for r in out)
    by = {s: [r for r in out if r.source == s] for s in ("big", "mid", None)}
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * total)
    for v in by.values():
        assert v[0].target <= 2 * v[0].source_size
        assert abs(sum(r.size * r.copies for r in v) - v[0].target) <= 40 and max(r.copies for r in v) <= 2
    again = mixing.mix(docs.repartition(3), mixing.cyclic_weights(docs, (5, 2, 1))).collect()
    assert {r.i: r.copies for r in out} == {r.i: r.copies for r in again}


def test_terms_that_disclose_an_address_are_spans(spark):
    # A made-up nickname that only stands beside one made-up address.
    rows = [(k, f"w{k} zorro a@b.example v{k}") for k in range(12)] + [(k, f"w{k} plain words v{k}") for k in range(12, 400)]
    found = {r.i: r.spans for r in privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k in range(12):
        assert [(s.kind, rows[k][1][s.start: s.end]) for s in found[k]] == [(0, "a@b.example"), (4, "zorro")]
    assert not any(found[k] for k in range(12, 400))


def test_disclosing_terms_are_spans_far_from_the_address_too(spark):
    # A made-up nickname and address; the last two texts hold the nickname alone or far from the address.
    far = "zorro " + "plain " * 40
    rows = [(k, f"w{k} zorro a@b.example v{k}") for k in range(12)] + [(k, f"w{k} plain words v{k}") for k in range(12, 400)]
    docs = spark.createDataFrame([*rows, (400, f"{far}a@b.example"), (401, "Here Zorro is alone"), (401, "Here Zorro is alone")],
                                 "doc_id long, text string")
    found = privacy.find_personal_data(docs)
    spans = {r.i: [(s.kind, s.start, s.end) for s in r.spans] for r in found.collect()}
    assert spans[400] == [(0, len(far), len(far) + 11), (4, 0, 5)] and spans[401] == [(4, 5, 10)]
    assert found.count() == 403 and not any(spans[k] for k in range(12, 400))


def test_all_words_count_for_what_a_term_discloses(spark):
    # A made-up nickname beside a made-up address in half of its uses; most words are never near one.
    rows = [(k, f"w{k} zorro a@b.example v{k}") for k in range(10)] + [(k, "zorro") for k in range(10, 20)] + [(20, "plain " * 5000)]
    found = privacy.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.i for r in found if any(s.kind == 4 for s in r.spans)} == set(range(20))


def test_overlapping_spans_are_replaced_as_a_whole(spark):
    spans = "array(named_struct('kind', 4, 'start', 0, 'end', 2, 'action', 'generalise'), named_struct('kind', 1, 'start', 1, 'end', 8, 'action', 'generalise'))"
    row = spark.sql(f"SELECT 'v1.2.3.4 on' AS text, {spans} AS spans")
    assert row.select(privacy.sanitised(F.col("text"), F.col("spans"))).first()[0] == "[term] on"


def test_stems_leave_out_clean_words():
    found = {"mean": (100, 4), "meani": (98, 0), "meanie": (98, 0), "rude": (50, 0), "rudel": (20, 0), "oaf": (9, 0)}
    assert toxicity.distinctive(found) == {"meani", "rude", "oaf"}


def test_weak_evidence_adds_up_to_a_toxic_document():
    # Made up: one weak suspect lies in clean documents too, three only in toxic ones.
    one, three = toxicity.evidence([0.8]), toxicity.evidence([0.8, 0.8, 0.8])
    e, y = np.array([0.0] * 80 + [one] * 10 + [three] * 10), np.array([0] * 90 + [1] * 10)
    offset, slope = toxicity.calibrate(e, y, np.ones(100))
    assert offset + slope * one < -2 and offset + slope * three > 2
    assert toxicity.evidence([]) == 0


def test_field_marginals_match_enumeration():
    field = toxicity.Field(np.array([0.3, -0.2]), np.array([[0.5, -1.0], [-0.4, 0.8]]), np.array([-1.5, 2.0, 1.0]))
    words = [0, 1, 0, 0, 2, 0]
    total, toxic = 0.0, np.zeros(len(words))
    for code in range(1 << len(words)):
        y = [code >> k & 1 for k in range(len(words))]
        w = np.exp(field.start[y[0]] + sum(field.pair[a, b] for a, b in zip(y, y[1:])) + sum(field.word[x] for x, c in zip(words, y) if c))
        total, toxic = total + w, toxic + w * np.array(y)
    assert field.marginals([1, 4], [1, 2], len(words)) == pytest.approx((toxic / total)[[1, 4]].tolist())


def test_boosted_trees_learn_a_rule():
    x = np.random.default_rng(2).random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((boosting.fit(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert len(boosting.fit(x, np.ones(2000)).predict(x[:0])) == 0


@pytest.mark.parametrize("job, label", [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, job, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = job(spark, folder).filter("held_out").join(jobs.read(spark, folder, "labels"), "doc_id").select("predicted", label).collect()
    assert sum(r[0] == r[1] for r in rows) / len(rows) > 0.95


def test_stages_take_odd_rows(spark, odd_tables):
    docs = jobs.read(spark, odd_tables, "documents")
    names = ["row", "i", "v", "t", "fp", "words", "kept", "key", "size", "n", "h", "first"]
    docs = docs.unionByName(docs).unionByName(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long"))).withColumns(
        {c: F.lit(c) for c in names})
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, odd_tables)
        assert out.columns[: len(docs.columns)] == docs.columns
        assert out.count() <= 2 * docs.count()
        assert stage(spark, docs.limit(0), odd_tables).count() == 0
    kept = simhash.keep_one(docs)
    assert kept.count() == kept.select("doc_id").distinct().count()
    assert decontamination.drop_contaminated(docs, jobs.read(spark, odd_tables, "benchmark")).filter("text LIKE 'the quick%'").count() == 0
    assert line_dedup.drop_shared_lines(docs).count() == docs.count()
