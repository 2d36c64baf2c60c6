"""Language identification against segmentations listed one by one."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from address_engine.llm import language_id as li


def ways(word, pieces):
    if not word:
        return [[]]
    return [[p, *rest] for p in pieces if word.startswith(p) for rest in ways(word[len(p):], pieces)]


def test_forward_and_backward_sum_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b"abababab", b"babababab", b" babbababa", b"babababababab"]
    rng = np.random.default_rng(3)
    table = rng.random((len(pieces), 2))
    table /= table.sum(axis=0)
    words = [b"a", b"abab", b"", b"babba", b"babbabababababab"]
    each = li.Segmentations(words, li.Vocabulary(pieces), table)
    got = each.log_probability()
    times, expected = np.array([3, 1, 4, 2, 5]), np.zeros(len(pieces))
    for k, w in enumerate(words):
        for lang in (0, 1):
            p = [math.prod(table[pieces.index(x), lang] for x in way) for way in ways(b" " + w, pieces)]
            assert got[k, lang] == pytest.approx(math.log(sum(p)))
        for way in ways(b" " + w, pieces):
            for x in way:
                expected[pieces.index(x)] += times[k] * math.prod(table[pieces.index(y), 0] for y in way) / math.exp(got[k, 0])
    assert each.expected_counts(times, len(pieces)) == pytest.approx(expected)


def test_long_words_are_scored_whole():
    """Words far beyond the range of floating-point numbers, against sums of logarithms; all pieces of the file are known."""
    vocabulary = li.read_vocabulary()
    assert max(map(len, vocabulary)) == 33 and len(vocabulary) > 39_000
    rng = np.random.default_rng(4)
    table = rng.random((len(vocabulary), 2)) ** 8
    table /= table.sum(axis=0)
    index = {p: k for k, p in enumerate(vocabulary)}
    words = [b"internationalization" * 150, "größenordnungen".encode() * 9, b"responsibilities", b"qqqq" * 700]
    each = li.Segmentations(words, li.Vocabulary(vocabulary), table)
    for w, got in zip(words, each.log_probability()):
        w = b" " + w
        alpha = np.full((len(w) + 1, 2), -np.inf)
        alpha[0] = 0
        for t in range(1, len(w) + 1):
            for n in range(1, min(t, 33) + 1):
                if (k := index.get(w[t - n: t])) is not None:
                    alpha[t] = np.logaddexp(alpha[t], alpha[t - n] + np.log(table[k]))
        assert got == pytest.approx(alpha[-1])
    counts = each.expected_counts(np.ones(4), len(vocabulary))
    assert (counts * [len(p) for p in vocabulary]).sum() == pytest.approx(sum(len(w) + 1 for w in words))


def test_identify_odd_rows(spark):
    # Sentences made up for this test.
    rows = [(k, t, lang, k) for k, (t, lang) in enumerate(
        [("the house and the river are near the old mill", "en"), ("das haus und der fluss sind nahe der alten muehle", "de")] * 6)]
    rows += [(100, None, "en", 1), (101, "", "de", 1), (102, "12 + 34 !", "en", 1), (103, "the old house", None, 1),
             (103, "der alte fluss " * 20000, None, 1), (104, "x" * 100_000, None, 1), (None, "der fluss", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    out = li.identify(docs, F.lit(True)).collect()
    assert len(out) == len(rows)
    assert sorted(r.lang_pred for r in out if r.doc_id == 103) == ["de", "en"]
    assert [r.lang_pred for r in out if r.doc_id in (100, 101, 102)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in out)
    assert {r.lang_pred for r in li.identify(docs, F.lit(False)).collect()} == {"und"}
    assert li.identify(docs.limit(0), F.lit(True)).count() == 0
