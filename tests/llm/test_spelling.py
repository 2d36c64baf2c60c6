"""Spelling variants against a plain search that compares all words with each other."""

import random
import re
from collections import Counter

import pytest

from address_engine.llm import spelling
from tests.llm.plain import LOWER


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + 1:] == b[k + 1:] if len(a) == len(b) else a[k:] == b[k + 1:]


def plain(texts, min_length, min_count, ratio):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate(LOWER)))
    n = {w: k for w, k in n.items() if len(w) >= min_length and k >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def variants(spark, texts, **options):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0)
                  for r in spelling.spelling_variants(docs, **options).collect())


def test_short_words_of_few_letters(spark):
    """Nearly every possible word of up to five letters occurs, so that all kinds of edits do."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abÿ", k=rng.randint(1, 5))) for _ in range(1500)]
    texts = [" ".join(words[k: k + 100]) for k in range(0, len(words), 100)]
    options = {"min_length": 1, "min_count": 1, "ratio": 2}
    assert variants(spark, texts, **options) == plain(texts, **options)


def test_very_long_words(spark):
    """Made-up words around the lengths at which search steps grow, with one random edit each."""
    rng, words = random.Random(2), []
    for size in [63, 64, 128, 5000]:
        for _ in range(6):
            w = "".join(rng.choices("abc", k=size))
            k = rng.randrange(size)
            words += [w, w[:k] + w[k + 1:], w[:k] + "d" + w[k:], w[:k] + "d" + w[k + 1:]]
    options = {"min_length": 7, "min_count": 1, "ratio": 2}
    got = variants(spark, [" ".join(words)], **options)
    expected = {w: (n, near) for w, _, _, n, near, _ in plain_near(words)}
    assert {w: (n, near) for w, _, _, n, near, _ in got} == expected and len(got) == len(set(words))


def plain_near(words):
    n = Counter(words)
    return [(w, None, None, n[w], sum(one_edit(w, v) for v in n), None) for w in n]


def test_chains_of_forms(spark):
    """Each made-up word is ten times as frequent as the one before and one letter away from it."""
    texts = ["Springfeeld " * 2, "springfeild\t" * 3, "Springfield, " * 2000, "springfielt " * 200, "springfiellt " * 20, None, "", "É", "straße Straße strasse"]
    options = {"min_length": 6, "min_count": 2, "ratio": 10}
    got = variants(spark, texts, **options)
    assert got == plain(texts, **options)
    assert {w: root for w, _, root, *_ in got}["springfiellt"] == "springfield"


def test_forms_must_be_more_frequent(spark):
    with pytest.raises(ValueError, match="above 1"):
        variants(spark, ["word"], ratio=1)


@pytest.mark.parametrize("texts", [[], [None, "", "12 34"], ["aaaaaaaa aaaaaaaa"]])
def test_without_variants(spark, texts):
    assert variants(spark, texts) == plain(texts, 7, 2, 10)
