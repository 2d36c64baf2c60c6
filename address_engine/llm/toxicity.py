"""Toxic spans by a linear-chain conditional random field.

Labels name toxic documents, not words, so the training labels of words are
derived first.  A stem (the first four or more letters of a word, or a whole
shorter word) is a suspect if its different contexts lie in toxic documents
far more often than chance allows; stems also catch endings that no labelled
document has.  Counting contexts rather than documents keeps copies of one
toxic document from marking all its words.  Suspects in toxic documents are
labelled toxic, all other words clean, and the field is trained on these
labelled word sequences.

At scoring, forward and backward passes give each word's probability of being
toxic.  All words outside the lexicon look the same to the field, so a run of
them is one power of a 2 x 2 matrix, and the passes only stop at suspects.
Neighbouring words above one half form the spans.  Some stems also begin a few
clean words, so one weak suspect proves little and several prove much: the
words' evidence is added up, and a logistic curve fitted to the training
documents turns the sum into the document's score.

NULL and empty texts have no words and get the score of a clean one.  Without
labels of both classes no word is suspect and every text gets that score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.quality_model import bounded_labels
from address_engine.llm.text import saved, terms, work_path

# Log-likelihood ratio above which a word's tie to toxic documents is no chance,
# even among hundreds of thousands of words.
MIN_EVIDENCE = 15.0
# A suspect is more than this many times as frequent in the text of toxic documents as in that of clean ones.
MIN_LIFT = 10
SHORTEST, LONGEST = 4, 8  # letters of a stem
SEQUENCE = 64
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def suspects(sample: DataFrame) -> DataFrame:
    """``(stem, toxic, clean)``: different contexts of suspect stems by class of ``sample (t, y)``."""
    near = F.transform(F.col("w"), lambda w, k: F.struct(
        w.alias("word"), F.xxhash64(F.get("w", k - 1), F.get("w", k + 1)).alias("context")))
    each = sample.select("y", terms(F.col("t")).alias("w")).select("y", F.explode(near).alias("n")).select("y", "n.*")
    contexts = each.groupBy("word", "context").agg(F.max("y").alias("y"))
    words = contexts.groupBy("word").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
    lengths = F.sequence(F.least(F.length("word"), F.lit(SHORTEST)), F.least(F.length("word"), F.lit(LONGEST)))
    stems = words.select("toxic", "clean", F.explode(F.transform(lengths, lambda n: F.left("word", n))).alias("stem"))
    counts = stems.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    base = sample.agg(F.sum(F.when(F.col("y") == 1, F.length("t")).otherwise(0)) / F.sum(F.length("t"))).first()[0]
    if not base or base >= 1:
        return counts.limit(0)
    n, toxic, clean = F.col("toxic") + F.col("clean"), F.col("toxic"), F.col("clean")
    evidence = toxic * F.log(toxic / (n * base)) + F.when(clean > 0, clean * F.log(clean / (n * (1 - base)))).otherwise(0)
    return counts.filter((toxic * (1 - base) > MIN_LIFT * clean * base) & (evidence >= MIN_EVIDENCE))


def distinctive(found: dict[str, tuple[int, int]]) -> set[str]:
    """The shortest suspects, each of which stands for all longer ones.

    ``found`` has the toxic and clean contexts by stem.  A stem gives way to
    those one letter longer if they hold at least 95 % of its toxic contexts and
    fewer clean ones: "scoundr" rather than "scou", which begins "scout" too.
    """
    longer: dict[str, tuple[int, int]] = {}
    for stem, (toxic, clean) in found.items():
        t, c = longer.get(stem[:-1], (0, 0))
        longer[stem[:-1]] = t + toxic, c + clean
    kept: set[str] = set()
    for stem in sorted(found, key=lambda w: (len(w), w)):
        (toxic, clean), (t, c) = found[stem], longer.get(stem, (0, 0))
        blurred = len(stem) >= SHORTEST and c < clean and t >= 0.95 * toxic
        if not blurred and not any(stem[:n] in kept for n in range(SHORTEST, len(stem))):
            kept.add(stem)
    return kept


class Lexicon(dict):
    """Numbers of UTF-8 words by the stem they begin with, 0 for none; looked-up words are kept."""

    def __init__(self, stems: dict[str, int]):
        super().__init__()
        self.stems = {w.encode(): k for w, k in stems.items()}
        self.whole = {w.encode() for w in stems if len(w) < SHORTEST}
        self.lengths = sorted({len(w) for w in self.stems})

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        found = next((self.stems[word[:n]] for n in self.lengths if word[:n] in self.stems
                      and (word[:n] not in self.whole or len(word) == n)), 0)
        self[word] = found
        return found

    def numbers(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").translate(_TERMS).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass(frozen=True)
class Field:
    """Log weights of a two-label chain: of a first label, of label pairs, of toxic by word."""

    start: np.ndarray
    pair: np.ndarray
    word: np.ndarray  # index 0 is any word outside the lexicon

    def _vector(self, k: int) -> np.ndarray:
        return np.array([1.0, np.exp(self.word[k])])

    def marginals(self, places: list[int], words: list[int], length: int) -> list[float]:
        """Probability of toxic at each of ``places``, which hold lexicon ``words``."""
        pair, plain = np.exp(self.pair), self._vector(0)
        step = pair * plain  # from the label before a plain word to its own label
        values, left = np.linalg.eig(step)
        values, left = values.real, left.real
        top, right = values.max(), np.linalg.inv(left)

        def run(n: int) -> np.ndarray:
            return left * (values / top) ** n @ right

        gaps = np.diff([-1, *places]) - 1
        forward, a = [], None
        for gap, w in zip(gaps, words):
            if a is None:
                a = np.exp(self.start) * self._vector(w) if gap == 0 else (
                    (np.exp(self.start) * plain) @ run(gap - 1) @ pair * self._vector(w))
            else:
                a = a @ run(gap) @ pair * self._vector(w)
            a = a / a.sum()
            forward.append(a)
        b, out = run(length - places[-1] - 1) @ np.ones(2), []
        for k in range(len(places) - 1, -1, -1):
            p = forward[k] * b
            out.append(float(p[1] / p.sum()))
            if k:
                b = run(gaps[k]) @ pair @ (self._vector(words[k]) * b)
                b = b / b.sum()
        return out[::-1]


def train(x: np.ndarray, y: np.ndarray, n_words: int, steps: int = 60, rate: float = 0.5, ridge: float = 1e-4) -> Field:
    """Fit the field to sequences ``x`` of word numbers (-1: past the end) with labels ``y``."""
    x, y = x.T, y.T  # one row per position
    length, n = x.shape
    start, pair, word = np.zeros(2), np.zeros((2, 2)), np.zeros(n_words)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (start, pair, word)]
    live = x >= 0
    here, both = live[..., None], live[1:, :, None, None]
    hot = np.eye(2)[y] * here
    seen = [hot[0].sum(0), np.einsum("tni,tnj->ij", hot[:-1], hot[1:]), np.bincount(x[live], y[live], n_words)]
    for k in range(1, steps + 1):
        emit = np.where(here, np.exp(np.stack([np.zeros(x.shape), word[x]], -1)), 1.0)
        ep, alpha, beta = np.exp(pair), np.zeros((length, n, 2)), np.ones((length, n, 2))
        for t in range(length):
            a = np.where(here[t], alpha[t - 1] @ ep * emit[t], alpha[t - 1]) if t else np.exp(start) * emit[0]
            alpha[t] = a / a.sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            b = np.where(here[t + 1], (emit[t + 1] * beta[t + 1]) @ ep.T, beta[t + 1])
            beta[t] = b / b.sum(1, keepdims=True)
        p = alpha * beta
        p = p / p.sum(2, keepdims=True) * here
        two = alpha[:-1, :, :, None] * ep * (emit * beta)[1:, :, None, :]
        two = two / two.sum((2, 3), keepdims=True) * both
        expected = [p[0].sum(0), two.sum((0, 1)), np.bincount(x[live], p[..., 1][live], n_words)]
        for w, s, e, m in zip((start, pair, word), seen, expected, moments):
            g = (s - e) / n - ridge * w
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            w += rate * (m[0] / (1 - 0.9**k)) / (np.sqrt(m[1] / (1 - 0.99**k)) + 1e-8)
    return Field(start, pair, word)


def fit(sample: DataFrame, max_sequences: int) -> tuple[dict[str, int], Field]:
    """Lexicon (stem to number, from 1) and field, learned from ``sample (t, y)``.

    All suspect stems enter the lexicon; the bounded sample bounds their number.
    """
    found = suspects(sample).collect()
    kept = distinctive({r.stem: (r.toxic, r.clean) for r in found})
    stems = {w: k for k, w in enumerate(sorted(kept), 1)}
    if not stems:
        return stems, Field(np.zeros(2), np.zeros((2, 2)), np.array([-10.0]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for b in batches:
            xs, ys = [], []
            for t, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                ids = lexicon.numbers(t)
                for k in range(0, len(ids), SEQUENCE):
                    part = ids[k: k + SEQUENCE]
                    xs.append(np.pad(part, (0, SEQUENCE - len(part)), constant_values=-1)), ys.append(y)
            yield pa.RecordBatch.from_arrays([pa.array(xs, pa.list_(pa.int64())), pa.array(ys, pa.int32())], ["x", "y"])

    parts = sample.select(F.col("t").cast("binary"), "y").mapInArrow(run, "x array<long>, y int")
    rows = parts.orderBy(F.forall("x", lambda v: v <= 0), F.xxhash64("x")).limit(max_sequences // 2).unionByName(
        parts.orderBy(F.xxhash64("x")).limit(max_sequences // 2)).toPandas()
    x = np.stack(rows["x"]).astype(np.int64)
    return stems, train(x, (x > 0) * rows["y"].to_numpy()[:, None], len(stems) + 1)


def evidence(p: list[float]) -> float:
    """How strongly words with these probabilities of being toxic speak for a toxic document."""
    return float(min(-np.log1p(-np.minimum(p, 0.9999)).sum(), 20.0))


def calibrate(e: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50, ridge: float = 0.01) -> np.ndarray:
    """Offset and slope of the logistic curve from evidence to the probability of class 1."""
    x, w = np.stack([np.ones(len(e)), e], 1), np.array([-3.0, 0.5])
    if len(set(y.tolist())) < 2:
        return w
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (weight * (y - p)) - ridge * w
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        w = w + np.clip(np.linalg.solve(bend, slope), -1, 1)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", max_labelled: int = 4_000, max_sequences: int = 2_000) -> DataFrame:
    """``(id, score, spans)`` for every row; ``spans`` holds the code points of toxic passages, end exclusive.

    ``usable`` selects the rows of ``labels`` that may be learned from; at most
    ``max_labelled`` of each class are.  The field is trained on at most
    ``max_sequences`` runs of words from their texts, half of them with suspect
    words.  A NULL or empty text scores as one without suspect words, and rows
    that repeat an id, or have none, are scored one by one.
    """
    work = work_path(docs, "toxicity")
    chosen = saved(bounded_labels(labels, label, usable, max_labelled, id_col), work, "labels")
    texts = docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("t")).join(F.broadcast(chosen), "i")
    sample = saved(texts.select("t", "y"), work, "sample")
    stems, field = fit(sample, max_sequences)

    def marked(raw: bytes | None, lexicon: Lexicon) -> tuple[list[int], list[float]]:
        numbers = lexicon.numbers(raw)
        places = np.flatnonzero(numbers).tolist()
        return places, field.marginals(places, numbers[places].tolist(), len(numbers)) if places else []

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for b in batches:
            e = [evidence(marked(t.as_py(), lexicon)[1]) for t in b.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(e, pa.float64()), b.column(1)], ["e", "y"])

    # The sample bounds each class on its own; weights restore their true shares.
    known = sample.select(F.col("t").cast("binary"), "y").mapInArrow(weigh, "e double, y int").toPandas()
    sizes = {r[0]: r[1] for r in labels.filter(usable & F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int")).count().collect()}
    shares = known["y"].map(sizes) / known["y"].map(known["y"].value_counts())
    offset, slope = calibrate(known["e"].to_numpy(), known["y"].to_numpy(), shares.to_numpy(np.float64))

    def judge(raw: bytes | None, lexicon: Lexicon) -> tuple[float, list[dict]]:
        places, p = marked(raw, lexicon)
        toxic, spans, last = {k for k, q in zip(places, p) if q > 0.5}, [], None
        if toxic:
            for k, m in enumerate(_WORD.finditer(raw.decode("utf-8", "replace").translate(_LOWER))):
                if k in toxic:
                    if last == k - 1 and spans:
                        spans[-1]["end"] = m.end()
                    else:
                        spans.append({"start": m.start(), "end": m.end()})
                    last = k
        return float(1 / (1 + np.exp(-offset - slope * evidence(p)))), spans

    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for b in batches:
            out = [judge(t.as_py(), lexicon) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array([s for s, _ in out], pa.float64()),
                                              pa.array([s for _, s in out], kind)], [id_col, "score", "spans"])

    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("binary").alias("t"))
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['i']}, score double, spans array<struct<start:int,end:int>>")
