"""Language identification by unigram pieces, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
The probability of a word is the sum, over all ways to cut it into pieces, of
the product of their probabilities; a forward pass over the word's bytes gives
it without listing the ways.  A text's score for a language is the sum of its
words' logarithms.

The piece probabilities are fitted by expectation maximisation to the word
counts of every labelled document: Spark counts words per language, and each
step computes expected piece counts in parallel and sums them per piece.
Only the piece table, bounded by the vocabulary times the languages, reaches
the driver.

The vocabulary is a file of base64 pieces and ranks that holds every single
byte, so any word has a segmentation.  A text that is NULL or has no letter
gets the language ``und`` with score 0, as do all texts if nothing is labelled.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import saved, work_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHORT = 8  # bytes, one machine word; longer pieces are looked up on their own
LONG_WORD = 48  # bytes; the probabilities of longer words need scaling on the way
_SCALE = 200.0  # per byte, keeps products of probabilities in range
_CACHE = 64 << 20  # bytes of words and scores that a worker remembers
_CHUNK = 400_000  # bytes of words times languages handled at once

# Everything but letters separates words; A-Z becomes lower case.
_LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Pieces of a rank file; the default file lies in the folder ``TOKENIZER_DIR`` names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]) for line in f if line.strip()]
    # Only pieces that can occur in a word: a leading blank, then bytes that separate nothing.
    return [p for p in pieces if p[:1] + p[1:].translate(_LETTERS) == p and b" " not in p[1:]
            and (p[:1] == b" " or p.translate(_LETTERS) == p)]


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words."""
    return text.translate(_LETTERS).split()


class Vocabulary:
    """Pieces of up to eight bytes by length, each as one integer, in order for binary search; longer ones by their start."""

    def __init__(self, pieces: list[bytes]):
        self.size, self.by_length = len(pieces), []
        for n in range(1, SHORT + 1):
            ids = np.array([k for k, p in enumerate(pieces) if len(p) == n], dtype=np.int64)
            keys = np.array([int.from_bytes(pieces[k], "little") for k in ids], dtype=np.uint64)
            order = np.argsort(keys)
            self.by_length.append((keys[order], ids[order]))
        self.long = {p: k for k, p in enumerate(pieces) if len(p) > SHORT}
        self.lengths: dict[int, set[int]] = {}
        for p in self.long:
            self.lengths.setdefault(int.from_bytes(p[:SHORT], "little"), set()).add(len(p))
        self.starts = np.array(sorted(self.lengths), dtype=np.uint64)

    def find(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``[length - 1, place]``: the short piece of each length at each place of ``flat``, or ``size`` for none.

        Long pieces are rare and come as rows ``(place, length, piece)``.
        """
        out = np.full((SHORT, len(flat)), self.size, dtype=np.int64)
        keys = np.zeros(len(flat), dtype=np.uint64)
        for n, (known, ids) in enumerate(self.by_length):
            keys[: len(flat) - n] |= flat[n:].astype(np.uint64) << np.uint64(8 * n)
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                out[n] = np.where(known[at] == keys, ids[at], self.size)
                out[n, len(flat) - n:] = self.size
        rows, raw = [], flat.tobytes()
        if len(self.starts):
            at = np.minimum(np.searchsorted(self.starts, keys), len(self.starts) - 1)
            places = np.flatnonzero(self.starts[at] == keys)
            for place, key in zip(places.tolist(), keys[places].tolist()):
                for n in self.lengths[key]:
                    if (piece := self.long.get(raw[place: place + n])) is not None:
                        rows.append((place, n, piece))
        return out, np.array(rows, dtype=np.int64).reshape(-1, 3)


class Segmentations:
    """All segmentations of a batch of words under several languages' piece probabilities.

    The words stand one after the other, longest first, each after a blank, which
    marks its start for the vocabulary, and before a zero byte, which no piece holds.  ``table`` is ``[piece, language]``.

    If a word is long, forward sums are scaled anew at every byte, and ``shift``
    holds the logarithms of their scales.
    """

    def __init__(self, words: list[bytes], vocabulary: Vocabulary, table: np.ndarray):
        self.length = np.array([len(w) + 1 for w in words], dtype=np.int64)
        self.order = np.argsort(-self.length, kind="stable")
        flat = np.frombuffer(b"".join(b" " + words[k] + b"\0" for k in self.order), dtype=np.uint8)
        self.longest_first = self.length[self.order]
        self.base = np.concatenate(([0], np.cumsum(self.longest_first + 1)[:-1])).astype(np.int64)
        self.piece, long = vocabulary.find(flat)
        self.table = np.vstack([table, np.zeros((1, table.shape[1]))])
        last = int(self.length.max(initial=0))
        # Long pieces in order of how far into its word each one ends.
        depth = long[:, 0] + long[:, 1] - self.base[np.searchsorted(self.base, long[:, 0], side="right") - 1]
        self.long = long[np.argsort(depth, kind="stable")]
        self.until = np.searchsorted(np.sort(depth), np.arange(last + 2))
        self.alpha, self.shift = np.zeros((len(flat), table.shape[1])), None
        if last > LONG_WORD:
            self.shift = np.zeros_like(self.alpha)
        self.alpha[self.base] = 1
        for t in range(1, last + 1):
            at = self.base[: np.searchsorted(-self.longest_first, -t, side="right")] + t
            if self.shift is not None:
                self.shift[at] = self.shift[at - 1]
            n = np.arange(1, min(t, SHORT) + 1)[:, None]
            self.alpha[at] = (self.alpha[at - n] * self.use(self.piece[n - 1, at - n], at - n, n)).sum(axis=0)
            start, n, piece = self.long_pieces(t)
            if len(start):
                np.add.at(self.alpha, start + n, self.alpha[start] * self.use(piece, start, n))
            if self.shift is not None:
                top = np.where(self.alpha[at] > 0, self.alpha[at], 1)
                self.alpha[at] /= top
                self.shift[at] += np.log(top)
        self.total = np.maximum(self.alpha[self.base + self.longest_first], 1e-300)

    def long_pieces(self, t: int) -> np.ndarray:
        """Start, length and piece of the long pieces that end ``t`` bytes into their words."""
        return self.long[self.until[t]: self.until[t + 1]].T

    def use(self, piece: np.ndarray, start: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The scaled probability of using pieces of ``n`` bytes from ``start`` on, ``[..., language]``."""
        used = self.table[piece] * np.power(_SCALE, n)[..., None]
        return used if self.shift is None else used * np.exp(self.shift[start] - self.shift[start + n])

    def log_probability(self) -> np.ndarray:
        """``[word, language]``, in the order of the words given."""
        out = np.empty_like(self.total)
        shift = 0 if self.shift is None else self.shift[self.base + self.longest_first]
        out[self.order] = np.log(self.total) + shift - self.longest_first[:, None] * np.log(_SCALE)
        return out

    def expected_counts(self, times: np.ndarray, size: int) -> np.ndarray:
        """Expected uses of each piece under the first language if word ``k`` occurs ``times[k]`` times."""
        beta, uses = np.zeros(len(self.alpha)), []
        beta[self.base + self.longest_first] = times[self.order] / self.total[:, 0]
        for t in range(int(self.length.max(initial=0)), 0, -1):
            # All that follows the pieces ending here has been added up, so their uses can be passed on.
            at = self.base[: np.searchsorted(-self.longest_first, -t, side="right")] + t
            n = np.arange(1, min(t, SHORT) + 1)[:, None]
            piece = self.piece[n - 1, at - n]
            after = self.use(piece, at - n, n)[..., 0] * beta[at]
            beta[at - n] += after
            uses.append((piece.ravel(), (self.alpha[at - n, 0] * after).ravel()))
            start, n, piece = self.long_pieces(t)
            if len(start):
                after = self.use(piece, start, n)[:, 0] * beta[start + n]
                np.add.at(beta, start, after)
                uses.append((piece, self.alpha[start, 0] * after))
        pieces, counts = (np.concatenate(x) for x in zip(*uses)) if uses else (np.empty(0, int), None)
        return np.bincount(pieces, counts, size + 1)[:size]


def batches_of(words: list[bytes], size: int) -> Iterator[list[int]]:
    """Numbers of ``words`` in batches of about ``size`` bytes, long words apart from the others."""
    for long in (False, True):
        part, held = [], 0
        for k, w in enumerate(words):
            if (len(w) >= LONG_WORD) == long:
                part.append(k)
                held += len(w) + 2
                if held > size:
                    yield part
                    part, held = [], 0
        if part:
            yield part


def count_words(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, word, n)`` over all rows of ``docs``; tasks add up their own words first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            by: dict[str, Counter] = {}
            for lang, text in zip(b.column(0).to_pylist(), b.column(1)):
                by.setdefault(lang, Counter()).update(words_of(text.as_py()))
            for lang, words in by.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()),
                     pa.array(words.values(), pa.int64())], ["lang", "word", "n"])

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("binary").alias("t"))
    counted = rows.filter("lang IS NOT NULL AND t IS NOT NULL").mapInArrow(run, "lang string, word binary, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def fit(counts: DataFrame, vocabulary: list[bytes], steps: int = 2) -> tuple[list[str], np.ndarray]:
    """Languages in order and the piece probabilities ``[language, piece]``."""
    spark = counts.sparkSession
    languages = sorted(r.lang for r in counts.select("lang").distinct().collect())
    pieces = Vocabulary(vocabulary)
    place = {lang: k for k, lang in enumerate(languages)}
    table = np.full((len(languages), len(vocabulary)), 1 / len(vocabulary))
    for _ in range(steps):
        model = spark.sparkContext.broadcast((pieces, place, table))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces, place, table = model.value
            total = np.zeros_like(table)
            for b in batches:
                langs = np.array([place[x] for x in b.column(0).to_pylist()])
                words, times = b.column(1).to_pylist(), b.column(2).to_numpy()
                for k in np.unique(langs):
                    own = np.flatnonzero(langs == k)
                    for part in batches_of([words[i] for i in own], _CHUNK):
                        each = Segmentations([words[i] for i in own[part]], pieces, table[k][:, None])
                        total[k] += each.expected_counts(times[own[part]], pieces.size)
            lang, piece = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(piece), pa.array(total[lang, piece])],
                                             ["lang", "piece", "n"])

        sums = counts.select("lang", "word", "n").mapInArrow(run, "lang long, piece long, n double").groupBy(
            "lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        table = np.full(table.shape, 0.01)
        table[sums["lang"], sums["piece"]] += sums["n"]
        table /= table.sum(axis=1, keepdims=True)
    return languages, table


class Scorer:
    """Log probabilities of words for all languages.

    A broadcast scorer lives as long as the Python worker, so the words it has
    met are remembered from task to task, up to ``_CACHE`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, table: np.ndarray):
        self.vocabulary, self.table = vocabulary, table
        self.known: dict[bytes, int] = {}
        self.scores, self.held = np.zeros((0, table.shape[1])), 0

    def learn(self, words: set[bytes]) -> None:
        if self.held > _CACHE:
            self.known, self.scores, self.held = {}, self.scores[:0], 0
        new = list(words - self.known.keys())
        self.held += sum(map(len, new)) + len(new) * (100 + 8 * self.table.shape[1])
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        scores = np.empty((len(new), self.table.shape[1]))
        for part in batches_of(new, _CHUNK // self.table.shape[1]):
            scores[part] = Segmentations([new[k] for k in part], self.vocabulary, self.table).log_probability()
        self.scores = np.concatenate([self.scores, scores])

    def total(self, words: list[bytes]) -> np.ndarray:
        """Log probability of all ``words``, which ``learn`` has seen, by language."""
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))].sum(axis=0)


def identify(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             vocabulary_path: str | None = None) -> DataFrame:
    """``(id, lang_pred, score)`` for every row of ``docs``.

    ``usable`` selects the rows whose language may be learned from.  ``score``
    is the language's share of the probability over all languages.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    counts = saved(count_words(docs.filter(usable), lang_col, text_col), work_path(docs, "language_id"), "words")
    languages, table = fit(counts, vocabulary)
    if not languages:
        return docs.select(F.col(id_col), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer(Vocabulary(vocabulary), table.T.copy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, sure = [], []
            for first in range(0, len(b), 500):
                part = b.slice(first, 500)
                texts = [words_of(t) if ok and t else [] for t, ok in zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
                scorer.value.learn(set().union(*texts))
                for words in texts:
                    if not words:
                        best.append("und"), sure.append(0.0)
                        continue
                    total = scorer.value.total(words)
                    top = int(total.argmax())
                    best.append(languages[top]), sure.append(float(1 / np.exp(total - total[top]).sum()))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(best, pa.string()), pa.array(sure, pa.float64())],
                                             [id_col, "lang_pred", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("binary").alias("t"), letters.alias("ok"))
    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['i']}, lang_pred string, score double")
