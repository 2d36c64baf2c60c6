"""A learned quality score: boosted trees over statistics of whole documents.

Python tasks reduce every text to a row of statistics once.  The labelled
rows used for training are bounded by ``max_labelled``; everything is scored.

NULL and empty texts have all statistics zero and get a score like any other.
Labels that are NULL or belong to no document are ignored; without usable
labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm import boosting
from address_engine.llm.text import saved, work_path

# Kinds of bytes: other, lower case, upper case, digit, white space, line end,
# full stop and comma, other sentence marks, symbols, brackets and quotes, non-ASCII.
_KINDS = ["", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n", ".,", "!?;:",
          "#*$%&|<>~^=+_\\/@", "()[]{}\"'`-"]
_KIND = np.zeros(256, dtype=np.uint8)
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k
_KIND[128:] = len(_KINDS)
N_FEATURES = len(_KINDS) + 1 + 8


def statistics(text: bytes | None) -> np.ndarray:
    """Shares of byte kinds, lengths, and how much words and lines repeat."""
    out = np.zeros(N_FEATURES, dtype=np.float32)
    if not text:
        return out
    kinds = np.bincount(_KIND[np.frombuffer(text, dtype=np.uint8)], minlength=len(_KINDS) + 1)
    words, lines = text.split(), text.split(b"\n")
    n, k = max(len(words), 1), len(_KINDS) + 1
    pairs = set(zip(words, words[1:]))
    out[:k] = kinds / len(text)
    out[k:] = [np.log1p(len(text)), np.log1p(len(words)), kinds[1:4].sum() / n, kinds[8] / n, kinds[7] / n,
               len(set(words)) / n, len(pairs) / max(len(words) - 1, 1), len(set(lines)) / len(lines)]
    return out


def features(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(i, x)``: id and statistics of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [statistics(t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(x, pa.list_(pa.float32()))], ["i", "x"])

    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("binary").alias("t"))
    return rows.mapInArrow(run, f"i {dict(rows.dtypes)['i']}, x array<float>")


def bounded_labels(labels: DataFrame, label: str, usable: Column, limit: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``limit`` labelled ids of each class, ``(i, y)``, chosen by a hash of the id."""
    rows = labels.filter(usable & F.col(id_col).isNotNull()).select(F.col(id_col).alias("i"), F.col(label).cast("int").alias("y"))
    one_class = [rows.filter(F.col("y") == y).distinct().orderBy(F.xxhash64("i"), "i").limit(limit) for y in (0, 1)]
    return one_class[0].unionByName(one_class[1])


def score_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", max_labelled: int = 10_000) -> DataFrame:
    """``(id, score)`` for every row of ``docs``; higher means label 1 is likelier.

    ``usable`` selects the rows of ``labels`` that may be learned from; at most
    ``max_labelled`` of each class are.
    """
    work = work_path(docs, "quality_model")
    rows = saved(features(docs, id_col, text_col), work, "features")
    chosen = saved(bounded_labels(labels, label, usable, max_labelled, id_col), work, "labels")
    sample = rows.join(F.broadcast(chosen), "i").select("x", "y").toPandas()
    if len(sample):
        forest = boosting.fit(np.stack(sample["x"]).astype(np.float64), sample["y"].to_numpy(np.float64))
    else:
        forest = boosting.fit(np.zeros((0, N_FEATURES)), np.zeros(0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = b.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(forest.predict(x))], [id_col, "score"])

    return rows.mapInArrow(run, f"`{id_col}` {dict(rows.dtypes)['i']}, score double")
