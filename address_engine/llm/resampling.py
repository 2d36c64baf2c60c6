"""Importance resampling: draw documents that resemble a target collection.

Every text is described by counts of its runs of 1 to ``max_n`` words, hashed
into a fixed number of buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the documents do, and a document's weight
is the mean gain of its features.  Adding Gumbel noise to the weights and
taking the highest scores draws without replacement in proportion to the
importance weights.

Python tasks handle a batch of texts at once: the texts are joined with a
separator between them, one regular expression finds the words of all of them,
and a search among the texts' offsets tells which document a word belongs to,
so that no feature spans two documents.  Two passes read the documents, one for
the counts and one for the weights.  Only one number per bucket reaches the
driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from address_engine.llm.text import saved, work_path

# Words of lower-cased UTF-8: digits, a-z and every byte of a character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9a-z\x80-\xff]")
# Bytes of joined text whose words are held at once, so that one very long text needs no more.
CHUNK = 1 << 20


def features(texts: list[bytes], max_n: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(n, text, bucket)`` arrays, one entry for every run of ``n`` words of every text."""
    joined = b"\n".join(texts).lower()
    offsets = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    starts, words, at = [], [], 0
    while at < len(joined):
        gap = _GAP.search(joined, at + CHUNK)
        stop = gap.start() if gap else len(joined)
        # The last words of the previous chunk stay, since runs may go on from them.
        old = min(len(words), max_n - 1)
        starts, words = starts[len(starts) - old:], words[len(words) - old:]
        for m in WORD.finditer(joined, at, stop):
            starts.append(m.start())
            words.append(m[0])
        at = stop
        owner = np.searchsorted(offsets, np.array(starts, dtype=np.int64), side="right") - 1
        hashes = list(map(crc32, words))
        following = [b" " + w for w in words]
        for n in range(1, min(max_n, len(words)) + 1):
            if n > 1:  # a checksum goes on from that of the run without its last word
                hashes = list(map(crc32, following[n - 1:], hashes))
            first, last = owner[: len(owner) - n + 1], owner[n - 1:]
            new = (first == last) & (np.arange(n - 1, len(owner)) >= old)
            yield n, last[new], np.array(hashes, dtype=np.int64)[new] % buckets


def bucket_counts(docs: DataFrame, text_col: str, max_n: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, found in features([t or b"" for t in batch.column(0).to_pylist()], max_n, buckets):
                total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    parts = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long")
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
        out[bucket] = n
    return out


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket frequencies, rounded down."""
    t_all, s_all = float(target.sum() + len(target)), float(source.sum() + len(source))
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for t, s in zip(target.tolist(), source.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7, max_n: int = 2,
             buckets: int = 10_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(i, n_words, n_features, weight, score, rank)`` for every row of ``docs``.

    Of the rows with at least ``min_words`` words, ``percent`` per cent (rounded
    down) are drawn: those with the highest scores, ties to the smaller id.
    ``rank`` counts them from 1; it is NULL for the others.

    A NULL or empty text has no words, weight 0 and is never drawn unless
    ``min_words`` is 0.  A NULL id draws its noise as an empty id would.  Rows
    that repeat an id share its noise and are drawn one by one.  If ``target``
    has no words, the documents' frequencies alone decide.  Both tables may be empty.
    """
    gain = gains(bucket_counts(target, text_col, max_n, buckets), bucket_counts(docs, text_col, max_n, buckets))
    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("binary").alias("t"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_features, total = (np.zeros(size, dtype=np.int64) for _ in range(3))
            for n, text, bucket in features([t or b"" for t in batch.column(1).to_pylist()], max_n, buckets):
                count = np.bincount(text, minlength=size)
                n_words += count if n == 1 else 0
                n_features += count
                total += np.bincount(text, weights=gain[bucket], minlength=size).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                             ["i", "n_words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, f"i {rows.schema['i'].dataType.simpleString()}, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("i").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    scored = saved(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))),
                   work_path(docs, "resampling"), "scores")
    return ranked(scored, F.col("n_words") >= min_words, percent)


def ranked(scored: DataFrame, eligible, percent: int) -> DataFrame:
    """``scored`` with the ``rank`` of the highest scores among eligible rows.

    Scores are whole numbers of a narrow range, some ten thousand values however
    many rows there are.  So counts per score are added up first, and rows are
    only ordered among those of equal score.
    """
    wanted = scored.filter(eligible).count() * percent // 100
    above = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    before = scored.filter(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("n")).select(
        "score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before")).filter(F.col("before") < wanted)
    among = Window.partitionBy("score", "eligible").orderBy(F.col("i").asc_nulls_last(), "weight", "n_features")
    place = F.when(F.col("eligible"), F.col("before") + F.row_number().over(among))
    return scored.withColumn("eligible", eligible).join(before, "score", "left").withColumn("rank", place).select(
        "i", "n_words", "n_features", "weight", "score", F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank"))
