"""Packing tokenised documents into training sequences by vector best-fit.

``token_pieces`` turns documents into token ids and cuts only those that are
longer than a sequence.  ``pack`` places pieces in sequences under three
capacities: tokens, documents, and attention cost (the sum of squared piece
lengths, which is what attention within documents costs).  Pieces come in order
of falling length, and each goes where it leaves the smallest weighted norm of
what remains of all three capacities; if it fits nowhere, it opens a sequence.

Pieces are dealt at random into groups of about ``GROUP`` and packed group by
group, each in one task.  A group of that size leaves about one sequence partly
filled, so more groups cost next to nothing.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from address_engine.llm.text import saved, work_path

VOCABULARY = "byte_bpe_50k.json"
# How vocabularies of this family cut a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The faster encoder can't read longer runs of white space.
LONG_SPACE = re.compile(r"\s{100000}")
# Pieces packed together by one task.
GROUP = 16_384
# Bytes of ids that a task holds before it passes them on.
HELD_BYTES = 8 << 20


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary; names of special tokens are ordinary text."""

    def __init__(self, vocabulary: str):
        self.exact = Tokenizer.from_str(vocabulary)
        self.exact.encode_special_tokens = True
        special = {t["content"] for t in json.loads(vocabulary)["added_tokens"]}
        # The file writes each byte as a character: printable ones as they are, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {bytes(byte[c] for c in token): k for token, k in self.exact.get_vocab().items() if token not in special}
        self.fast = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            return np.array(self.exact.encode(text, add_special_tokens=False).ids, dtype="<u4")
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4")


@cache
def encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(vocabulary)


def token_pieces(docs: DataFrame, length: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary_path: str | None = None) -> DataFrame:
    """``(i, piece, start, length, ids)``: every document's token ids, in pieces of at most ``length``.

    Each document ends with the token ``end_id``, so that a NULL or empty text
    is one piece of one token.  Only a longer document is cut; its first piece
    takes what full pieces leave over.  ``ids`` holds the ids as little-endian
    unsigned 32-bit integers.  Rows that repeat an id, or have none, are
    documents of their own.
    """
    with open(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).ids
        for batch in batches:
            rows, held = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)] if len(ids) > length else [0, len(ids)]
                rows += [(row, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                held += ids.nbytes
                if held > HELD_BYTES:
                    yield table(batch, rows)
                    rows, held = [], 0
            yield table(batch, rows)

    def table(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        row, piece, start, size, ids = zip(*rows) if rows else [()] * 5
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(size, pa.int64()), pa.array(ids, pa.binary())], ["i", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_col).alias("i"), F.col(text_col).cast("string").alias("t"))
    kind = rows.schema["i"].dataType.simpleString()
    return rows.mapInArrow(run, f"i {kind}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece under capacities for tokens, documents and attention cost."""
    bins, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable")
    left = np.empty((3, len(lengths) + 1))  # of each open bin
    number = np.empty(len(lengths) + 1, dtype=np.int64)
    n_open = made = 0
    scale = weights / capacity**2
    for place, k in enumerate(order):
        if place % 1024 == 0 and n_open:  # bins that can't take the smallest piece any more are closed
            usable = np.flatnonzero((left[:, :n_open] >= _demand(lengths[order[-1]])[:, None]).all(axis=0))
            left[:, : len(usable)], number[: len(usable)], n_open = left[:, usable], number[usable], len(usable)
        need = _demand(lengths[k])
        rest = left[:, :n_open] - need[:, None]
        norm = np.where((rest >= 0).all(axis=0), scale @ (rest * rest), np.inf)
        best = int(norm.argmin()) if n_open else -1
        if best < 0 or norm[best] == np.inf:
            best, n_open = n_open, n_open + 1
            left[:, best], number[best], made = capacity, made, made + 1
        bins[k], offsets[k] = number[best], capacity[0] - left[0, best]
        left[:, best] -= need
    return bins, offsets


def _demand(length: int) -> np.ndarray:
    return np.array([length, 1, float(length) ** 2])


def pack(pieces: DataFrame, tokens: int = 2048, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.1, 0.1), group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each piece in its sequence.

    ``pieces`` needs a column ``length`` of 1 to ``tokens``; all others stay as
    they are, repeated rows included.  A sequence holds at most ``tokens``
    tokens, ``documents`` pieces and ``attention`` squared tokens; without the
    latter two only tokens bound it.  ``weights`` say how much each remaining
    capacity counts; tokens count most by default, which
    needs the fewest sequences.  A piece that no empty sequence can take makes
    the job fail.
    """
    capacity = np.array([tokens, documents or tokens, attention or tokens**2], dtype=float)
    # Once saved, a row's number is fixed, so a repeated task deals it to the same group.
    rows = saved(pieces.withColumn("_row", F.monotonically_increasing_id()), work_path(pieces, "packing"), "pieces")
    n_groups = max(1, -(-rows.count() // group))

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by("_row")
        lengths = table["length"].to_numpy()
        if len(lengths) and (lengths.min() < 1 or (_demand(lengths.max()) > capacity).any()):
            raise ValueError("a piece does not fit into an empty sequence")
        bins, offsets = best_fit(lengths, capacity, np.array(weights))
        first = table["_group"][0].as_py() << 32
        return table.drop_columns(["_row", "_group"]).append_column("sequence_id", pa.array(bins + first)).append_column(
            "offset", pa.array(offsets))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return rows.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(n_groups))).groupBy("_group").applyInArrow(place, schema)
