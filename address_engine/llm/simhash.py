"""Near-duplicate documents by SimHash fingerprints and bit-sliced comparison.

A fingerprint is linked to every other one that differs in at most
``max_bits`` of its 64 bits, and documents are grouped by chains of links.

1. Python tasks compute fingerprints; equal ones are merged, so exact copies
   cost nothing further.
2. The 64 bits are cut into ``max_bits + 1`` blocks.  Linked fingerprints agree
   in at least one block, so only those sharing a block's bucket are compared.
3. In a bucket, bit ``b`` of all fingerprints is stored together, 64 to a
   machine word.  Differences to many fingerprints at once are added up in
   bitwise carry-save counters, and a block of 64 fingerprints is abandoned
   once every distance in it is above ``max_bits``.
4. A bucket returns each linked fingerprint with one representative, never its
   pairs.  The representatives' graph is contracted to components.

A bucket above ``MAX_BUCKET`` fingerprints (many variants of one document) is
not compared in one task.  Two fingerprints at most ``max_bits`` apart share a
value at most half as far from both, so its members are grouped by those
values instead.  This is exact for even ``max_bits``.

Texts without words, and NULL, have fingerprint zero and are linked like any
other.  Rows with equal text always share a group.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import saved, small_side, work_path
from address_engine.operators.components import contract
from address_engine.operators.joins import hot_keys_from_counts, lookup_join

SEED = 42
MAX_BUCKET = 16_384
BUCKET_SIZE = 1_024


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text over runs of ``shingle`` words, repeats included.

    ``bytes`` methods lower-case A-Z and split at ASCII white space only.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        spans = zip(starts[: len(words) - shingle + 1].tolist(), ends[shingle - 1:].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
    h = np.array(hashes, dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(h), 1 << 16):  # bounds the unpacked bits of a very long text
        part = h[k: k + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(h), bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function from binary texts to signed 64-bit fingerprints."""
    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        out = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), dtype=np.uint64, count=len(texts))
        return pa.array(out.view(np.int64))

    return compute


def neighbours(values: np.ndarray, queries: np.ndarray, max_bits: int, own: int | None = None) -> np.ndarray:
    """Bit matrix ``[query, value // 64]`` of the values within ``max_bits`` of each query.

    Queries taken from ``values`` at place ``own`` on are not compared with
    themselves, which would keep every one of their blocks open to the last bit.
    """
    n_words = -(-len(values) // 64)
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.zeros((64, n_words * 64), dtype=np.uint8)
    padded[:, : len(values)] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    full = np.uint64(0xFFFFFFFFFFFFFFFF)
    over = np.zeros((len(queries), n_words), dtype=np.uint64)
    if len(values) % 64:
        over[:, -1] = ~np.uint64((1 << len(values) % 64) - 1)
    if own is not None:
        at = own + np.arange(len(queries))
        over[np.arange(len(queries)), at // 64] |= np.uint64(1) << (at % 64).astype(np.uint64)
    counters = [np.zeros_like(over) for _ in range(max_bits.bit_length())]
    near = np.zeros_like(over)
    still = np.arange(n_words)  # blocks of 64 values in which some distance may still be small enough

    def too_far():
        above, equal = over.copy(), np.full_like(over, full)
        for k in reversed(range(len(counters))):
            if max_bits >> k & 1:
                equal &= counters[k]
            else:
                above |= equal & counters[k]
                equal &= ~counters[k]
        return above

    for b in range(64):
        wanted = np.where(queries >> np.uint64(b) & np.uint64(1), full, np.uint64(0))
        carry = planes[b] ^ wanted[:, None]
        for c in counters:
            carry, c[...] = c & carry, c ^ carry
        over |= carry
        if b % 8 == 7 and 16 < b < 63:
            close = (too_far() != full).any(axis=0)
            if not close.all():
                still, planes, over, counters = still[close], planes[:, close], over[:, close], [c[:, close] for c in counters]
                if not len(still):
                    return near
    near[:, still] = ~too_far()
    return near


def representatives(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The values with a link and, for each, the first value reachable through links."""
    n = len(values)
    links = np.concatenate([neighbours(values, values[k: k + 256], max_bits, own=k) for k in range(0, n, 256)])
    root = np.full(n, -1)
    unseen = np.zeros(links.shape[1] * 64, dtype=bool)
    unseen[:n] = True
    linked = np.flatnonzero(links.any(axis=1))
    for first in linked:
        if not unseen[first]:
            continue
        front = np.array([first])
        while len(front):
            unseen[front] = False
            root[front] = first
            reached = np.bitwise_or.reduce(links[front], axis=0)
            front = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little").astype(bool) & unseen)
    return values[linked], values[root[linked]]


def near_links(distinct: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """``(src, dst)`` links that connect all fingerprints of ``distinct (fp)`` at most ``max_bits`` apart."""
    if max_bits % 2 or not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be 0, 2 or 4")
    n_buckets = 1 << max(0, math.ceil(math.log2(max(distinct.count(), 1) / BUCKET_SIZE)))
    edges = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    blocks = [F.struct(F.lit(k).alias("block"), F.pmod(
        F.xxhash64(F.expr(f"shiftrightunsigned(fp, {a})").bitwiseAND(F.lit((1 << (b - a)) - 1))), F.lit(n_buckets)
    ).alias("bucket")) for k, (a, b) in enumerate(zip(edges, edges[1:]))] if max_bits else [
        F.struct(F.lit(0).alias("block"), F.pmod(F.xxhash64("fp"), F.lit(n_buckets)).alias("bucket"))]
    keyed = distinct.select("fp", F.explode(F.array(*blocks)).alias("k")).select("fp", "k.block", "k.bucket")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        a, b = representatives(np.sort(group["fp"].to_numpy()).view(np.uint64), max_bits)
        return pd.DataFrame({"src": a.view(np.int64), "dst": b.view(np.int64)})

    large = saved(keyed.groupBy("block", "bucket").count().filter(F.col("count") > max_bucket).select("block", "bucket"),
                  work_path(distinct, "simhash"), "large")
    if large.isEmpty():
        return keyed.groupBy("block", "bucket").applyInPandas(compare, "src long, dst long")
    large = small_side(large)
    small = keyed.join(large, ["block", "bucket"], "left_anti")
    masks = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.lit(",".join(str(m - (1 << 64) if m >> 63 else m) for m in masks))
    around = keyed.join(large, ["block", "bucket"], "left_semi").select("fp").distinct().select(
        "fp", F.explode(F.split(masks, ",").cast("array<bigint>")).alias("m")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("m")).alias("middle"))
    # A value between lies near at most 65 fingerprints (2,081 for four bits).
    shared = around.groupBy("middle").agg(F.min("fp").alias("dst"), F.collect_set("fp").alias("all")).filter(F.size("all") > 1)
    return small.groupBy("block", "bucket").applyInPandas(compare, "src long, dst long").unionByName(
        shared.select(F.explode("all").alias("src"), "dst"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """``(i, v, fp, root, component)`` for every row: id, hash of the text, fingerprint and its group.

    ``root`` is a fingerprint that only this group has, ``component`` the
    smallest id in it, which groups may share if ids repeat or are NULL.
    """
    work = work_path(docs, "simhash")
    rows = docs.select(F.col(id_col).alias("i"), F.xxhash64(text_col).alias("v"),
                       fingerprints(shingle)(F.col(text_col).cast("binary")).alias("fp"))
    rows = saved(rows, work, "fingerprints")
    distinct = saved(rows.groupBy("fp").agg(F.min("i").alias("first"), F.count(F.lit(1)).alias("n")), work, "distinct")
    roots = contract(near_links(distinct.select("fp"), max_bits, max_bucket), f"{work}/components")
    linked = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component"))
    labels = saved(lookup_join(linked.select("fp", "root"), smallest, "root").select("fp", "root", "component"), work, "labels")
    return lookup_join(rows, labels, "fp", hot=hot_keys_from_counts(distinct, "fp", "n"))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
             max_bits: int = 2) -> DataFrame:
    """The row with the smallest id of every group of near duplicates, unchanged.

    Where rows of the group repeat that id, one of them stays.  A row without
    an id stays only if its whole group has none, one for each such group.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    first = saved(groups.filter(F.col("i").eqNullSafe(F.col("component"))).groupBy("root", "i").agg(
        F.min("v").alias("v"), F.count(F.lit(1)).alias("n")), work_path(docs, "simhash"), "kept")
    repeated = not first.filter((F.col("n") > 1) | F.col("i").isNull()).isEmpty()
    stay = docs.join(first, docs[id_col].eqNullSafe(first["i"])
                     & (F.xxhash64(docs[text_col]) == first["v"]), "left_semi")
    return stay.dropDuplicates([id_col, text_col]) if repeated else stay
