"""Removing lines that many documents share.

Every line gets a key: the line without white space at its ends, A-Z in lower
case.  Keys are exploded as 128-bit hashes, counted by distinct document, and
those found in at least ``min_docs`` documents lose all their lines except in
the document with the largest id.  The remaining lines are put back together
in order of position.

Only hashes and positions are shuffled for the counts.  Counts are summed per
document and key before they meet at the key.  The table of shared keys is
saved and broadcast if it is small; beyond that, adaptive execution can split
the join at a very common key.

A NULL or empty text is one empty line.  A NULL id counts as one more document
with the smallest id.  Rows that share an id count as one document, and each
keeps its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import SPACE_CHARS, ascii_lower, saved, small_side, work_path

MIN_KEY_CHARS = 20
MIN_DOCS = 3


def line_keys(text: Column) -> Column:
    """The key of every line of ``text``, in order."""
    return F.transform(F.split(ascii_lower(text), "\n"), lambda x: F.btrim(x, F.lit(SPACE_CHARS)))


def shared_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(i, v, dropped)``: positions of the lines to drop for each id and text version.

    ``docs`` has columns ``i`` (id), ``v`` (hash of the text) and ``t`` (text).
    """
    long_keys = F.filter(
        F.transform(line_keys(F.col("t")), lambda x, p: F.struct(
            p.alias("p"), F.when(F.length(x) >= min_chars, F.unhex(F.md5(x))).alias("h"))),
        lambda x: x["h"].isNotNull())
    lines = docs.select("i", "v", F.explode(long_keys).alias("l")).select("i", "v", "l.p", "l.h")
    work = work_path(docs, "line_dedup")
    lines = saved(lines, work, "lines")
    common = lines.groupBy("h", "i").agg(F.lit(1).alias("one")).groupBy("h").agg(
        F.count(F.lit(1)).alias("n"), F.max("i").alias("keeper")).filter(F.col("n") >= min_docs)
    hits = lines.join(small_side(saved(common, work, "common")), "h").filter(~F.col("i").eqNullSafe(F.col("keeper")))
    return hits.groupBy("i", "v").agg(F.collect_set("p").alias("dropped"))


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with shared lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    Columns of ``docs`` named like the two counts are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("i"), F.xxhash64(text).alias("v"), text.alias("t"))
    drops = shared_lines(rows.select("i", "v", "t")).select(F.col("i").alias("_i"), F.col("v").alias("_v"), "dropped")
    joined = rows.join(drops, rows["v"].eqNullSafe(drops["_v"]) & rows["i"].eqNullSafe(drops["_i"]), "left")
    lines = F.split("t", "\n")
    n = F.size(lines)
    # Set difference of positions keeps their order and takes time linear in the lines.
    left = F.array_except(F.sequence(F.lit(0), n - 1), F.col("dropped"))
    kept = F.when(F.col("dropped").isNull(), F.col("t")).otherwise(
        F.array_join(F.transform(F.arrays_zip(left.alias("p")), lambda x: F.get(F.col("_lines"), x["p"])), "\n"))
    joined = joined.withColumn("_lines", F.when(F.col("dropped").isNotNull(), lines))
    own = [F.col("row").getField(c).alias(c) if c != text_col else kept.alias(c)
           for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*own, n.cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
