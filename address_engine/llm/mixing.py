"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a share of a total budget of words in proportion to its
weight, but at most ``max_epochs`` times its own size; what a capped source
leaves over goes to the others by weight.  A source first contributes all its
documents once per complete epoch.  The rest is drawn by the method of
Efraimidis and Spirakis: each document gets an exponential key divided by its
quality weight, and documents are taken in order of key until the budget is
reached.  A document counts as inside the budget if its middle word is.

A large source is never sorted as a whole.  Keys are mapped to ``BUCKETS``
ranges whose sums show in which range the budget ends; only the documents of
that range are sorted.

Keys come from a hash of id and text, so reruns agree.  Rows alike in id and
text have equal keys and are taken together.  NULL is a source of its own, and
a NULL text has size 0 and is taken with its source's first documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from address_engine.llm.text import SPACE, saved, small_side, split_words, work_path

BUCKETS = 1 << 12


def quality_weight(text: Column, size: Column) -> Column:
    """A weight in (0, 1] that falls with the number of symbols per word."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>!]"))
    return 1 / (1 + symbols / F.greatest(size, F.lit(1)))


def targets(sizes: DataFrame, weights: DataFrame, share: float = 1.5, max_epochs: int = 2) -> DataFrame:
    """``sizes (source, source_size)`` with the ``target`` words of each source.

    ``weights`` has ``source`` and ``weight``.  With sources ordered by
    cap per weight, the level at which the uncapped ones share what is left
    is the largest of the levels computed at each position.
    """
    w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
    s = sizes.join(w, sizes["source"].eqNullSafe(w["_s"])).drop("_s").withColumn(
        "cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = [F.col("cap") / F.col("weight"), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rest = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    s = s.withColumn("level", (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    return s.select("source", "source_size",
                    F.least("cap", F.max("level").over(everything) * F.col("weight")).alias("target"))


def sized_rows(docs: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """``(row, i, source, size, key, bucket)`` of every row; smaller keys are taken first.

    ``row`` holds all columns of ``docs`` and costs nothing where it isn't used.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("i"), F.col(source_col).alias("source"),
                       text.alias("t"), F.size(split_words(text, SPACE)).cast("long").alias("size"))
    rows = rows.select("row", "i", "source", "size", F.xxhash64(F.lit(seed), "i", "t").alias("h"),
                       quality_weight(F.col("t"), F.col("size")).alias("w"))
    u = (F.expr("shiftrightunsigned(h, 11)") + 0.5) / float(1 << 53)
    key = F.when(F.col("size") == 0, 0.0).otherwise(-F.log(u) / F.col("w"))
    rows = rows.select("row", "i", "source", "size", F.struct(key.alias("x"), "h").alias("key"))
    return rows.withColumn("bucket", F.floor((1 - F.exp(-F.col("key.x"))) * (BUCKETS - 1)).cast("int"))


def cuts(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with complete ``epochs`` and ``cut``, the last key of the fractional selection.

    ``cut`` is NULL if nothing beyond the complete epochs is taken.
    """
    plan = plan.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                           .otherwise(1).cast("int"))
    plan = plan.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
    p = plan.select(F.col("source").alias("_s"), "rest")
    running = Window.partitionBy("source").orderBy("bucket")
    sums = sums.withColumn("upto", F.sum("n").over(running))
    last = sums.join(p, sums["source"].eqNullSafe(p["_s"])).filter(F.col("upto") >= F.col("rest")).groupBy("source", "rest").agg(
        F.min(F.struct("bucket", (F.col("upto") - F.col("n")).alias("start"))).alias("b"))
    last = last.select(F.col("source").alias("_s"), F.col("b.bucket").alias("_b"), "b.start", "rest")
    edge = rows.join(last, rows["source"].eqNullSafe(last["_s"]) & (rows["bucket"] == last["_b"]))
    through = F.col("start") + F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size") / 2
    edge = edge.withColumn("_inside", through <= F.col("rest"))
    cut = edge.groupBy("source").agg(F.max(F.when(F.col("_inside"), F.col("key"))).alias("cut"),
                                     F.min(F.col("bucket")).alias("edge"))
    cut = cut.select(F.col("source").alias("_s"), "cut", "edge")
    return plan.join(cut, plan["source"].eqNullSafe(cut["_s"]), "left").drop("_s")


def mix(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        share: float = 1.5, max_epochs: int = 2, seed: int = 11) -> DataFrame:
    """``(row, i, source, size, source_size, target, copies)``: how often the mix takes each row.

    ``weights (source, weight)`` has one row per source; a source without a
    weight is left out of the result.
    """
    work = work_path(docs, "mixing")
    every = sized_rows(docs, id_col, text_col, source_col, seed)
    rows = saved(every.drop("row", "i"), work, "rows")
    sizes = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size")), work, "sources")
    plan = small_side(saved(cuts(rows, targets(sizes, weights, share, max_epochs)), work, "plan"))
    plan = plan.withColumnRenamed("source", "_s")
    drawn = (F.col("bucket") < F.col("edge")) | ((F.col("bucket") == F.col("edge")) & (F.col("key") <= F.col("cut")))
    return every.join(plan, every["source"].eqNullSafe(plan["_s"])).select(
        "row", "i", "source", "size", "source_size", "target",
        (F.col("epochs") + F.coalesce(drawn, F.lit(False)).cast("int")).alias("copies"))


def mixed_documents(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each repeated once per copy, with a column ``copy`` from 1."""
    taken = mix(docs, weights, **options).filter(F.col("copies") > 0)
    rows = taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
    return rows.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copy"],
                       F.col("_copy").alias("copy"))


def cyclic_weights(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``(source, weight)``: ``weights`` dealt in turn to the sources by code point, NULL last."""
    sources = docs.select(F.col(source_col).alias("source")).distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                          (rank % len(weights)).cast("int")).alias("weight"))
