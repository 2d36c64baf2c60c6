"""Finding benchmark passages in documents by a prefix-filtered join.

An item's windows are its runs of ``window`` consecutive words; an item with
fewer words is one window.  A document that contains a window contains every
word of it, in particular the rarest one, so the join needs only that word:

1. Count the benchmark's words over all documents.
2. Give each window its rarest word as anchor (the necessary prefix of its
   words in order of rarity).  Neighbouring windows mostly share an anchor.
3. Join document words with anchors.  A document word travels with the words
   around it, as many as a window can reach, so length and position bounds and
   the exact comparison need nothing else of the text.
4. From a matching anchor, extend to both sides while the words agree.  A run
   at least one window long is exactly the union of the windows around it.

Runs of one document are merged by position, so overlapping windows and items
count each word once.  NULL and empty texts have no words and never match.
Rows with the same id and text share their result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from address_engine.llm.text import let, membership, saved, small_side, terms, work_path

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is hit.
MAX_WORDS_PER_HIT = 20


def _context(words: Column, p: Column, reach: int) -> list[Column]:
    """Up to ``reach`` words before position ``p``, nearest first, and after it."""
    before = F.slice(words, F.greatest(p - reach, F.lit(0)) + 1, F.least(p, F.lit(reach)))
    return [F.reverse(before).alias("before"), F.slice(words, p + 2, F.lit(reach)).alias("after")]


def _agreement(a: Column, b: Column) -> Column:
    """Number of equal elements at the start of two arrays."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return let(same, lambda s: let(F.array_position(s, F.lit(False)).cast("int"),
                                   lambda k: F.when(k == 0, F.size(s)).otherwise(k - 1)))



def anchors(items: DataFrame, frequency: DataFrame, window: int) -> DataFrame:
    """``(word, item, before, after, need)``: the rarest word of every window, once each.

    ``items`` has ``item`` and ``words``; ``frequency`` has ``word`` and ``n``.
    """
    spread = items.select("item", "version", F.size("words").alias("size"), F.posexplode("words").alias("p", "word"))
    ranked = spread.join(frequency, "word", "left").select(
        "item", "version", "p", "size", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "p").alias("r"))
    ahead = Window.partitionBy("item", "version").orderBy("p").rowsBetween(0, window - 1)
    chosen = ranked.select("item", "version", "p", "size", F.min("r").over(ahead).alias("r")).filter(
        F.col("p") <= F.greatest(F.col("size") - window, F.lit(0)))
    chosen = chosen.select("item", "version", F.col("r.p").alias("at")).distinct()
    chosen = chosen.select(F.col("item").alias("_item"), F.col("version").alias("_version"), "at")
    same = (F.col("version") == F.col("_version")) & F.col("item").eqNullSafe(F.col("_item"))
    return chosen.join(items, same).select(
        F.get("words", F.col("at")).alias("word"), "item", *_context(F.col("words"), F.col("at"), window - 1),
        F.least(F.size("words"), F.lit(window)).alias("need"))


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``(i, v, n_words, n_hit, items)`` for every row of ``docs``.

    ``i`` is the document id and ``v`` a hash of its text; ``n_hit`` counts the
    words inside any occurrence of a window and ``items`` lists the items found
    as strings in order.  Items without an id are searched for like others and
    listed as one NULL, which comes first.  Rows alike in id and text appear as
    often as in ``docs``.
    """
    work = work_path(docs, "decontamination")
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), terms(F.col(item_text_col)).alias("words"))
    items = items.filter(F.size("words") > 0).distinct().withColumn("version", F.xxhash64("words"))
    items = saved(items, work, "items")
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(F.col(id_col).alias("i"), F.xxhash64(text).alias("v"), terms(text).alias("words"))

    vocabulary = items.select(F.explode("words").alias("word")).distinct()
    seen = words.select(F.explode(F.filter("words", membership(vocabulary, "word"))).alias("word"))
    frequency = seen.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    index = saved(anchors(items, frequency, window), work, "anchors")

    is_anchor = membership(index.select("word").distinct(), "word")

    def candidates(w):
        at = F.filter(F.transform(w, lambda x, p: F.when(is_anchor(x), p)), lambda p: p.isNotNull())
        return F.transform(at, lambda p: F.struct(p.alias("p"), F.get(w, p).alias("word"), *_context(w, p, window - 1)))

    scanned = saved(words.select("i", "v", F.size("words").cast("long").alias("n_words"),
                                 let(F.col("words"), candidates).alias("c")), work, "candidates")
    found = scanned.select("i", "v", F.explode("c").alias("c")).select("i", "v", "c.*")
    runs = found.join(small_side(index).select("word", "item", F.col("before").alias("b"), F.col("after").alias("a"), "need"),
                      "word").select("i", "v", "item", "p", "need",
                                     _agreement(F.col("before"), F.col("b")).alias("left"),
                                     _agreement(F.col("after"), F.col("a")).alias("right"))
    runs = runs.filter(F.col("left") + F.col("right") + 1 >= F.col("need")).select(
        "i", "v", "item", (F.col("p") - F.col("left")).alias("start"), (F.col("p") + F.col("right") + 1).alias("end"))
    runs = runs.distinct()
    # Each run adds the words beyond the furthest end so far.
    earlier = Window.partitionBy("i", "v").orderBy("start", "end", "item").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(earlier), F.lit(0))
    hits = runs.select("i", "v", "item", F.greatest(F.col("end") - F.greatest("start", reached), F.lit(0)).alias("new"))
    hits = hits.groupBy("i", "v").agg(F.sum("new").alias("n_hit"), F.sort_array(F.collect_set(F.struct("item"))).alias("items"))
    hits = hits.select(F.col("i").alias("_i"), F.col("v").alias("_v"), "n_hit", F.col("items.item").alias("items"))
    rows = scanned.select("i", "v", "n_words")
    return rows.join(hits, rows["v"].eqNullSafe(hits["_v"]) & rows["i"].eqNullSafe(hits["_i"]), "left").select(
        "i", "v", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def contaminated() -> Column:
    """Whether a row of ``find_passages`` holds enough benchmark text to be dropped."""
    return (F.col("n_hit") > 0) & (MAX_WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, unchanged."""
    bad = find_passages(docs, benchmark, id_col, text_col).filter(contaminated()).select("i", "v").distinct()
    bad = small_side(saved(bad, work_path(docs, "decontamination"), "contaminated"))
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.join(bad, (F.xxhash64(text) == bad["v"]) & docs[id_col].eqNullSafe(bad["i"]), "left_anti")
