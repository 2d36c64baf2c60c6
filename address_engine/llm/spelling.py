"""Spelling variants: groups words that differ by one letter under their usual form.

Every word looks for near words, one inserted, deleted or replaced letter away,
in tries held as a distributed edge table.  A search state is ``(word, position,
node, edits)``.  A frontier of states is joined with the edges of its nodes,
which moves every state one edge down, and so on level by level; a state that
reaches the end of a word with one edit has found a neighbour.

Two choices keep the frontier small:

- Two near words share their first half or their last half.  So words are
  entered forwards and backwards, and a search starts at the node of its half.
- There is one trie for each word length, in which a word looks either for
  words of its own length or for words one letter shorter.

Words of up to 63 letters move by one letter at a time.  Longer ones move by
more, so that no search needs over 33 levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import ascii_lower, saved, work_path

LETTER = "[a-zÀ-ÿ]"


def count_words(docs: DataFrame, text_col: str, min_length: int, min_count: int) -> DataFrame:
    """``(word, n)`` for the lower-cased words of all texts that are long and frequent enough."""
    long_words = F.lit(f"{LETTER}{{{max(min_length, 1)},}}")  # shorter ones never become rows
    words = docs.select(F.explode(F.regexp_extract_all(ascii_lower(F.coalesce(text_col, F.lit(""))), long_words, F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def _cut(word: Column, first: Column, length: Column) -> Column:
    return F.substring(word, (first + 1).cast("int"), length.cast("int"))


def _step(length: Column) -> Column:
    """Letters per edge in the trie of words of one length: 1 below 64 letters, then 2, 4 and so on."""
    return F.expr(f"shiftleft(1, greatest(0, cast(floor(log2(greatest({length}, 1))) AS int) - 5))")


def trie_edges(words: DataFrame) -> DataFrame:
    """``(level, node, label, child, near)``: edges below the half of every word, both ways.

    ``near`` is the word that ends with the edge.  A node is a hash of its trie
    and prefix; results are checked at the end, so equal hashes do no harm.
    """
    both = words.select("word", F.char_length("word").alias("size"), F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    rows = both.withColumn("spelled", _spelled()).withColumn("step", _step("size")).withColumn("first", _start("size"))
    rows = rows.withColumn("level", F.explode(F.sequence(F.lit(0), F.expr("(size - 1 - first) div step").cast("int"))))
    at = F.col("first") + F.col("level") * F.col("step")
    end = at + F.col("step")
    return rows.select("level", _node("back", "size", _cut(F.col("spelled"), F.lit(0), at)).alias("node"),
                       _cut(F.col("spelled"), at, F.col("step")).alias("label"),
                       _node("back", "size", _cut(F.col("spelled"), F.lit(0), end)).alias("child"),
                       F.when(end >= F.col("size"), F.col("word")).alias("near")).distinct()


def _start(size: str) -> Column:
    """Where searches start in the trie of a length: at the half of its words, in whole steps."""
    return F.expr(f"least(({size} + back) div 2, {size} - 1) div step * step").cast("int")


def _node(back: str, size: str, prefix: Column) -> Column:
    return F.xxhash64(F.col(back), F.col(size), prefix)


def _spelled() -> Column:
    return F.when(F.col("back") == 1, F.reverse("word")).otherwise(F.col("word"))


def near_words(words: DataFrame, work: str) -> DataFrame:
    """``(word, near)`` for all pairs of ``words (word)`` that differ by one letter, in both orders."""
    edges = trie_edges(words)
    edges.write.partitionBy("level").parquet(f"{work}/edges")
    edges = words.sparkSession.read.schema(edges.schema).parquet(f"{work}/edges")
    # ``missing`` is 1 where a word looks for those one letter shorter.
    states = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"), F.lit(0).alias("edits")).withColumn(
        "missing", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "size", F.char_length("word") - F.col("missing")).filter("size > 0").withColumn("step", _step("size"))
    states = states.withColumn("position", _start("size")).withColumn(
        "node", _node("back", "size", _cut(_spelled(), F.lit(0), F.col("position"))))
    found = []
    for level in sorted(r.level for r in edges.select("level").distinct().collect()):  # at most 33
        moved = saved(move(states, edges.filter(F.col("level") == level)), work, f"level-{level}")
        left = F.char_length("word") - F.col("position")
        found.append(moved.filter(F.col("near").isNotNull() & (F.col("edits") + left == 1)))
        states = moved.filter("near IS NULL").drop("near")
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    orders = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    pairs = pairs.filter(F.levenshtein("word", "near", 1) == 1).select(
        F.explode(F.when(F.col("missing") == 1, orders).otherwise(F.slice(orders, 1, 1))).alias("p"))
    return pairs.select("p.*").distinct()


def move(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states after one edge: without edits yet, a state may take any edge within one edit, else only its own letters."""
    edges = edges.select("node", "label", "child", "near")
    size = F.char_length("label")
    kept = ["word", "back", "missing", "step"]
    free = states.filter("edits = 0").join(edges, "node")
    same = F.struct((F.col("position") + size).alias("position"), F.when(
        _cut(_spelled(), F.col("position"), size) == F.col("label"), 0).alias("edits"))
    changed = F.struct((F.col("position") + size + F.col("missing")).alias("position"), F.when(F.levenshtein(
        _cut(_spelled(), F.col("position"), size + F.col("missing")), F.col("label"), 1) == 1, 1).alias("edits"))
    free = free.select(*kept, "child", "near", F.explode(F.array(same, changed)).alias("to")).filter("to.edits IS NOT NULL")
    bound = states.filter("edits = 1").withColumn("label", _cut(_spelled(), F.col("position"), F.col("step"))).join(
        edges, ["node", "label"])
    return free.select(*kept, "near", F.col("child").alias("node"), "to.position", "to.edits").unionByName(
        bound.select(*kept, "near", F.col("child").alias("node"), (F.col("position") + size).alias("position"), "edits"))


def last_forms(forms: DataFrame, work: str) -> DataFrame:
    """``(word, root)``: the end of each chain of ``forms (word, form)``; every round doubles the links passed."""
    out, k = forms.select("word", F.col("form").alias("root")), 0
    while True:
        further = out.select(F.col("word").alias("root"), F.col("root").alias("next"))
        out = saved(out.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")), work, f"roots-{k}")
        if out.filter("moved").isEmpty():
            return out.drop("moved")
        k += 1


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                      ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of at least ``min_length`` letters and ``min_count`` uses.

    Words are runs of Latin letters, lower-cased from A to Z.  ``n_near`` counts
    the words one letter away.  The most frequent of them (ties: the first in
    code-point order) is the word's ``form`` if it is at least ``ratio`` times as
    frequent, else ``form`` and ``form_n`` are NULL.  ``root`` follows forms to the
    last, and is the word itself if it has none.

    NULL and empty texts have no words.  Repeated rows count as often as they
    occur.  No words give an empty result.  ``ratio`` must be above 1, or two
    equally frequent words would each be the other's form.
    """
    if ratio <= 1:
        raise ValueError("ratio must be above 1")
    work = work_path(docs, "spelling")
    words = saved(count_words(docs, text_col, min_length, min_count), work, "words")
    near = near_words(words.select("word"), work).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("order"), F.col("near").alias("form"))).alias("best"))
    out = words.join(best, "word", "left")
    usual = -F.col("best.order") >= ratio * F.col("n")
    out = saved(out.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
                           F.when(usual, -F.col("best.order")).alias("form_n")), work, "forms")
    roots = last_forms(out.filter("form IS NOT NULL"), work)
    return out.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
