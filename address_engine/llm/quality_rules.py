"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it.  Rules differ widely in cost (a
length against a search for repeated phrases) and in how much they reject, so
``order_rules`` measures both on a small sample and sorts the rules by
rejections per second.  The cascade then evaluates a rule only for documents
that all earlier rules let pass.  The order changes the cost of a run, never
its verdicts.

A NULL text is an empty one, which the minimum length rejects.  Repeated rows
are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import SPACE, let, saved, split_words, work_path

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_SYMBOLS_PER_100_WORDS = 40
MAX_DUPLICATE_LINE_PERCENT = 60
MAX_MEAN_WORD_LENGTH = 40


@dataclass(frozen=True)
class Rule:
    """A named condition that rejects a document; never NULL."""

    name: str
    rejects: Column


def repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Windows are compared by a 64-bit hash.  Most texts repeat none, which
    comparing the number of distinct hashes shows without sorting.
    """
    def covered(h):
        marked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))

        def positions(s):
            def same(x, k):
                return F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))

            again = F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(again, lambda x: x["i"]))

        # Overlapping windows share words: each adds at most its distance from the last.
        def total(p):
            added = F.transform(p, lambda x, k: F.coalesce(F.least(x - F.get(p, k - 1), F.lit(3)), F.lit(3)))
            return F.aggregate(added, F.lit(0), lambda a, x: a + x)

        return let(let(marked, positions), total)

    def windows(w):
        heads = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(heads, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))

    return let(let(words, windows),
               lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))).cast("long")


def text_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Counts over a whole text and its words that the rules use, each a separate expression."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
    }


def standard_rules(s: dict[str, Column]) -> list[Rule]:
    """The rules in use, over the statistics of ``text_statistics`` or columns holding them."""
    return [
        Rule("too_short", s["n_words"] < MIN_WORDS),
        Rule("repeats_itself", 100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"]),
        Rule("symbols", 100 * s["n_symbols"] > MAX_SYMBOLS_PER_100_WORDS * s["n_words"]),
        Rule("duplicate_lines", 100 * s["n_dup_lines"] > MAX_DUPLICATE_LINE_PERCENT * s["n_lines"]),
        Rule("long_words", s["word_chars"] > MAX_MEAN_WORD_LENGTH * s["n_words"]),
    ]


def words_of(text: Column) -> Column:
    return split_words(F.coalesce(text, F.lit("")), SPACE)


def some_rows(docs: DataFrame, fraction: float = 0.01, max_rows: int = 1000) -> DataFrame:
    """A random sample of ``docs`` for measuring rules, at most ``max_rows``."""
    return docs.sample(fraction, seed=7).limit(max_rows)


def order_rules(sample: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` by rejections per second of work, measured on ``sample``.

    Without sampled rows the given order stays.
    """
    sample = saved(sample, work_path(sample, "quality_sample"), "rows")
    n = sample.count()
    if n == 0:
        return list(rules)

    def measure(condition: Column) -> tuple[int, float]:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return hits, time.perf_counter() - start

    measure(F.lit(False))  # opens the table once before anything is timed
    idle = measure(F.lit(False))[1]
    value = {}
    for r in rules:
        hits, seconds = measure(r.rejects)
        value[r.name] = hits / n / max(seconds - idle, 1e-4)
    return sorted(rules, key=lambda r: -value[r.name])


def rejected_by(rules: list[Rule]) -> Column:
    """Name of the first rule that rejects the row, or NULL; later rules are not evaluated."""
    out = F.when(rules[0].rejects, rules[0].name)
    for r in rules[1:]:
        out = out.when(r.rejects, r.name)
    return out


def measured_places(docs: DataFrame, text_col: str) -> dict[str, int]:
    """The place of every standard rule in the cascade, from what it takes to judge sampled texts by it."""
    text = F.col(text_col)
    measured = order_rules(some_rows(docs.select(text_col)), standard_rules(text_statistics(text, words_of(text))))
    return {r.name: k for k, r in enumerate(measured)}


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no standard rule rejects, unchanged."""
    text = F.col(text_col)
    place = measured_places(docs, text_col)

    def verdict(words):  # the rules share one split of the text
        return rejected_by(sorted(standard_rules(text_statistics(text, words)), key=lambda r: place[r.name]))

    return docs.filter(let(words_of(text), verdict).isNull())


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, the statistics and ``rejected_by`` for every row of ``docs``.

    Returning the statistics takes all of them; ``keep_good`` computes only
    those that its verdicts need.
    """
    text = F.col("_t")
    rows = docs.select(F.col(id_col).alias("_i"), F.col(text_col).alias("_t"))
    place = measured_places(rows, "_t")
    stats = let(words_of(text), lambda w: F.struct(*[c.alias(k) for k, c in text_statistics(text, w).items()]))
    every = rows.select(F.col("_i").alias(id_col), stats.alias("_s")).select(id_col, "_s.*")
    rules = standard_rules({k: F.col(k) for k in every.columns if k != id_col})
    return every.withColumn("rejected_by", rejected_by(sorted(rules, key=lambda r: place[r.name])))
