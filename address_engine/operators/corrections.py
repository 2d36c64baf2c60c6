"""Corrections learnt from the addresses themselves: one name per country, usual street spellings.

Both operators take distinct addresses (``address_key``, the four fields,
``first_source_id``, ``n_source_rows``) and return them with corrected fields
and ``corrected_key``.  ``completion.merged`` then joins addresses that became equal.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from address_engine.functions import cleaning as fx
from address_engine.operators.joins import hot_keys_from_counts, lookup_join
from address_engine.plans.common import save

# A word is misspelt if a word one edit away is at least this many times as frequent.
TIMES_MORE_FREQUENT = 10
MIN_WORD_LENGTH = 4
# Blocking keys of longer words are hashed, so that they take no space in the square of the length.
LONG_WORD = 64


def country_names(distinct: DataFrame, work: str) -> DataFrame:
    """``(country, replacement)`` for every country value that is another spelling of one with more places.

    Values are compared through the places (street, city and postal code) they
    share: each place meets only its own few country values.  A value is
    replaced if at least half of its places carry the other one too.  Chains
    of replacements are followed by doubling, in about log n rounds.
    """
    places = distinct.filter(F.col("postal_code").isNotNull() & F.col("country").isNotNull()).select(
        "street", "city", "postal_code", "country")
    sizes = save(places.groupBy("country").agg(F.count(F.lit(1)).alias("n")), posixpath.join(work, "sizes"))
    # Values that share no place with another drop out before anything is paired.
    several = places.groupBy("street", "city", "postal_code").agg(F.collect_set("country").alias("c")).filter(F.size("c") > 1)
    pairs = several.select("c", F.explode("c").alias("a")).select("a", F.explode("c").alias("b")).filter("a <> b")
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    small = sizes.select(F.col("country").alias("a"), F.col("n").alias("n_a"))
    large = sizes.select(F.col("country").alias("b"), F.col("n").alias("n_b"))
    other = shared.join(small, "a").join(large, "b").filter(
        (2 * F.col("shared") >= F.col("n_a"))
        & ((F.col("n_b") > F.col("n_a")) | ((F.col("n_b") == F.col("n_a")) & (F.col("b") < F.col("a")))))
    best = other.groupBy(F.col("a").alias("country")).agg(F.min(F.struct(-F.col("n_b"), "b")).alias("r"))
    names = save(best.select("country", F.col("r.b").alias("replacement")), posixpath.join(work, "names-0"))
    step = 0
    while True:
        onward = names.select(F.col("country").alias("replacement"), F.col("replacement").alias("next"))
        if names.join(onward, "replacement", "left_semi").isEmpty():
            return names
        step += 1
        names = save(names.join(onward, "replacement", "left").select(
            "country", F.coalesce("next", "replacement").alias("replacement")), posixpath.join(work, f"names-{step}"))


def with_country_names(distinct: DataFrame, names: DataFrame) -> DataFrame:
    """``distinct`` with countries replaced as in ``names``, plus ``corrected_key``."""
    rows = lookup_join(distinct, names, "country").withColumn("country", F.coalesce("replacement", "country"))
    return rows.select(*distinct.columns, fx.address_key().alias("corrected_key"))


def _place(city: Column, word: Column) -> Column:
    """City and word as one text; cleaning leaves no ``|`` in either."""
    return F.concat(city, F.lit("|"), word)


def spellings(words: DataFrame) -> DataFrame:
    """``(place, usual)`` for every misspelt word; ``words`` has ``city``, ``word`` and its ``weight`` there.

    Two words differ by a substitution if they agree with one position masked,
    by an insertion if one equals the other without a position.  Within each
    such key only the heaviest word matters, so no pairs are formed.
    """
    def key(text):
        return F.when(F.length("word") > LONG_WORD, F.sha2(text, 256)).otherwise(text)

    def cut(i, by):
        return key(F.concat(F.substring("word", F.lit(1), i), F.lit(by), F.substring("word", i + 2, F.length("word"))))

    at = F.sequence(F.lit(0), F.length("word") - 1)
    keys = F.concat(
        F.transform(at, lambda i: F.struct(F.lit("masked").alias("role"), i.alias("at"), cut(i, "*").alias("key"))),
        F.transform(at, lambda i: F.struct(F.lit("longer").alias("role"), F.lit(-1).alias("at"), cut(i, "").alias("key"))),
        # A word next to a longer one has one code point less, so long words hash from one earlier on.
        F.array(F.struct(F.lit("shorter").alias("role"), F.lit(-1).alias("at"), F.when(
            F.length("word") >= LONG_WORD, F.sha2("word", 256)).otherwise(F.col("word")).alias("key"))))
    keyed = words.select("city", "word", "weight", F.explode(F.array_distinct(keys)).alias("k")).select(
        "city", "word", "weight", "k.*")
    group = Window.partitionBy("city", "at", "key")
    rank = F.struct((-F.col("weight")).alias("minus"), F.col("word").alias("usual"))
    heaviest = {r: F.min(F.when(F.col("role") == r, rank)).over(group) for r in ("masked", "longer", "shorter")}
    near = keyed.withColumn("near", F.when(F.col("role") == "masked", heaviest["masked"])
                            .when(F.col("role") == "longer", heaviest["shorter"]).otherwise(heaviest["longer"]))
    wrong = near.filter((F.length("word") >= MIN_WORD_LENGTH) & (F.col("near.usual") != F.col("word"))
                        & (-F.col("near.minus") >= TIMES_MORE_FREQUENT * F.col("weight")))
    return wrong.groupBy(_place(F.col("city"), F.col("word")).alias("place")).agg(F.min("near").alias("near")).select(
        "place", F.col("near.usual").alias("usual"))


def with_usual_spellings(distinct: DataFrame, work: str) -> DataFrame:
    """``distinct`` with misspelt street words replaced by the usual ones of their city, plus ``corrected_key``.

    Words are the parts of a street between spaces without a digit.  A word
    counts once for each source row of the addresses that hold it.
    """
    parts = F.split("street", " ")

    def is_word(w):
        return ~w.rlike("[0-9]") & (w != "")

    each = distinct.select("city", "n_source_rows", F.explode(F.array_distinct(F.filter(parts, is_word))).alias("word"))
    words = save(each.groupBy("city", "word").agg(F.sum("n_source_rows").alias("weight"), F.count(F.lit(1)).alias("n")),
                 posixpath.join(work, "words"))
    usual = save(spellings(words), posixpath.join(work, "spellings"))
    counts = words.select(_place(F.col("city"), F.col("word")).alias("place"), "n")
    used = distinct.select("address_key", "city", F.posexplode(parts).alias("p", "word")).filter(is_word(F.col("word"))).select(
        "address_key", "p", _place(F.col("city"), F.col("word")).alias("place"))
    found = lookup_join(used, usual, "place", hot=hot_keys_from_counts(counts, "place", "n")).filter(F.col("usual").isNotNull())
    mended = found.groupBy("address_key").agg(F.map_from_entries(F.collect_list(F.struct("p", "usual"))).alias("_mended"))
    street = F.when(F.col("_mended").isNull(), F.col("street")).otherwise(F.array_join(
        F.transform(parts, lambda w, p: F.coalesce(F.try_element_at("_mended", p), w)), " "))
    return distinct.join(mended, "address_key", "left").withColumn("street", street).select(
        *distinct.columns, fx.address_key().alias("corrected_key"))
