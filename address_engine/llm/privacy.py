"""Personal data and the terms that give it away.

Addresses, numbers and the like are found by their form.  Removing them is not
enough where another term stands for them: a nickname that appears only beside
one person's e-mail address discloses it.  How strongly a term reveals an
entity is estimated from the whole corpus: the entity's information content is
``-log2 p(entity)``, and the part of it that the term discloses is their
pointwise mutual information.  Terms that disclose at least ``GENERALISE`` of
an entity are replaced by their kind, those above ``REMOVE`` removed, wherever
they stand: a nickname gives a person away in texts without the address too.

What stands within ``CONTEXT_CHARS`` of an entity only serves the estimate.  A
term counts if it does so in at least ``MIN_CONTEXTS`` different contexts, so
that copies of one text prove nothing.

NULL and empty texts hold nothing.  Rows with the same id and text share their
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.text import ascii_lower, let, membership, running, saved, small_side, terms, work_path

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"

# Matches begin where a run of their characters does, or where the last match ended,
# and runs are never given back: so long runs take linear time and find the same places.
_LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

CONTEXT_CHARS = 80
MIN_CONTEXTS = 5
GENERALISE, REMOVE = 0.85, 0.95


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: every second digit from the right counts double."""
    def add(total, d):
        twice = d["n"] * 2
        return total + F.when(d["odd"], F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d["n"])

    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct(
        F.coalesce(F.try_to_number(c, F.lit("9")).cast("int"), F.lit(0)).alias("n"), (i % 2 == 1).alias("odd")))
    return F.aggregate(each, F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros don't count; more than three other digits are above 255.
        parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
        return F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))
    if kind == "card":
        return _luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def located(text: Column, pattern: str, keep=lambda value: F.lit(True), around: int = 0) -> Column:
    """Matches of ``pattern`` as ``(start, end, value, before, after)`` in code points.

    ``before`` and ``after`` are up to ``around`` characters of the text between matches.
    """
    kind = "array<struct<start:int,end:int,value:string,before:string,after:string>>"

    def place(found):
        def walk(pieces):
            # A match starts after all matches and pieces before it.
            lengths = F.transform(found, lambda m, k: F.length(F.get(pieces, k)) + F.length(m))
            each = let(running(lengths, lambda a, b: a + b, F.lit(0)), lambda before: F.transform(found, lambda m, k: F.struct(
                (F.get(before, k) + F.length(F.get(pieces, k))).alias("start"),
                (F.get(before, k) + F.length(F.get(pieces, k)) + F.length(m)).alias("end"), m.alias("value"),
                F.right(F.get(pieces, k), F.lit(around)).alias("before"),
                F.left(F.get(pieces, k + 1), F.lit(around)).alias("after"))))
            return F.filter(each, lambda x: keep(x["value"])).cast(kind)

        return F.when(F.size(found) == 0, F.array().cast(kind)).otherwise(let(F.split(text, pattern), walk))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def entities(text: Column) -> Column:
    """All entities of a text as ``(kind, start, end, value, before, after)`` by kind, then start."""
    text = F.coalesce(text, F.lit(""))
    signs = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}

    def of(rank: int, kind: str) -> Column:
        spans = F.transform(located(text, PATTERNS[kind], lambda v: _valid(kind, v), CONTEXT_CHARS), lambda x: F.struct(
            F.lit(rank).alias("kind"), *[x[c].alias(c) for c in ("start", "end", "value", "before", "after")]))
        return F.when(signs[kind], spans) if kind in signs else spans

    found = [of(rank, kind) for rank, kind in enumerate(KINDS)]
    return F.flatten(F.filter(F.array(*found), lambda x: x.isNotNull()))


def _neighbours(e: Column) -> Column:
    """Terms beside an entity in order; one cut by the context's edge is left out."""
    def whole(piece, cut):
        return F.transform(F.filter(located(piece, _TERM_PATTERN), lambda x: ~cut(x)), lambda x: ascii_lower(x["value"]))

    long = F.lit(CONTEXT_CHARS)
    before = whole(e["before"], lambda x: (F.length(e["before"]) == long) & (x["start"] == 0))
    after = whole(e["after"], lambda x: x["end"] == long)
    return F.concat(before, after)


def revealing_terms(found: DataFrame, docs: DataFrame, text_col: str, work: str) -> DataFrame:
    """``(entity, term, disclosed)``: terms that disclose at least ``GENERALISE`` of an entity.

    ``found`` has ``entity`` and its ``near`` terms for every occurrence.
    """
    pairs = found.select("entity", F.xxhash64("near").alias("context"), F.explode(F.array_distinct("near")).alias("term"))
    contexts = pairs.groupBy("entity", "term", "context").agg(F.count(F.lit(1)).alias("n"))
    together = contexts.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count(F.lit(1)).alias("contexts"))
    together = saved(together.filter(F.col("contexts") >= MIN_CONTEXTS), work, "together")
    alone = found.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    # How often the few candidate terms occur anywhere, and the number of all terms:
    # each text's size counts once, with the first of its candidates or without any.
    known = membership(together.select("term").distinct(), "term")
    each = docs.select(terms(F.col(text_col)).alias("w"))
    some = each.select(F.size("w").alias("size"), F.filter("w", known).alias("w"))
    some = saved(some.select("size", F.posexplode_outer("w").alias("p", "term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"), F.sum(F.when(F.coalesce("p", F.lit(0)) == 0, F.col("size")).otherwise(0)).alias("size")),
        work, "frequency") if not together.isEmpty() else None
    if some is None:
        return together.select("entity", "term", F.lit(0.0).alias("disclosed"))
    total = some.agg(F.sum("size")).scalar()
    rated = together.join(alone, "entity").join(some, "term")
    content = F.log2(total / F.col("n_entity"))
    shared = F.log2(F.col("together") / F.col("n_term")) + content
    return rated.select("entity", "term", (shared / content).alias("disclosed")).filter(F.col("disclosed") >= GENERALISE)


def uses(telling: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(i, v, start, end, disclosed)`` for every place of a revealing term in any document."""
    strongest = telling.groupBy("term").agg(F.max("disclosed").alias("disclosed"))
    known = membership(strongest, "term")
    text = F.coalesce(F.col(text_col), F.lit(""))
    places = located(text, _TERM_PATTERN, lambda x: known(ascii_lower(x)))
    # Most texts hold no such term, which takes less to see than where it stands.
    each = docs.filter(F.exists(terms(text), known)).select(
        F.col(id_col).alias("i"), F.xxhash64(text).alias("v"), F.explode(places).alias("x")).select(
        "i", "v", ascii_lower(F.col("x.value")).alias("term"), "x.start", "x.end")
    # Rows with the same id and text give the same places.
    return each.join(small_side(strongest), "term").select("i", "v", "start", "end", "disclosed").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(i, v, spans)`` for every row: id, hash of the text and spans ``(kind, start, end, action)``.

    Kinds of entities are numbered as in ``KINDS``; terms come after them and may
    lie inside entities.
    Spans are in order of kind and start; ends are exclusive.
    """
    work = work_path(docs, "privacy")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(docs.select(F.col(id_col).alias("i"), F.xxhash64(text).alias("v"), entities(text).alias("found")), work, "entities")
    each = rows.select(F.explode("found").alias("e")).select(
        ascii_lower(F.col("e.value")).alias("entity"), _neighbours(F.col("e")).alias("near"))
    each = saved(each, work, "contexts")
    telling = saved(revealing_terms(each, docs, text_col, work), work, "revealing")
    extra = uses(telling, docs, id_col, text_col)
    span = "array<struct<kind:int,start:int,end:int,action:string>>"
    extra = extra.groupBy(F.col("i").alias("_i"), F.col("v").alias("_v")).agg(F.sort_array(F.collect_list(F.struct(
        F.lit(len(KINDS)).alias("kind"), "start", "end",
        F.when(F.col("disclosed") >= REMOVE, "remove").otherwise("generalise").alias("action")))).cast(span).alias("more"))
    base = F.transform("found", lambda e: F.struct(e["kind"].alias("kind"), e["start"].alias("start"), e["end"].alias("end"),
                                                   F.lit("generalise").alias("action"))).cast(span)
    return rows.join(extra, rows["v"].eqNullSafe(extra["_v"]) & rows["i"].eqNullSafe(extra["_i"]), "left").select(
        "i", "v", F.concat(base, F.coalesce("more", F.array().cast(span))).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """``text`` with spans removed or replaced by their kind in brackets.

    Overlapping spans go as a whole; the one that starts first decides what replaces them.
    """
    names = F.array(*[F.lit(f"[{k}]") for k in [*KINDS, TERM]])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("minus_end"),
        F.when(s["action"] == "remove", "").otherwise(F.get(names, s["kind"])).alias("by"))))

    def cut(s):
        def pieces(reached):
            # What stands between the furthest end so far and a span that starts beyond it.
            return F.transform(s, lambda x, k: F.when(x["start"] >= F.get(reached, k), F.concat(
                F.substring(text, F.get(reached, k) + 1, x["start"] - F.get(reached, k)), x["by"])).otherwise(""))

        ends = F.transform(s, lambda x: -x["minus_end"])
        rest = F.substring(text, F.greatest(F.coalesce(F.array_max(ends), F.lit(0)), F.lit(0)) + 1, F.length(text))
        return F.concat(F.array_join(let(running(ends, F.greatest, F.lit(0)), pieces), ""), rest)

    return let(ordered, cut)
