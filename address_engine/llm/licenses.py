"""Finding licence notices in documents by ordered signature rules.

A text is reduced to lower-case terms with single spaces, so that rules need
not care about punctuation or line breaks, and places are counted in terms.
Three gates keep the hundreds of regular expressions away from most texts: a
few general key words decide whether a text is looked at, each rule's own key
word whether its expression runs.

Detections often overlap: "Apache License, Version 2.0" also holds the name
of the family.  They are ordered by start, longest first and then by the
rules' priority; one whose words all lie inside an earlier one of the same
or a better priority is suppressed, so a general notice never hides a name in it.
Suppressed detections stay in the result with a flag.

NULL and empty texts have no detections.  Rows are judged one by one, so
repeated rows get equal results.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.llm.license_rules import GATES, PHRASES, Rule, all_rules
from address_engine.llm.text import ascii_lower, let, running

_OPEN, _CLOSE = "\x01", "\x02"  # mark the ends of a match; no term holds control characters
_RULE_TYPE = "array<struct<priority:int,label:string,keyword:string,pattern:string,relevance:double,kind:string>>"


def normalised(text: Column) -> Column:
    """The terms of a text with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), ascii_lower(F.coalesce(text, F.lit(""))), F.lit(" ")),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")


def detections(norm: Column, rules: list[Rule]) -> Column:
    """All detections of ``rules`` in a normalised text, in order, with ``suppressed`` set.

    Places are term numbers from 0; ``last`` is inclusive.
    """
    table = F.from_json(F.lit(json.dumps([r.__dict__ for r in rules])), _RULE_TYPE)

    def places(r):
        pattern = F.concat(F.lit("(?<= )(?:"), r["pattern"], F.lit(")(?= )"))
        marked = F.regexp_replace(norm, pattern, F.lit(f"{_OPEN}$0{_CLOSE}"))

        def where(words, has):
            return F.filter(F.transform(words, lambda w, i: F.when(has(w), i)), lambda i: i.isNotNull())

        def pairs(words):
            ends = F.arrays_zip(where(words, lambda w: F.startswith(w, F.lit(_OPEN))).alias("first"),
                                where(words, lambda w: F.endswith(w, F.lit(_CLOSE))).alias("last"))
            return F.transform(ends, lambda e: F.struct(
                e["first"].alias("first"), (-e["last"]).alias("minus_last"), r["priority"].alias("priority"),
                r["label"].alias("label"), r["kind"].alias("kind"), r["relevance"].alias("relevance")))

        return let(F.split(F.trim(marked), " "), pairs)

    hits = F.filter(table, lambda r: F.contains(norm, r["keyword"])
                    & F.regexp_like(norm, F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    ordered = F.sort_array(F.flatten(F.transform(hits, places)))
    fields = "first:int,last:int,label:string,kind:string,relevance:double,suppressed:boolean"
    priorities = sorted({r.priority for r in rules})

    def judged(found):
        # For each priority, how far the detections of that or a better one reach before every place.
        reach = F.array(*[running(F.transform(found, lambda d: F.when(d["priority"] <= p, -d["minus_last"]).otherwise(-1)),
                                  F.greatest, F.lit(-1)) for p in priorities])
        rank = F.array(*map(F.lit, priorities))
        return let(reach, lambda far: F.transform(found, lambda d, k: F.struct(
            d["first"].alias("first"), (-d["minus_last"]).alias("last"), d["label"].alias("label"), d["kind"].alias("kind"),
            d["relevance"].alias("relevance"),
            (-d["minus_last"] <= F.get(F.get(far, F.array_position(rank, d["priority"]).cast("int") - 1), k)).alias("suppressed"))))

    found = F.when(F.size(ordered) == 0, F.array().cast(f"array<struct<{fields}>>")).otherwise(
        let(ordered, judged).cast(f"array<struct<{fields}>>"))
    gate = F.lit(False)
    for word in GATES:
        gate = gate | F.contains(norm, F.lit(word))
    return F.when(gate, found).otherwise(F.array().cast(f"array<struct<{fields}>>"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  rules: list[Rule] | None = None) -> DataFrame:
    """``(id, n_words, detections)`` for every row of ``docs``."""
    rules = all_rules() if rules is None else rules
    norm = docs.select(F.col(id_col).alias("_i"), normalised(F.col(text_col)).alias("_n"))
    spaces = F.regexp_count("_n", F.lit(" "))
    return norm.select(F.col("_i").alias(id_col), F.greatest(spaces - 1, F.lit(0)).cast("long").alias("n_words"),
                       detections(F.col("_n"), rules).alias("detections"))


def is_phrase(d: Column) -> Column:
    """Whether a detection is one of the plain phrases in ``PHRASES``."""
    return d["kind"] == "phrase"


__all__ = ["PHRASES", "detections", "is_phrase", "normalised", "scan_licenses"]
