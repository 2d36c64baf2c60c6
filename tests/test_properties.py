"""Laws of cleaning checked on many generated strings in one Spark job each."""

import random

from address_engine.operators import cleaning
from address_engine.sources.tables import CleaningRules

RULES = CleaningRules(
    placeholders=("", "-", "n/a", "none", "null", "unknown"),
    abbreviations=(("ave", "avenue"), ("blvd", "boulevard"), ("ln", "lane"), ("rd", "road"), ("st", "street")),
)
SCHEMA = "source_id bigint, street string, city string, postal_code string, country string"
# Letters (some accented, decomposed or non-Latin), digits, separators, whitespace of several kinds.
ALPHABET = list("abcxyzABCXYZ0129 éøłßİΣ") + ["é", "\t", " ", ",", ".", "#", "/", "-", "|", "  ", "\n"]
WORDS = ["st", "St.", "rd", "Ave", "ln", "blvd", "n/a", "NULL", "none", "-", "", "unknown", "na"]


def generated(n, seed):
    rnd = random.Random(seed)

    def text():
        if rnd.random() < 0.1:
            return None
        parts = [rnd.choice(WORDS) if rnd.random() < 0.3 else "".join(rnd.choices(ALPHABET, k=rnd.randint(0, 8)))
                 for _ in range(rnd.randint(1, 4))]
        return rnd.choice([" ", "  ", ", ", "\t"]).join(parts)

    return [(i, text(), text(), text(), text()) for i in range(n)]


def cleaned(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return {r.source_id: r for r in cleaning.clean_addresses(df, RULES).collect()}


def test_cleaning_is_idempotent(spark):
    rows = generated(2000, 1)
    once = cleaned(spark, rows)
    twice = cleaned(spark, [(i, r.street, r.city, r.postal_code, r.country) for i, r in once.items()])
    for i in once:
        assert tuple(once[i])[1:] == tuple(twice[i])[1:], (rows[i], once[i], twice[i])


def test_case_and_separator_runs_do_not_matter(spark):
    rows = generated(1000, 2)
    variants = []
    for i, *fields in rows:
        v = [None if f is None else f.upper().replace(" ", " \t ").replace(",", ";,") for f in fields]
        variants.append((i, *v))
    a, b = cleaned(spark, rows), cleaned(spark, variants)
    ascii_only = [i for i, *f in rows if all(x is None or (x.isascii()) for x in f)]
    for i in ascii_only:
        assert tuple(a[i])[1:] == tuple(b[i])[1:], (rows[i], variants[i])
