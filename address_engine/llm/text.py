"""Column expressions and small helpers shared by the corpus operators.

All expressions work on whole texts and run inside the JVM.  A NULL text
counts as an empty one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from address_engine.plans.common import new_work_dir, save

# Separators between terms: every ASCII character but digits and letters.
TERM_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Separators between plain words: ASCII white space.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else; all-ASCII texts take the faster built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


# Running totals are taken within blocks of this many elements, then over the blocks.
BLOCK = 64


def running(values: Column, combine: Callable[[Column, Column], Column], zero: Column, levels: int = 2) -> Column:
    """For every element, ``combine`` of all elements before it, starting with ``zero``.

    Spark's ``aggregate`` would copy the result so far at each step.  Here every
    element adds up its own block and what the blocks before it come to, so
    the time grows with the length, for up to a million elements and more.
    ``combine`` must be associative, with ``zero`` as its neutral element.
    """
    def within(v, first, n):
        steps = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, zero, lambda acc, i: combine(acc, F.get(v, first + i - 1)))

    def each(v):
        if levels == 0:
            return F.transform(v, lambda x, k: within(v, F.lit(0), k))
        starts = F.when(F.size(v) > 0, F.sequence(F.lit(0), F.size(v) - 1, F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
        blocks = F.transform(starts, lambda s: within(v, s, F.least(F.size(v) - s, F.lit(BLOCK))))
        return let(running(blocks, combine, zero, levels - 1), lambda before: F.transform(v, lambda x, k: combine(
            F.get(before, F.floor(k / BLOCK).cast("int")), within(v, k - k % BLOCK, k % BLOCK))))

    return let(values, each)


def split_words(text: Column, separator: str) -> Column:
    """The words of ``text`` between separators, without empty ones.

    A split leaves an empty piece at most at each end, so only the ends are cut.
    """
    def cut(a):
        first = (F.get(a, F.lit(0)) == "").cast("int")
        last = (F.get(a, F.size(a) - 1) == "").cast("int")
        return F.slice(a, first + 1, F.greatest(F.size(a) - first - last, F.lit(0)))

    return let(F.split(text, separator), cut)


def terms(text: Column) -> Column:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return split_words(ascii_lower(F.coalesce(text, F.lit(""))), TERM_SEPARATOR)


def work_path(df: DataFrame, job: str) -> str:
    """A new folder for the saved tables of one run, in storage that all executors share."""
    return new_work_dir(df.sparkSession, posixpath.join("llm", job))


def saved(df: DataFrame, work: str, name: str) -> DataFrame:
    """``df`` written under ``work`` and read back, so that it is computed once."""
    return save(df, posixpath.join(work, name))


def small_side(df: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """``df`` marked for broadcast if its measured size is within ``max_bytes``.

    A larger table is returned as it is, and joins with it shuffle.  ``df``
    should be a saved table, since it is read once more for the measurement.
    """
    size = df.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


# 64-bit words of the bit set used to recognise terms: 128 KB, whatever the number of terms.
BITSET_WORDS = 1 << 14


def membership(terms_: DataFrame, column: str) -> Callable[[Column], Column]:
    """A cheap test that is true for every term of a table and false for most others.

    The terms' hashes set bits in a bit set of fixed size, the only thing that
    reaches the driver.  A table too large for it makes the test pass more
    terms, never fewer, so an exact join must follow.
    """
    h = F.xxhash64(column)
    rows = terms_.select(F.pmod(F.shiftright(h, 6), F.lit(BITSET_WORDS)).cast("int").alias("word"),
                         F.expr(f"shiftleft(1L, cast(xxhash64({column}) & 63 AS int))").alias("bit"))
    words = [0] * BITSET_WORDS
    for r in rows.groupBy("word").agg(F.bit_or("bit").alias("bits")).collect():
        words[r.word] = r.bits
    # A constant that the optimizer folds into one array before the job starts.
    bits = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def test(term: Column) -> Column:
        def probe(x):
            word = F.get(bits, F.pmod(F.shiftright(x, 6), F.lit(BITSET_WORDS)).cast("int"))
            return F.getbit(word, x.bitwiseAND(F.lit(63)).cast("int")) == 1

        return let(F.xxhash64(term), probe)

    return test
