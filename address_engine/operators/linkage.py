"""Linking addresses that denote one place.

``near_duplicates`` finds pairs of distinct addresses whose streets are at
most one edit apart (in code points) and whose other fields agree.  Pairs
are never formed within a whole city: each street emits a few blocking keys
and only streets sharing a key are compared.  The keys rest on a pigeonhole
argument: if two strings, the longer of length ``L`` and the shorter of
length ``L`` or ``L - 1``, are one edit apart, then with ``l = L - 1`` and
``h = l // 2`` they share either their first ``h`` or their last ``l - h``
code points.  Each street therefore emits its prefix and its suffix of those
lengths twice: as the longer of a pair and as the shorter.  The edit distance
itself is then computed exactly, with a bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.operators.joins import lookup_join

BLOCK = ["city", "_longer", "_side", "_text"]


def street_blocks(addresses: DataFrame) -> DataFrame:
    """Blocking keys of each address: (city, length of the longer street, side, text)."""
    n = F.length("street")
    rows = []
    for longer in (n, n + 1):
        shared = longer - 1
        h = F.floor(shared / 2).cast("int")
        prefix = F.col("street").substr(F.lit(1), h)
        suffix = F.col("street").substr(n - (shared - h) + 1, shared - h)
        for side, text in (("p", prefix), ("s", suffix)):
            rows.append(F.struct(longer.alias("_longer"), F.lit(side).alias("_side"), text.alias("_text")))
    return addresses.select("*", F.inline(F.array(*rows)))


def block_pairs(addresses: DataFrame) -> DataFrame:
    """Every pair of addresses sharing a street block, once, as columns ``a_*`` and ``b_*`` (``a_address_key < b_address_key``).

    A pair meets in up to four blocks and is taken from one of them: that of
    its longer street, on the prefix side if it shares the prefix.  So the
    pairs, which are many more than the addresses, need no duplicate removal
    and are never shuffled; only the blocks are.
    """
    # Both sides are the same frame, so the shuffle of the blocks runs once and is reused.
    b = street_blocks(addresses)
    x, y = b.alias("x"), b.alias("y")
    h = F.floor((F.col("x._longer") - 1) / 2).cast("int")
    same_prefix = F.col("x.street").substr(F.lit(1), h) == F.col("y.street").substr(F.lit(1), h)
    once = (F.col("x.address_key") < F.col("y.address_key")) \
        & (F.greatest(F.length("x.street"), F.length("y.street")) == F.col("x._longer")) \
        & ((F.col("x._side") == "p") | ~same_prefix)
    cols = [c for c in addresses.columns if c != "city"]
    return x.join(y, [*[F.col(f"x.{c}") == F.col(f"y.{c}") for c in BLOCK], once]).select(
        *[F.col(f"x.{c}").alias(f"a_{c}") for c in cols], *[F.col(f"y.{c}").alias(f"b_{c}") for c in cols])


def near_duplicates(addresses: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pairs ``key_a < key_b`` of addresses that are probably one place.

    Cities equal; countries and postal codes equal or either NULL; streets at
    most ``max_distance`` (0 or 1) edits apart in code points.
    """
    if max_distance not in (0, 1):
        raise ValueError("blocking is exact for distances 0 and 1")
    pairs = block_pairs(addresses.select("address_key", "street", "city", "postal_code", "country"))

    def compatible(c):
        return F.col(f"a_{c}").isNull() | F.col(f"b_{c}").isNull() | (F.col(f"a_{c}") == F.col(f"b_{c}"))

    # Inside the condition, the distance is computed only for pairs whose other fields
    # agree; as a separate filter the optimizer would test it first.
    dist = F.when(compatible("postal_code") & compatible("country"), F.levenshtein("a_street", "b_street", max_distance))
    out = pairs.select(
        F.col("a_address_key").alias("key_a"), F.col("b_address_key").alias("key_b"), dist.alias("street_distance")
    )
    return out.filter(F.col("street_distance") >= 0).dropDuplicates(["key_a", "key_b"])


def clusters(labels: DataFrame) -> DataFrame:
    """Add the component size to ``(node, label)`` labels."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return lookup_join(labels, sizes, "label").select("node", "label", "cluster_size")
