"""Probabilistic record linkage of addresses (Fellegi and Sunter, 1969).

Candidate pairs come from the exact street blocking of ``linkage`` (streets
of similar length in one city sharing the first or last half), so no city
is ever paired with itself whole.  Each pair gets a comparison vector:

* street:  exact, one edit, two or three edits, further apart
* postal:  equal, one missing, different
* country: equal, one missing, different
* place:   both stored at the same place, at different places, unknown

The match and non-match probabilities of every level (m and u) and the
share of matches are estimated from the data by expectation maximisation
over the counts of comparison patterns.  There are at most 4*3*3*3 = 108
patterns, so each EM round works on a table of bounded size, whatever the
number of pairs; the fitted weight of each pattern is joined back to the
pairs by broadcast (108 rows at most).

Pairs can be far more than addresses, so they are neither saved nor shuffled:
everything compared travels with the addresses into their blocks, and the
pairs are formed once to count the patterns and once to be scored.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.operators.linkage import block_pairs

LEVELS = {"street": 4, "postal": 3, "country": 3, "place": 3}
PATTERN_COLUMNS = [f"{k}_level" for k in LEVELS]


def candidate_pairs(addresses: DataFrame) -> DataFrame:
    """Distinct pairs ``a_address_key < b_address_key`` sharing a street block, with both sides' fields and ``place_id``."""
    return block_pairs(addresses.select("address_key", "street", "city", "postal_code", "country", "place_id"))


def _three_way(a, b):
    return F.when(F.col(a).isNull() | F.col(b).isNull(), 1).when(F.col(a) == F.col(b), 0).otherwise(2)


def comparison_vectors(pairs: DataFrame) -> DataFrame:
    """Comparison levels of each pair; ``place_id`` is NULL for an address that is not stored."""
    lev = F.levenshtein("a_street", "b_street", 3)
    street = F.when(lev == 0, 0).when(lev == 1, 1).when(lev.between(2, 3), 2).otherwise(3)
    place = F.when(F.col("a_place_id").isNull() | F.col("b_place_id").isNull(), 2) \
        .when(F.col("a_place_id") == F.col("b_place_id"), 0).otherwise(1)
    return pairs.select(
        F.col("a_address_key").alias("key_a"), F.col("b_address_key").alias("key_b"), street.alias("street_level"),
        _three_way("a_postal_code", "b_postal_code").alias("postal_level"),
        _three_way("a_country", "b_country").alias("country_level"), place.alias("place_level"),
    )


def fit_em(patterns: list[tuple[tuple[int, ...], int]], iterations: int = 200, tol: float = 1e-9):
    """Estimate (lambda, m, u) from ``(pattern, count)`` pairs by EM with conditional independence."""
    sizes = list(LEVELS.values())
    m = [[(n - i) / sum(range(1, n + 1)) for i in range(n)] for n in sizes]
    u = [[(i + 1) / sum(range(1, n + 1)) for i in range(n)] for n in sizes]
    lam = 0.1
    total = float(sum(c for _, c in patterns)) or 1.0
    for _ in range(iterations):
        sm = [[1e-9] * n for n in sizes]
        su = [[1e-9] * n for n in sizes]
        matched = 0.0
        for gamma, c in patterns:
            pm = lam * math.prod(m[k][g] for k, g in enumerate(gamma))
            pu = (1 - lam) * math.prod(u[k][g] for k, g in enumerate(gamma))
            w = pm / (pm + pu) if pm + pu > 0 else 0.0
            matched += w * c
            for k, g in enumerate(gamma):
                sm[k][g] += w * c
                su[k][g] += (1 - w) * c
        new_lam = min(max(matched / total, 1e-6), 1 - 1e-6)
        new_m = [[x / sum(row) for x in row] for row in sm]
        new_u = [[x / sum(row) for x in row] for row in su]
        delta = abs(new_lam - lam) + sum(abs(a - b) for r1, r2 in zip(new_m, m) for a, b in zip(r1, r2))
        lam, m, u = new_lam, new_m, new_u
        if delta < tol:
            break
    return lam, m, u


def score(vectors: DataFrame) -> DataFrame:
    """Add ``match_weight`` (log2 Bayes factor) and ``match_probability`` to comparison vectors."""
    spark = vectors.sparkSession
    counts = vectors.groupBy(*PATTERN_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    bound = math.prod(LEVELS.values())
    rows = counts.limit(bound + 1).collect()
    if len(rows) > bound:
        raise AssertionError("more comparison patterns than levels allow")
    patterns = sorted((tuple(r[c] for c in PATTERN_COLUMNS), r["n"]) for r in rows)
    lam, m, u = fit_em(patterns)
    table = []
    for gamma, _ in patterns:
        bf = math.prod(m[k][g] / u[k][g] for k, g in enumerate(gamma))
        prior = lam / (1 - lam)
        table.append((*gamma, math.log2(bf), prior * bf / (1 + prior * bf)))
    weights = spark.createDataFrame(
        table, ", ".join(f"{c} int" for c in PATTERN_COLUMNS) + ", match_weight double, match_probability double"
    )
    return vectors.join(F.broadcast(weights), PATTERN_COLUMNS, "left")
