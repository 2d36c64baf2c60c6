"""Jobs that link address keys denoting the same place."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine.operators import linkage
from address_engine.operators.components import connected_components
from address_engine.operators.joins import lookup_join
from address_engine.plans import sql
from address_engine.plans.cleaning import distinct_addresses
from address_engine.plans.common import new_work_dir, save
from address_engine.sources.tables import Tables


def near_duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of distinct addresses whose streets are at most one edit apart.

    The distinct addresses are saved first: the self join on cleaned fields
    would otherwise have its inferred not-null filters pushed into the scan,
    re-running the cleaning rules there.
    """
    work = new_work_dir(spark, "near_duplicate_addresses")
    distinct = save(distinct_addresses(spark, tables_dir), posixpath.join(work, "distinct"))
    return linkage.near_duplicates(distinct, 1)


# Edit distance at most one, in code points: equal, one differing position,
# or the longer equal to the shorter with one code point inserted.
_WITHIN_ONE_EDIT = """(
  a.street = b.street
  OR (length(a.street) = length(b.street)
      AND len(list_filter(range(1, length(a.street) + 1), lambda i: substr(a.street, i, 1) <> substr(b.street, i, 1))) = 1)
  OR (length(a.street) = length(b.street) + 1
      AND list_bool_or(list_transform(range(1, length(a.street) + 1),
                       lambda i: substr(a.street, 1, i - 1) || substr(a.street, i + 1) = b.street)))
  OR (length(b.street) = length(a.street) + 1
      AND list_bool_or(list_transform(range(1, length(b.street) + 1),
                       lambda i: substr(b.street, 1, i - 1) || substr(b.street, i + 1) = a.street)))
)"""

NEAR_DUPLICATE_ADDRESSES_SQL = sql.CLEANED_ROWS_NO_RESULTS + f""",
pairs AS (
  SELECT a.address_key AS key_a, b.address_key AS key_b,
         CASE WHEN a.street = b.street THEN 0 ELSE 1 END AS street_distance
  FROM distinct_addresses a JOIN distinct_addresses b ON a.city = b.city AND a.address_key < b.address_key
  WHERE (a.country IS NULL OR b.country IS NULL OR a.country = b.country)
    AND (a.postal_code IS NULL OR b.postal_code IS NULL OR a.postal_code = b.postal_code)
    AND abs(length(a.street) - length(b.street)) <= 1
    AND {_WITHIN_ONE_EDIT}
)
SELECT key_a, key_b, CAST(street_distance AS INTEGER) AS street_distance FROM pairs
"""


def alias_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address keys grouped transitively by near-duplicate spelling and shared places."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "alias_clusters")
    distinct = save(distinct_addresses(spark, tables_dir), posixpath.join(work, "distinct"))
    results = t.results()
    nodes = distinct.select(F.col("address_key").alias("node")).unionByName(
        results.select(F.col("address_key").alias("node")))
    near = linkage.near_duplicates(distinct, 1).select(F.col("key_a").alias("src"), F.col("key_b").alias("dst"))
    # Keys sharing a place are linked to the place's smallest key: a star, not all pairs.
    place = F.struct("formatted_address", "lat", "lon")
    known = F.col("formatted_address").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    placed = results.filter(known).select(F.col("address_key").alias("src"), F.sha2(F.to_json(place), 256).alias("place"))
    smallest = placed.groupBy("place").agg(F.min("src").alias("dst"))
    star = lookup_join(placed, smallest, "place").select("src", "dst")
    labels = connected_components(nodes, near.unionByName(star), posixpath.join(work, "components"))
    return linkage.clusters(labels).select(
        F.col("node").alias("address_key"), F.col("label").alias("cluster_id"), "cluster_size"
    )


ALIAS_CLUSTERS_SQL = NEAR_DUPLICATE_ADDRESSES_SQL.replace("WITH norm AS", "WITH RECURSIVE norm AS", 1).replace(
    "SELECT key_a, key_b, CAST(street_distance AS INTEGER) AS street_distance FROM pairs", """,
nodes AS (SELECT address_key AS node FROM distinct_addresses UNION SELECT address_key FROM geocoded_addresses),
edges AS (
  SELECT key_a AS src, key_b AS dst FROM pairs
  UNION SELECT a.address_key, b.address_key FROM geocoded_addresses a JOIN geocoded_addresses b
    ON a.formatted_address = b.formatted_address AND a.lat = b.lat AND a.lon = b.lon
),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walk(node, reach) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT w.node, u.dst FROM walk w JOIN und u ON u.src = w.reach
),
comp AS (SELECT node, min(reach) AS cluster_id FROM walk GROUP BY node)
SELECT node AS address_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
""")


def probabilistic_address_linkage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate address pairs scored with a match probability learnt from the data."""
    from address_engine.operators import probabilistic

    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "probabilistic_address_linkage")
    place = ["formatted_address", "lat", "lon"]
    stored = t.results().groupBy("address_key").agg(F.min_by(F.struct(*place), "geocoded_at").alias("p"))
    places = stored.select("address_key", F.sha2(F.to_json("p"), 256).alias("place_id"))
    addresses = save(distinct_addresses(spark, tables_dir).join(places, "address_key", "left"), posixpath.join(work, "addresses"))
    vectors = probabilistic.comparison_vectors(probabilistic.candidate_pairs(addresses))
    return probabilistic.score(vectors).select(
        "key_a", "key_b", *probabilistic.PATTERN_COLUMNS, "match_weight", "match_probability"
    )
