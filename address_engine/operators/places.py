"""Operators over geocoded places: collapsing, aliases, density, outliers, neighbours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.functions import geo

PLACE = ["formatted_address", "lat", "lon"]


def distinct_places(results: DataFrame) -> DataFrame:
    """One row per exact (formatted_address, lat, lon) with its distinct keys."""
    return results.groupBy(*PLACE).agg(F.count_distinct("address_key").alias("n_addresses"))


def place_aliases(results: DataFrame) -> DataFrame:
    """Each place with the sorted list of keys that resolved to it."""
    keys = results.select("address_key", *PLACE).distinct()
    g = keys.groupBy(*PLACE).agg(F.array_sort(F.collect_list("address_key")).alias("address_keys"))
    return g.withColumn("n_addresses", F.size("address_keys").cast("bigint"))


def key_audit(results: DataFrame) -> DataFrame:
    """Keys stored more than once, with how many places and when."""
    g = results.groupBy("address_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*PLACE).alias("n_places"),
        F.min("geocoded_at").alias("first_geocoded_at"),
        F.max("geocoded_at").alias("last_geocoded_at"),
    )
    return g.filter(F.col("n_rows") >= 2)


def per_grid_cell(distinct_keys: DataFrame, degrees: int = 1) -> DataFrame:
    """Distinct keys and places per grid cell of ``degrees`` degrees."""
    cell_lat = (F.floor(F.col("lat") / degrees) * degrees).cast("int")
    cell_lon = (F.floor(F.col("lon") / degrees) * degrees).cast("int")
    return distinct_keys.groupBy(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon")).agg(
        F.count_distinct("address_key").alias("n_addresses"), F.count_distinct(*PLACE).alias("n_places")
    )


def coordinate_outliers(distinct_keys: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Keys farther than ``max_km`` from the mean position of their (city, country).

    Centres are a partial aggregate.  They are joined back on one text key
    per (city, country) - the JSON of the pair, which tells a NULL country
    from an empty one - through the salted lookup join, so a city with a
    very large share of the keys is spread over many tasks.
    """
    from address_engine.operators.joins import lookup_join

    area = F.to_json(F.struct("city", "country"))
    keyed = distinct_keys.withColumn("_area", area)
    centres = keyed.groupBy("_area").agg(F.avg("lat").alias("_clat"), F.avg("lon").alias("_clon"))
    j = lookup_join(keyed, centres, "_area")
    d = geo.haversine_km("lat", "lon", "_clat", "_clon")
    return j.withColumn("distance_km", d).filter(F.col("distance_km") > max_km).select(
        "address_key", "city", "country", "lat", "lon", "distance_km"
    )


NEIGHBOURS = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]


def nearby_pairs(places: DataFrame, max_km: float = 0.05, radius_km: float = geo.EARTH_RADIUS_KM) -> DataFrame:
    """Unordered pairs of distinct places within ``max_km`` of each other.

    Places are put on a 3-D grid over the unit sphere whose cell edge is the
    chord of ``max_km``; two places that close lie in the same or adjacent
    cells.  Each place probes the 27 cells around it (an equi join on the cell),
    and the exact haversine distance decides.  No pair is formed between
    places more than a few cells apart, whatever the density elsewhere.
    """
    cell = 2 * math.sin(max_km / radius_km / 2)
    x, y, z = geo.unit_vector(F.col("lat"), F.col("lon"))
    gridded = places.select(*PLACE, *[F.floor(c / cell).cast("long").alias(n) for c, n in
                                      ((x, "_cx"), (y, "_cy"), (z, "_cz"))])
    offsets = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.lit(k).alias("k"))
                        for i, j, k in NEIGHBOURS])
    probes = gridded.select(
        *[F.col(c).alias(f"a_{c}") for c in PLACE], F.explode(offsets).alias("_o"), "_cx", "_cy", "_cz"
    ).select(
        *[f"a_{c}" for c in PLACE],
        (F.col("_cx") + F.col("_o.i")).alias("_cx"),
        (F.col("_cy") + F.col("_o.j")).alias("_cy"),
        (F.col("_cz") + F.col("_o.k")).alias("_cz"),
    )
    build = gridded.select(*[F.col(c).alias(f"b_{c}") for c in PLACE], "_cx", "_cy", "_cz")
    pairs = probes.join(build, ["_cx", "_cy", "_cz"], "inner")
    a = F.struct(*[F.col(f"a_{c}") for c in PLACE])
    b = F.struct(*[F.col(f"b_{c}") for c in PLACE])
    d = geo.haversine_km("a_lat", "a_lon", "b_lat", "b_lon", radius_km)
    return pairs.filter(a < b).withColumn("distance_km", d).filter(F.col("distance_km") <= max_km).select(
        *[f"a_{c}" for c in PLACE], *[f"b_{c}" for c in PLACE], "distance_km"
    )


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, key: str = "address_key") -> DataFrame:
    """``min(k, n)`` rows per group, uniformly at random without replacement.

    Each row gets a seeded hash of its key as a random number and the ``k``
    smallest per group are kept.  Spark plans the rank filter as a group
    limit before the shuffle, so even a very large group sends only ``k``
    rows per partition.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")
