"""Estimated positions for addresses without an accurate match, from known places nearby.

A known place agrees with an address at a level: same street (house numbers
aside), same postal code, or same city.  The estimate is the median position of
the places at the first level that has any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from address_engine.operators.joins import lookup_join
from address_engine.operators.places import PLACE

LEVELS = ("street", "postal_code", "city")
# Values are counted in cells of this width before their median is picked.
CELLS_PER_DEGREE = 1000


def _areas() -> Column:
    """The areas an address lies in, by level: ``(level, area)``, without unknown ones."""
    street = F.array_join(F.filter(F.split("street", " "), lambda w: ~w.rlike("[0-9]") & (w != "")), " ")
    parts = [F.when(street != "", street), F.col("postal_code"), F.lit("")]
    # Cleaned fields hold no '|', so different areas have different texts.
    return F.filter(F.array(*[F.struct(F.lit(k).alias("level"), F.concat(F.lit(f"{k}|"), F.col("city"), F.lit("|"), p).alias("area"))
                              for k, p in enumerate(parts)]), lambda x: x["area"].isNotNull())


def medians(values: DataFrame, group: str) -> DataFrame:
    """``(group, axis, median, n)`` of ``value`` for every group and axis, exactly.

    Values are first counted by cell, which shows where the middle lies.  Only
    that cell's values are put in order, so a group with most of the rows is
    spread over the tasks that count its cells.
    """
    keys = [group, "axis"]
    each = values.groupBy(*keys, F.floor(F.col("value") * CELLS_PER_DEGREE).alias("cell"), "value").agg(F.count(F.lit(1)).alias("m"))
    cells = each.groupBy(*keys, "cell").agg(F.sum("m").alias("in_cell"))
    up_to = Window.partitionBy(*keys).orderBy("cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cells = cells.withColumns({"reached": F.sum("in_cell").over(up_to), "n": F.sum("in_cell").over(Window.partitionBy(*keys))})
    low, high = F.floor((F.col("n") + 1) / 2), F.floor(F.col("n") / 2) + 1
    before = F.col("reached") - F.col("in_cell")
    middle = cells.filter((F.col("reached") >= low) & (before < high)).select(*keys, "cell", "n", before.alias("before"))
    inside = Window.partitionBy(*keys, "cell").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = each.join(middle, [*keys, "cell"]).withColumn("last", F.col("before") + F.sum("m").over(inside))

    def at(place):
        return F.min(F.when((F.col("last") >= place) & (F.col("last") - F.col("m") < place), F.col("value")))

    return ranked.groupBy(*keys, "n").agg(((at(low) + at(high)) / 2).alias("median")).select(*keys, "median", "n")


def approximate_locations(unmatched: DataFrame, known: DataFrame) -> DataFrame:
    """``(address_key, level, lat, lon, n_places)`` for every row of ``unmatched``.

    ``known`` has the cleaned fields of stored addresses and their place.
    Countries must agree unless one of them is NULL.  Estimates are made once
    for each area and country asked for, not for each address, so a large city
    costs no pairs of addresses and places.
    """
    asked = unmatched.select("address_key", "country", F.explode(_areas()).alias("a")).select(
        "address_key", "a.level", "a.area", F.col("country").alias("asked"),
        F.concat("a.area", F.lit("|"), F.coalesce("country", F.lit(""))).alias("question"))
    questions = asked.select("question", "area", "asked").distinct()
    places = known.select("country", *PLACE, F.explode(_areas()).alias("a")).select(F.col("a.area").alias("area"), "country", *PLACE).distinct()
    agree = F.col("asked").isNull() | F.col("country").isNull() | (F.col("asked") == F.col("country"))
    near = places.join(questions, "area").filter(agree).select("question", *PLACE).distinct()
    values = near.select("question", F.explode(F.array(*[
        F.struct(F.lit(c).alias("axis"), F.col(c).alias("value")) for c in ("lat", "lon")])).alias("v")).select("question", "v.*")
    found = medians(values, "question").groupBy("question").agg(
        *[F.max(F.when(F.col("axis") == c, F.col("median"))).alias(c) for c in ("lat", "lon")], F.max("n").alias("n_places"))
    answers = lookup_join(asked.select("address_key", "level", "question"), found, "question").filter(F.col("n_places").isNotNull())
    first = answers.groupBy(F.col("address_key").alias("_key")).agg(F.min(F.struct("level", "lat", "lon", "n_places")).alias("e"))
    return unmatched.join(first, F.col("address_key") == F.col("_key"), "left").select(
        "address_key", F.get(F.array(*map(F.lit, LEVELS)), F.col("e.level")).alias("level"), "e.lat", "e.lon",
        F.coalesce("e.n_places", F.lit(0)).cast("long").alias("n_places"))
