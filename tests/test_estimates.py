"""Estimated positions of addresses without an accurate match."""

import random
import statistics

import pytest

from address_engine.operators import estimates


def test_medians_are_exact(spark):
    rnd = random.Random(5)
    groups = {f"g{n}": [rnd.choice([rnd.uniform(-90, 90), 1.5, -0.0004]) for _ in range(n)] for n in (1, 2, 3, 4, 50, 501, 1000)}
    rows = [(g, "lat", v) for g, values in groups.items() for v in values]
    got = {r.g: (r.median, r.n) for r in estimates.medians(spark.createDataFrame(rows, "g string, axis string, value double"), "g").collect()}
    assert got == {g: (pytest.approx(statistics.median(v)), len(v)) for g, v in groups.items()}


def test_first_level_with_a_known_place_decides(spark):
    fields = "street string, city string, postal_code string, country string"
    known = spark.createDataFrame([("1 oak road", "x", "11", "de", "A", 1.0, 1.0), ("2 oak road", "x", None, None, "B", 3.0, 5.0),
                                   ("9 elm road", "x", "11", "fr", "C", 9.0, 9.0)],
                                  f"{fields}, formatted_address string, lat double, lon double")
    asked = spark.createDataFrame([("k1", "7 oak road", "x", None, "de"), ("k2", "7 ash road", "x", "11", "fr"), ("k3", "12a", "x", "99", None),
                                   ("k4", "7 oak road", "y", "11", "de")], f"address_key string, {fields}")
    got = {r.address_key: tuple(r)[1:] for r in estimates.approximate_locations(asked, known).collect()}
    assert got == {"k1": ("street", 2.0, 3.0, 2), "k2": ("postal_code", 9.0, 9.0, 1), "k3": ("city", 3.0, 5.0, 3), "k4": (None, None, None, 0)}
