import pytest


def test_nearby_pairs_match_brute_force_at_pole_and_antimeridian(spark):
    import math
    import random

    from address_engine.operators.places import nearby_pairs

    rnd = random.Random(11)
    centres = [(89.99995, 10.0), (0.0, 179.99995), (0.0, -179.99995), (51.5, -0.12), (-33.9, 18.4)]
    pts = []
    for i in range(400):
        lat0, lon0 = rnd.choice(centres)
        lat = max(-90.0, min(90.0, lat0 + rnd.uniform(-0.0008, 0.0008)))
        lon = lon0 + rnd.uniform(-0.0008, 0.0008)
        lon = (lon + 180.0) % 360.0 - 180.0
        pts.append((f"p{i:03d}", lat, lon))
    pts.append(("same-a", 10.0, 10.0))
    pts.append(("same-b", 10.0, 10.0))
    df = spark.createDataFrame(pts, "formatted_address string, lat double, lon double")
    got = {(r.a_formatted_address, r.b_formatted_address) for r in nearby_pairs(df, 0.05).collect()}

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dp, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
        h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))

    want = set()
    for a in pts:
        for b in pts:
            if a < b and hav(a, b) <= 0.05:
                want.add((a[0], b[0]))
    assert ("same-a", "same-b") in want
    assert got == want
