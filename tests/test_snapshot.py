"""Upserting source rows into the snapshot does not depend on batch order or repeats."""

from pyspark.sql import functions as F

from address_engine.plans.sources import LATEST_SOURCE_SNAPSHOT_SQL, upsert_snapshot
from address_engine.sources import versioned
from address_engine.sources.tables import Tables
from tests.oracle import assert_same, duck, rows_of_spark


def test_upsert_in_any_order_and_again(spark, odd_dir, tmp_path):
    raw = Tables(spark, odd_dir).raw()
    cutoff = F.lit("2024-03-15 00:00:00").cast("timestamp")
    early, late = raw.filter(F.col("loaded_at") < cutoff), raw.filter(F.col("loaded_at") >= cutoff)

    a = str(tmp_path / "a")
    upsert_snapshot(early, a)
    upsert_snapshot(late, a)
    first = upsert_snapshot(early, a)          # applying rows again changes nothing

    b = str(tmp_path / "b")
    upsert_snapshot(late, b)
    second = upsert_snapshot(early, b)

    assert sorted(rows_of_spark(first)) == sorted(rows_of_spark(second))
    assert_same(first, duck(odd_dir), LATEST_SOURCE_SNAPSHOT_SQL)
    assert len(versioned.versions(spark, a)) == 3
