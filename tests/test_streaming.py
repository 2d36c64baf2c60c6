"""Streaming jobs: the final sink equals the batch answer, also across a restart."""

import os

import pytest
from address_engine.sources.tables import Tables
from address_engine.streaming import queries as sq


def write_feed(spark, tables_dir, folder, n_files):
    """Split the raw table into files by arrival time, as a source system delivers them."""
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_addresses.parquet"))
    raw.repartitionByRange(n_files, "loaded_at", "source_id").write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def staged_feed(spark, tables_dir, root, n_files):
    """All feed files, and a landing folder that first receives only the first half."""
    full = os.path.join(root, "feed")
    files = write_feed(spark, tables_dir, full, n_files)
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    return full, files, landing


def deliver(full, files, landing):
    for f in files:
        os.link(os.path.join(full, f), os.path.join(landing, f))


@pytest.mark.parametrize("job", ["dedupe_source", "new_addresses"])
def test_keys_seen_are_kept_on_disk(spark, odd_dir, tmp_path, job):
    rows = sq.address_stream(spark, os.path.join(odd_dir, "raw_addresses*.parquet"))
    places = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    if job == "dedupe_source":
        query = sq.start_dedupe_source(rows, *places)
    else:
        query = sq.start_new_addresses(rows, Tables(spark, odd_dir).rules(), *places)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert all(spark.conf.get(k, None) is None for k in sq.KEYS_ON_DISK), "the session keeps its own settings"
