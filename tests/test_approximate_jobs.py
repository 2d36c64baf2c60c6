"""Approximate and sampling jobs checked against exact brute-force answers."""

import pytest
from pyspark.sql import functions as F

from address_engine.plans import cleaning, profiles, sources
from address_engine.sources.tables import Tables


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_distinct_within_five_percent(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    exact = {r.country: r.n_addresses for r in profiles.country_spellings(spark, d).collect()}
    approx = {r.country: r.approx_n_addresses for r in profiles.approx_distinct_addresses(spark, d).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[c] - n) <= 0.05 * n for c, n in exact.items())


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_approx_top_addresses(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    counts = {r.address_key: r.n_source_rows for r in cleaning.cleaning_run(spark, d).collect()}
    total = sum(counts.values())
    got = {r.address_key: r.approx_n_rows for r in profiles.approx_top_addresses(spark, d).collect()}
    assert {k for k, n in counts.items() if n >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.005 * total for k in got)
    assert all(abs(v - counts[k]) <= 0.01 * counts[k] for k, v in got.items())


def test_lag_quantiles_rank_error(spark, sf_dir):
    raw = Tables(spark, sf_dir).raw()
    lags = sorted(r[0] for r in raw.select(
        ((F.unix_micros("loaded_at") - F.unix_micros("created_at")) / 1e6).alias("l")).collect())
    n = len(lags)
    for r in sources.approx_load_lag_quantiles(spark, sf_dir).collect():
        lo = lags[max(0, int((r.q - 0.01) * n) - 1)]
        hi = lags[min(n - 1, int((r.q + 0.01) * n))]
        assert lo <= r.lag_seconds <= hi
