import pytest

from address_engine.plans import runs
from tests.oracle import assert_same, duck

CASES = [
    (runs.geocode_run, runs.GEOCODE_RUN_SQL),
    (runs.geocode_run_stage_counts, runs.GEOCODE_RUN_STAGE_COUNTS_SQL),
    (runs.append_results, runs.APPEND_RESULTS_SQL),
    (runs.incremental_geocode, runs.INCREMENTAL_GEOCODE_SQL),
    (runs.match_rate_by_city, runs.MATCH_RATE_BY_CITY_SQL),
    (runs.unmatched_source_rows, runs.UNMATCHED_SOURCE_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)
