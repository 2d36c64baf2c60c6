import pytest

from address_engine.plans import cleaning as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.clean_addresses, jobs.CLEAN_ADDRESSES_SQL),
    (jobs.validate_addresses, jobs.VALIDATE_ADDRESSES_SQL),
    (jobs.address_keys, jobs.ADDRESS_KEYS_SQL),
    (jobs.cleaning_run, jobs.CLEANING_RUN_SQL),
    (jobs.pending_lookups, jobs.PENDING_LOOKUPS_SQL),
    (jobs.build_queries, jobs.BUILD_QUERIES_SQL),
    (jobs.complete_addresses, jobs.COMPLETE_ADDRESSES_SQL),
    (jobs.cleaning_run_rejects, jobs.CLEANING_RUN_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    n = assert_same(job(spark, d), duck(d), sql)
    assert n > 0
