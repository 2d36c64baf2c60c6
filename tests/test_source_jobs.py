import datetime as dt

import pytest

from address_engine.operators import source_rows
from address_engine.plans import profiles, sources
from tests.oracle import assert_same, duck

CASES = [
    (sources.redelivered_rows, sources.REDELIVERED_ROWS_SQL),
    (sources.corrected_source_rows, sources.CORRECTED_SOURCE_ROWS_SQL),
    (sources.latest_source_snapshot, sources.LATEST_SOURCE_SNAPSHOT_SQL),
    (sources.attach_coordinates, sources.ATTACH_COORDINATES_SQL),
    (sources.current_stop_locations, sources.CURRENT_STOP_LOCATIONS_SQL),
    (sources.stop_address_history, sources.STOP_ADDRESS_HISTORY_SQL),
    (sources.intake_by_hour, sources.INTAKE_BY_HOUR_SQL),
    (sources.late_rows, sources.LATE_ROWS_SQL),
    (sources.source_coverage, sources.SOURCE_COVERAGE_SQL),
    (sources.field_quality_profile, sources.FIELD_QUALITY_PROFILE_SQL),
    (profiles.address_dimension, profiles.ADDRESS_DIMENSION_SQL),
    (profiles.reject_reason_counts, profiles.REJECT_REASON_COUNTS_SQL),
    (profiles.duplicate_factor_by_country, profiles.DUPLICATE_FACTOR_BY_COUNTRY_SQL),
    (profiles.country_spellings, profiles.COUNTRY_SPELLINGS_SQL),
    (profiles.top_addresses, profiles.TOP_ADDRESSES_SQL),
    (profiles.postal_code_conflicts, profiles.POSTAL_CODE_CONFLICTS_SQL),
    (profiles.new_addresses_per_day, profiles.NEW_ADDRESSES_PER_DAY_SQL),
    (profiles.pending_backlog_by_age, profiles.PENDING_BACKLOG_BY_AGE_SQL),
    (profiles.rejected_rows_by_day, profiles.REJECTED_ROWS_BY_DAY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_reference_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same(job(spark, d), duck(d), sql)


def test_an_address_that_returns_starts_a_new_period(spark):
    # Made-up versions of one stop: a, a again, rejected twice, a; and a copy of the first.
    at = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    rows = [(1, t, k) for t, k in zip(at, ["a", "a", None, None, "a"])] + [(1, at[0], "a"), (2, at[0], None)]
    got = source_rows.address_periods(spark.createDataFrame(rows, "source_id long, loaded_at timestamp, address_key string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == [
        (1, at[0], at[2], "a"), (1, at[2], at[4], None), (1, at[4], None, "a"), (2, at[0], None, None)]
