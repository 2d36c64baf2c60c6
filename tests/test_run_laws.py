"""Laws that hold between the stages of any geocoding run."""

import pytest

from address_engine.plans import runs
from address_engine.sources.tables import Tables, read_addresses


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_stage_count_laws(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    c = {r.stage: r.n_rows for r in runs.geocode_run_stage_counts(spark, d).collect()}
    outcomes = ["accepted", "malformed", "error", "no_match", "bad_coordinates", "partial", "imprecise"]
    existing_keys = Tables(spark, d).results().select("address_key").distinct().count()
    assert c["valid_rows"] + c["rejected_rows"] == c["raw_rows"] == Tables(spark, d).raw().count()
    assert sum(c[o] for o in outcomes) == c["pending_lookups"]
    assert c["appended_rows"] == c["accepted"]
    assert c["final_keys"] == existing_keys + c["appended_rows"]
    assert c["found_replies"] <= c["pending_lookups"] <= c["distinct_addresses"]


def test_read_addresses_maps_source_columns(spark, tmp_path):
    # A made-up export whose columns are named differently and typed as text.
    path = str(tmp_path / "export.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("stop_id,addr1,town,zip,ctry,created,loaded\n")
        f.write("7,1 Main St,Springfield,00950,US,2024-01-01T00:00:00Z,2024-01-01T01:00:00Z\n")
    df = read_addresses(spark, path, "csv", options={"header": "true"}, columns={
        "source_id": "stop_id", "street": "addr1", "city": "town", "postal_code": "zip", "country": "ctry",
        "created_at": "created", "loaded_at": "loaded"})
    row = df.first()
    assert df.columns == ["source_id", "street", "city", "postal_code", "country", "created_at", "loaded_at"]
    assert (row.source_id, row.postal_code, row.country) == (7, "00950", "US")
    assert row.created_at is not None
