"""Jobs that run the geocoding algorithm over a folder of tables.

Each job reads the folder's ``geocoded_addresses`` in place, appends to a new
table under the session's checkpoint folder and returns what the run appended
or reports about it.  The input folder is never written.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine import schemas
from address_engine.operators import cleaning as clean_ops
from address_engine.operators import dedup
from address_engine.operators.joins import hot_keys_from_counts, lookup_join
from address_engine.plans import sql
from address_engine.plans.common import new_work_dir
from address_engine.plans.geocode_run import GeocodeRun, run_geocoding
from address_engine.plans.results import repair_results
from address_engine.sources import versioned
from address_engine.sources.tables import Tables, path_exists, read_results

RESULT_FIELDS = [c for c in schemas.RESULT_COLUMNS if c != "geocoded_at"]
CUTOFF_SCHEMA = "cutoff timestamp"
DEFAULT_CUTOFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def start_run(spark: SparkSession, job: str) -> tuple[str, str]:
    """Folders for the new results and the saved tables of a run: (target, run_dir)."""
    work = new_work_dir(spark, job)
    return posixpath.join(work, "geocoded_addresses"), posixpath.join(work, "run")


def run_on_tables(spark: SparkSession, tables_dir: str, job: str, raw: DataFrame | None = None,
                  **kwargs) -> GeocodeRun:
    t = Tables(spark, tables_dir)
    target, run_dir = start_run(spark, job)
    return run_geocoding(t.raw() if raw is None else raw, t.rules(), t.responses(), target, run_dir,
                         stored=t.path("geocoded_addresses"), **kwargs)


def geocode_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows one full run appends to the result table."""
    return run_on_tables(spark, tables_dir, "geocode_run").appended


GEOCODE_RUN_SQL = sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes() + """
SELECT address_key, street, city, postal_code, country, formatted_address, lat, lon FROM appended
"""


def geocode_run_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each stage of a full run."""
    return run_on_tables(spark, tables_dir, "geocode_run_stage_counts").stage_counts


GEOCODE_RUN_STAGE_COUNTS_SQL = sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes() + """
SELECT 'raw_rows' AS stage, (SELECT count(*) FROM cleaned) AS n_rows
UNION ALL SELECT 'existing_results', (SELECT count(*) FROM geocoded_addresses)
UNION ALL SELECT 'valid_rows', (SELECT count(*) FROM valid)
UNION ALL SELECT 'rejected_rows', (SELECT count(*) FROM cleaned WHERE reject_reason IS NOT NULL)
UNION ALL SELECT 'distinct_addresses', (SELECT count(*) FROM distinct_addresses)
UNION ALL SELECT 'pending_lookups', (SELECT count(*) FROM pending)
UNION ALL SELECT 'found_replies', (SELECT count(*) FROM looked_up WHERE found)
UNION ALL SELECT 'decoded_rows', (SELECT count(*) FROM decoded)
UNION ALL SELECT o.outcome, (SELECT count(*) FROM chosen c WHERE c.outcome = o.outcome)
  FROM (VALUES ('malformed'), ('error'), ('no_match'), ('bad_coordinates'), ('partial'), ('imprecise'),
               ('accepted')) o(outcome)
UNION ALL SELECT 'appended_rows', (SELECT count(*) FROM appended)
UNION ALL SELECT 'final_keys', (SELECT count(DISTINCT address_key) FROM geocoded_addresses)
                               + (SELECT count(*) FROM appended)
"""


def append_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table after appending this run's accepted addresses, one row per key."""
    run = run_on_tables(spark, tables_dir, "append_results")
    return dedup.distinct_results(run.results).select(*RESULT_FIELDS)


APPEND_RESULTS_SQL = sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes() + """
SELECT address_key, arg_min(street, geocoded_at) AS street, arg_min(city, geocoded_at) AS city,
       arg_min_null(postal_code, geocoded_at) AS postal_code, arg_min_null(country, geocoded_at) AS country,
       arg_min(formatted_address, geocoded_at) AS formatted_address, arg_min(lat, geocoded_at) AS lat,
       arg_min(lon, geocoded_at) AS lon
FROM geocoded_addresses GROUP BY address_key
UNION ALL
SELECT address_key, street, city, postal_code, country, formatted_address, lat, lon FROM appended
"""


def incremental_geocoding(raw: DataFrame, tables: Tables, target: str, run_dir: str, state_dir: str,
                          default_cutoff: dt.datetime = DEFAULT_CUTOFF, stored: str | None = None) -> GeocodeRun:
    """Geocode only rows loaded after the recorded cutoff, then record the next one.

    The cutoff lives in a one-row table at ``state_dir``; the filter on
    ``loaded_at`` reaches the Parquet scan, so older files' row groups are
    skipped.  A run first saves the latest ``loaded_at`` it will read in
    ``run_dir``.  Restarted, it reads up to the same row, and leaves what has
    arrived since to the next run.  That time becomes the next cutoff, a new
    version of the table, only after the append.
    """
    spark = raw.sparkSession
    recorded = versioned.read_current(spark, state_dir, CUTOFF_SCHEMA).agg(F.max("cutoff")).first()[0]
    cutoff = F.lit(recorded or default_cutoff)
    until_path = posixpath.join(run_dir, "until")
    if not path_exists(spark, posixpath.join(until_path, "_SUCCESS")):
        latest = raw.filter(F.col("loaded_at") > cutoff).agg(F.coalesce(F.max("loaded_at"), cutoff).alias("cutoff"))
        latest.write.mode("overwrite").parquet(until_path)
    until = spark.read.schema(CUTOFF_SCHEMA).parquet(until_path)
    last = F.lit(until.first()[0])
    fresh = raw.filter((F.col("loaded_at") > cutoff) & (F.col("loaded_at") <= last))
    run = run_geocoding(fresh, tables.rules(), tables.responses(), target, run_dir, stored=stored)
    versioned.write_version(until, state_dir)
    return run


def incremental_geocode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows appended by a run over rows loaded after 2024-04-01 00:00 UTC."""
    t = Tables(spark, tables_dir)
    target, run_dir = start_run(spark, "incremental_geocode")
    state = posixpath.join(posixpath.dirname(run_dir), "cutoff")
    return incremental_geocoding(t.raw(), t, target, run_dir, state, stored=t.path("geocoded_addresses")).appended


INCREMENTAL_GEOCODE_SQL = (sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes()).replace(
    "FROM raw_addresses", "FROM raw_addresses WHERE loaded_at > TIMESTAMPTZ '2024-04-01 00:00:00+00'"
) + """
SELECT address_key, street, city, postal_code, country, formatted_address, lat, lon FROM appended
"""


def geocode_after_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table after a repair, a run that appends to it and another repair.

    Each repair adds a new version of the table; runs and readers use the
    newest one, so they never see a table that is only partly replaced.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "geocode_after_repair")
    target = posixpath.join(work, "geocoded_addresses")
    repair_results(t.results(), target)
    run_geocoding(t.raw(), t.rules(), t.responses(), target, posixpath.join(work, "run"))
    repair_results(read_results(spark, target), target)
    return read_results(spark, target)


def match_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct valid addresses per city that have coordinates after a run."""
    run = run_on_tables(spark, tables_dir, "match_rate_by_city")
    stored = run.results.select("address_key").distinct().withColumn("_geo", F.lit(1))
    flagged = run.distinct.join(stored, "address_key", "left")
    out = flagged.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("n_addresses"), F.count("_geo").alias("n_geocoded")
    )
    return out.withColumn("match_rate", F.col("n_geocoded") / F.col("n_addresses"))


MATCH_RATE_BY_CITY_SQL = sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes() + """
SELECT city, country, count(*) AS n_addresses,
       count(*) FILTER (WHERE address_key IN (SELECT address_key FROM geocoded_addresses)
                           OR address_key IN (SELECT address_key FROM appended)) AS n_geocoded,
       (count(*) FILTER (WHERE address_key IN (SELECT address_key FROM geocoded_addresses)
                           OR address_key IN (SELECT address_key FROM appended))) / count(*) AS match_rate
FROM distinct_addresses GROUP BY city, country
"""


def unmatched_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows still without coordinates after a run, with the reason."""
    t = Tables(spark, tables_dir)
    run = run_on_tables(spark, tables_dir, "unmatched_source_rows")
    rejected = run.rejected.select("source_id", "loaded_at", F.lit(None).cast("string").alias("address_key"),
                                   F.col("reject_reason").alias("reason"))
    valid = clean_ops.only_valid(clean_ops.keyed_rows(t.raw(), t.rules()))
    # After a run, the valid addresses without coordinates are those whose lookup was not accepted.
    outcomes = run.matched.filter(F.col("outcome") != "accepted").select("address_key", F.col("outcome").alias("reason"))
    hot = hot_keys_from_counts(run.distinct, "address_key", "n_source_rows")
    with_reason = lookup_join(valid.select("source_id", "loaded_at", "address_key"), outcomes, "address_key", hot=hot)
    with_reason = with_reason.filter(F.col("reason").isNotNull())
    return rejected.unionByName(with_reason.select("source_id", "loaded_at", "address_key", "reason"))


UNMATCHED_SOURCE_ROWS_SQL = sql.CLEANED_ROWS + sql.REPLIES + sql.outcomes() + """
SELECT source_id, loaded_at, NULL AS address_key, reject_reason AS reason FROM cleaned
WHERE reject_reason IS NOT NULL
UNION ALL
SELECT v.source_id, v.loaded_at, v.address_key, c.outcome FROM valid v JOIN chosen c USING (address_key)
WHERE c.outcome <> 'accepted'
"""
