"""Jobs over the source rows: copies, versions, snapshots, coordinates and arrival."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine import schemas
from address_engine.functions import cleaning as fx
from address_engine.operators import cleaning as clean_ops
from address_engine.operators import dedup, source_rows
from address_engine.operators.joins import lookup_join
from address_engine.plans import sql
from address_engine.plans.common import new_work_dir, save
from address_engine.sources import versioned
from address_engine.sources.tables import Tables


def redelivered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows delivered more than once as exact copies."""
    return source_rows.redelivered(Tables(spark, tables_dir).raw())


REDELIVERED_ROWS_SQL = """
SELECT source_id, loaded_at, count(*) AS n_copies FROM raw_addresses
GROUP BY ALL_COLUMNS HAVING count(*) >= 2
""".replace("ALL_COLUMNS", "source_id, street, city, postal_code, country, created_at, loaded_at")


def corrected_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source ids that arrived in more than one version."""
    return source_rows.corrected(Tables(spark, tables_dir).raw())


CORRECTED_SOURCE_ROWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_addresses),
a AS (SELECT DISTINCT source_id, street, city, postal_code, country FROM raw_addresses)
SELECT v.source_id, count(*) AS n_versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (SELECT count(*) FROM a WHERE a.source_id = v.source_id) > 1 AS address_changed
FROM v GROUP BY v.source_id HAVING count(*) >= 2
"""


def upsert_snapshot(arriving: DataFrame, root: str) -> DataFrame:
    """Upsert ``arriving`` rows into the snapshot at ``root`` by ``source_id``.

    A later ``loaded_at`` replaces an earlier one; applying rows again changes
    nothing.  The merged snapshot is written as a new version, so readers see
    the old or the new snapshot, never a mix.
    """
    spark = arriving.sparkSession
    current = versioned.read_current(spark, root, schemas.RAW_ADDRESSES)
    merged = source_rows.latest_versions(current.unionByName(arriving.select(*schemas.RAW_ADDRESSES.fieldNames())))
    return versioned.write_version(merged, root)


def latest_source_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every source row, upserted into a snapshot table."""
    root = posixpath.join(new_work_dir(spark, "latest_source_snapshot"), "snapshot")
    return upsert_snapshot(Tables(spark, tables_dir).raw(), root)


LATEST_SOURCE_SNAPSHOT_SQL = """
SELECT source_id, arg_max_null(street, loaded_at) AS street, arg_max_null(city, loaded_at) AS city,
       arg_max_null(postal_code, loaded_at) AS postal_code, arg_max_null(country, loaded_at) AS country,
       arg_max_null(created_at, loaded_at) AS created_at, max(loaded_at) AS loaded_at
FROM raw_addresses GROUP BY source_id
"""


# Share of source rows cleaned to find hot keys for salting.
HOT_KEY_SAMPLE = 0.01


def sampled_hot_keys(raw: DataFrame, rules) -> DataFrame:
    """Hot address keys estimated from a seeded sample of the source rows.

    Which keys are salted decides only how evenly a join spreads, never its
    result, so an estimate is enough; sampling before cleaning keeps the
    regular expressions off all but a small share of the rows.
    """
    from address_engine.operators.joins import hot_keys

    return hot_keys(clean_ops.keyed_rows(raw.sample(fraction=HOT_KEY_SAMPLE, seed=17), rules), "address_key")


def coordinates_by_key(results: DataFrame) -> DataFrame:
    """Place of each stored key (its earliest row; duplicates are identical)."""
    return dedup.distinct_results(results).select("address_key", "formatted_address", "lat", "lon")


def attach(rows: DataFrame, results: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Put stored coordinates on keyed rows, keeping every row exactly once."""
    return lookup_join(rows, coordinates_by_key(results), "address_key", hot=hot)


def attach_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source row with the coordinates of its address, when stored."""
    t = Tables(spark, tables_dir)
    rules = t.rules()
    rows = clean_ops.keyed_rows(t.raw(), rules).select("source_id", "loaded_at", "address_key")
    hot = sampled_hot_keys(t.raw(), rules)
    return attach(rows, t.results(), hot).select(
        "source_id", "loaded_at", "address_key", "formatted_address", "lat", "lon")


_COORDS = """,
coords AS (
  SELECT address_key, arg_min(formatted_address, geocoded_at) AS formatted_address,
         arg_min(lat, geocoded_at) AS lat, arg_min(lon, geocoded_at) AS lon
  FROM geocoded_addresses GROUP BY address_key
),
keyed AS (
  SELECT source_id, created_at, loaded_at, street, city, postal_code, country, reject_reason,
         CASE WHEN reject_reason IS NULL THEN sha256(coalesce(street, '') || '|' || coalesce(city, '') || '|'
              || coalesce(postal_code, '') || '|' || coalesce(country, '')) END AS address_key
  FROM cleaned
)
"""

ATTACH_COORDINATES_SQL = sql.CLEANED_ROWS_NO_RESULTS + _COORDS + """
SELECT k.source_id, k.loaded_at, k.address_key, c.formatted_address, c.lat, c.lon
FROM keyed k LEFT JOIN coords c USING (address_key)
"""


def current_stop_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stop's current address version with its stored coordinates."""
    t = Tables(spark, tables_dir)
    rules = t.rules()
    latest = source_rows.latest_versions(t.raw())
    rows = clean_ops.keyed_rows(latest, rules).select("source_id", "loaded_at", "address_key")
    # Hot addresses of the stops are those of the source rows; sampling the raw
    # rows avoids computing the latest versions twice.
    hot = sampled_hot_keys(t.raw(), rules)
    return attach(rows, t.results(), hot).select(
        "source_id", "loaded_at", "address_key", "formatted_address", "lat", "lon")


CURRENT_STOP_LOCATIONS_SQL = (sql.CLEANED_ROWS_NO_RESULTS + _COORDS).replace(
    "FROM raw_addresses",
    "FROM (SELECT * FROM raw_addresses QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY loaded_at DESC) = 1)",
) + """
SELECT k.source_id, k.loaded_at, k.address_key, c.formatted_address, c.lat, c.lon
FROM keyed k LEFT JOIN coords c USING (address_key)
"""


def stop_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address a stop has had, with the period it applied and its stored coordinates.

    The history is saved as a table in the run's work folder, for later reports.
    """
    t = Tables(spark, tables_dir)
    rules = t.rules()
    periods = source_rows.address_periods(clean_ops.keyed_rows(t.raw(), rules).select("source_id", "loaded_at", "address_key"))
    rows = attach(periods, t.results(), sampled_hot_keys(t.raw(), rules)).select(
        "source_id", "valid_from", "valid_to", "address_key", "formatted_address", "lat", "lon")
    return save(rows, posixpath.join(new_work_dir(spark, "stop_address_history"), "history"))


STOP_ADDRESS_HISTORY_SQL = sql.CLEANED_ROWS_NO_RESULTS + _COORDS + """,
versions AS (SELECT DISTINCT source_id, loaded_at, address_key FROM keyed),
changes AS (
  SELECT *, row_number() OVER w = 1 OR address_key IS DISTINCT FROM lag(address_key) OVER w AS starts
  FROM versions WINDOW w AS (PARTITION BY source_id ORDER BY loaded_at)
)
SELECT h.source_id, h.loaded_at AS valid_from, lead(h.loaded_at) OVER (PARTITION BY h.source_id ORDER BY h.loaded_at) AS valid_to,
       h.address_key, c.formatted_address, c.lat, c.lon
FROM changes h LEFT JOIN coords c USING (address_key) WHERE h.starts
"""


def intake_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows and distinct source ids per UTC hour of creation."""
    return source_rows.per_hour(Tables(spark, tables_dir).raw())


INTAKE_BY_HOUR_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour, count(*) AS n_rows, count(DISTINCT source_id) AS n_source_ids
FROM raw_addresses GROUP BY 1
"""


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows that landed more than a day after creation."""
    return source_rows.late(Tables(spark, tables_dir).raw())


LATE_ROWS_SQL = """
SELECT source_id, created_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(created_at)) / 3600000000.0 AS lag_hours
FROM raw_addresses WHERE epoch_us(loaded_at) - epoch_us(created_at) > 86400000000
"""


def approx_load_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of load lag in seconds."""
    return source_rows.lag_quantiles(Tables(spark, tables_dir).raw())


def source_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cleaned country: rows, valid rows and valid rows with stored coordinates.

    Rows are first counted per (country, key), so the join with the stored
    keys sees one row per address instead of one per source row.
    """
    t = Tables(spark, tables_dir)
    rows = clean_ops.keyed_rows(t.raw(), t.rules())
    per_key = rows.groupBy("country", "address_key").agg(F.count(F.lit(1)).alias("_n"))
    stored = t.results().select("address_key").distinct().withColumn("_stored", F.lit(True))
    flagged = per_key.join(stored, "address_key", "left")
    out = flagged.groupBy("country").agg(
        F.sum("_n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("address_key").isNotNull(), F.col("_n"))), F.lit(0)).alias("n_valid"),
        F.coalesce(F.sum(F.when(F.col("_stored"), F.col("_n"))), F.lit(0)).alias("n_with_coordinates"),
    )
    return out.withColumn("coverage", F.col("n_with_coordinates") / F.col("n_rows"))


SOURCE_COVERAGE_SQL = sql.CLEANED_ROWS_NO_RESULTS + _COORDS + """
SELECT country, count(*) AS n_rows, count(address_key) AS n_valid,
       count(*) FILTER (WHERE address_key IN (SELECT address_key FROM geocoded_addresses)) AS n_with_coordinates,
       (count(*) FILTER (WHERE address_key IN (SELECT address_key FROM geocoded_addresses))) / count(*) AS coverage
FROM keyed GROUP BY country
"""


def field_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each address field is missing, a placeholder, or changed by cleaning."""
    t = Tables(spark, tables_dir)
    both = fx.clean_columns(t.raw(), t.rules(), outputs={f: f"clean_{f}" for f in fx.FIELDS})
    return source_rows.field_quality(both, {f: F.col(f"clean_{f}") for f in fx.FIELDS})


FIELD_QUALITY_PROFILE_SQL = sql.CLEANED_ROWS_NO_RESULTS + "".join(
    f"""{'SELECT' if i == 0 else 'UNION ALL SELECT'} '{f}' AS field, count(*) AS n_rows,
       count(*) FILTER (WHERE raw_{f} IS NULL) AS n_null,
       count(*) FILTER (WHERE raw_{f} IS NOT NULL AND {f} IS NULL) AS n_placeholder,
       count(*) FILTER (WHERE {f} IS NOT NULL AND {f} <> raw_{f}) AS n_changed,
       count(*) FILTER (WHERE {f} = raw_{f}) AS n_unchanged
FROM cleaned
""" for i, f in enumerate(schemas.ADDRESS_FIELDS))
