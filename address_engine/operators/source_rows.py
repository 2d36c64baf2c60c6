"""Operators over the raw source rows: copies, versions, snapshots and arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from address_engine import schemas
from address_engine.functions import time as tf

RAW_COLUMNS = schemas.RAW_ADDRESSES.fieldNames()


def redelivered(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with two or more rows."""
    g = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return g.filter(F.col("n_copies") >= 2).select("source_id", "loaded_at", "n_copies")


def corrected(raw: DataFrame) -> DataFrame:
    """Source ids that arrived in more than one distinct version."""
    versions = raw.select(*RAW_COLUMNS).distinct()
    g = versions.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct(F.array(*[F.col(c) for c in schemas.ADDRESS_FIELDS])).alias("_n_addresses"),
    )
    return g.filter(F.col("n_versions") >= 2).select(
        "source_id", "n_versions", "first_loaded_at", "last_loaded_at",
        (F.col("_n_addresses") > 1).alias("address_changed"),
    )


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ``source_id``: the one with the greatest ``loaded_at``.

    ``max_by`` is associative and commutative, so the result does not depend
    on the order or grouping in which rows arrive.
    """
    others = [c for c in rows.columns if c != "source_id"]
    return rows.groupBy("source_id").agg(F.max_by(F.struct(*others), "loaded_at").alias("_r")).select(
        "source_id", *[F.col(f"_r.{c}").alias(c) for c in others]
    ).select(*rows.columns)


def address_periods(keyed: DataFrame) -> DataFrame:
    """Successive addresses of every stop: ``(source_id, valid_from, valid_to, address_key)``.

    ``keyed`` has ``source_id``, ``loaded_at`` and ``address_key``, NULL if the
    address was rejected.  Copies of a version count once and are dropped before
    the shuffle.  Versions in a row with one key are one period; the last period
    of a stop has no end.
    """
    versions = keyed.groupBy("source_id", "loaded_at").agg(F.min("address_key").alias("address_key"))
    order = Window.partitionBy("source_id").orderBy("loaded_at")
    before = F.lag(F.struct("address_key")).over(order)
    starts = versions.withColumn("_before", before).filter(
        F.col("_before").isNull() | ~F.col("address_key").eqNullSafe(F.col("_before.address_key")))
    return starts.select("source_id", F.col("loaded_at").alias("valid_from"),
                         F.lead("loaded_at").over(order).alias("valid_to"), "address_key")


def per_hour(raw: DataFrame) -> DataFrame:
    """Rows and distinct source ids per UTC hour of creation."""
    return raw.groupBy(tf.utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("source_id").alias("n_source_ids")
    )


def late(raw: DataFrame, min_lag_hours: float = 24.0) -> DataFrame:
    """Rows that landed more than ``min_lag_hours`` after creation."""
    lag = tf.micros_between("created_at", "loaded_at")
    return raw.filter(lag > F.lit(int(min_lag_hours * tf.MICROS_PER_HOUR))).select(
        "source_id", "created_at", "loaded_at", (lag / F.lit(float(tf.MICROS_PER_HOUR))).alias("lag_hours")
    )


def lag_quantiles(raw: DataFrame, qs=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the load lag in seconds (rank error about 1/accuracy)."""
    lag = tf.micros_between("created_at", "loaded_at") / F.lit(float(tf.MICROS_PER_SECOND))
    est = raw.agg(F.percentile_approx(lag, list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("lag_seconds"))
    return est.select(F.inline(pairs)).select(F.col("q"), F.col("lag_seconds").cast("double"))


def field_quality(raw: DataFrame, cleaned: dict) -> DataFrame:
    """Per field: rows, NULLs, placeholders, values changed and unchanged by cleaning.

    ``cleaned`` maps each raw field column to its cleaned column.  One aggregate
    pass over the rows; the result is unpivoted to one row per field.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for f, c in cleaned.items():
        raw_v = F.col(f)
        aggs += [
            F.count_if(raw_v.isNull()).alias(f"{f}__n_null"),
            F.count_if(raw_v.isNotNull() & c.isNull()).alias(f"{f}__n_placeholder"),
            F.count_if(c.isNotNull() & (c != raw_v)).alias(f"{f}__n_changed"),
            F.count_if(c == raw_v).alias(f"{f}__n_unchanged"),
        ]
    wide = raw.agg(*aggs)
    stats = ["n_null", "n_placeholder", "n_changed", "n_unchanged"]
    per_field = F.array(*[
        F.struct(F.lit(f).alias("field"), F.col("n_rows"), *[F.col(f"{f}__{s}").alias(s) for s in stats])
        for f in cleaned
    ])
    return wide.select(F.inline(per_field))
