"""Cleaning, validation and keying of source address rows.

All three are narrow projections: they add no shuffle and run in the same
code-generated stage as the scan that feeds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from address_engine.functions import cleaning as fx
from address_engine.sources.tables import CleaningRules


def clean_addresses(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Repair case, spacing, punctuation, placeholders, suffixes and postal codes.

    The four address fields are replaced in place; other columns pass through.
    """
    return fx.clean_columns(df, rules)


def validate_addresses(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to cleaned rows: the first rule they break, or NULL."""
    return df.withColumn("reject_reason", fx.reject_reason())


def keep_rows(df: DataFrame, condition) -> DataFrame:
    """Rows where ``condition`` is true, decided after the projections above it.

    A plain ``filter`` on a derived column is pushed by the optimizer below
    the projections that compute it, which inlines the whole cleaning chain
    into the predicate and evaluates every regular expression twice per row.
    Generating one row for passing rows and none otherwise cannot be pushed
    down, so the cleaning runs once; the generator stays in the same code
    generated stage.
    """
    keep = F.explode(F.when(condition, F.array(F.lit(True))))
    return df.withColumn("__keep", keep).drop("__keep")


def only_valid(df: DataFrame) -> DataFrame:
    return keep_rows(df, F.col("reject_reason").isNull())


def only_rejected(df: DataFrame) -> DataFrame:
    return keep_rows(df, F.col("reject_reason").isNotNull())


def with_address_key(df: DataFrame) -> DataFrame:
    """Add ``address_key``, the identity used to dedupe, skip known and append."""
    return df.withColumn("address_key", fx.address_key())


def keyed_rows(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Cleaned and validated rows, keyed when valid (``address_key`` NULL otherwise)."""
    v = validate_addresses(clean_addresses(raw, rules))
    return v.withColumn("address_key", F.when(F.col("reject_reason").isNull(), fx.address_key()))


def rekey(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Clean stored fields again and compute the key they would get now."""
    out = fx.clean_columns(df, rules, outputs={f: f"new_{f}" for f in fx.FIELDS})
    return out.withColumn(
        "new_key", fx.address_key("new_street", "new_city", "new_postal_code", "new_country")
    ).withColumn("changed", F.col("new_key") != F.col("address_key"))
