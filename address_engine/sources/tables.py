"""Scans of the source, result, reply and rule tables.

All readers apply a fixed schema, so a column that the storage types
differently fails loudly instead of being coerced, and Parquet scans only
read the columns a plan asks for.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from address_engine import schemas
from address_engine.sources import versioned

# Rule tables up to this size become literals of the plan; larger ones are joined.
LITERAL_RULES = 1_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet table with ``schema``, keeping only its columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_addresses(spark: SparkSession, path: str, fmt: str = "parquet", columns: dict | None = None,
                   options: dict | None = None) -> DataFrame:
    """Scan the source system's address export and map its columns to ours.

    ``columns`` maps our column names to the source's (identity by default);
    ``fmt`` is any Spark file format.  The schema is always explicit.
    """
    columns = columns or {}
    reader = spark.read.format(fmt).options(**(options or {}))
    if columns:
        df = reader.load(path)
        return df.select(*[df[columns.get(c, c)].cast(t.dataType).alias(c)
                           for c, t in zip(schemas.RAW_ADDRESSES.fieldNames(), schemas.RAW_ADDRESSES.fields)])
    return reader.schema(schemas.RAW_ADDRESSES).load(path).select(*schemas.RAW_ADDRESSES.fieldNames())


def read_results(spark: SparkSession, path: str | None) -> DataFrame:
    """Scan the result table, in its current version if it has any; an absent table reads as empty."""
    if path is None or not path_exists(spark, path):
        return spark.createDataFrame([], schemas.GEOCODED_ADDRESSES)
    return read_table(spark, versioned.resolved(spark, path), schemas.GEOCODED_ADDRESSES)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.RESPONSES)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system Hadoop resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass(frozen=True)
class CleaningRules:
    """Placeholder tokens and street-suffix expansions used by cleaning.

    Small tables are held as values.  If either is larger, both stay tables,
    ``tokens (token)`` and ``expansions (abbr, expansion)``, unique on their
    first column, and never reach the driver.  Of several expansions of one
    abbreviation the smallest holds.
    """

    placeholders: tuple[str, ...] = ()
    abbreviations: tuple[tuple[str, str], ...] = ()
    tokens: DataFrame | None = None
    expansions: DataFrame | None = None

    @staticmethod
    def from_frames(placeholders: DataFrame, abbreviations: DataFrame) -> "CleaningRules":
        tokens = placeholders.select("token").dropna().distinct()
        expansions = abbreviations.dropna(subset=["abbr", "expansion"]).groupBy("abbr").agg(F.min("expansion").alias("expansion"))
        few_tokens, few_pairs = (df.limit(LITERAL_RULES + 1).collect() for df in (tokens, expansions))
        if max(len(few_tokens), len(few_pairs)) > LITERAL_RULES:
            return CleaningRules(tokens=tokens, expansions=expansions)
        return CleaningRules(tuple(sorted(r.token for r in few_tokens)), tuple(sorted((r.abbr, r.expansion) for r in few_pairs)))


def read_rules(spark: SparkSession, tables_dir: str) -> CleaningRules:
    """Read the ``placeholders`` and ``abbreviations`` tables of a folder."""
    return CleaningRules.from_frames(
        read_table(spark, table_path(tables_dir, "placeholders"), schemas.PLACEHOLDERS),
        read_table(spark, table_path(tables_dir, "abbreviations"), schemas.ABBREVIATIONS),
    )


@dataclass(frozen=True)
class Tables:
    """The tables of one folder, read lazily."""

    spark: SparkSession
    tables_dir: str

    def path(self, name: str) -> str:
        return table_path(self.tables_dir, name)

    def raw(self) -> DataFrame:
        return read_addresses(self.spark, self.path("raw_addresses"))

    def results(self) -> DataFrame:
        return read_results(self.spark, self.path("geocoded_addresses"))

    def responses(self) -> DataFrame:
        return read_responses(self.spark, self.path("responses"))

    def rules(self) -> CleaningRules:
        return read_rules(self.spark, self.tables_dir)
