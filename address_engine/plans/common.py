"""Helpers shared by the jobs: the work folder and saved intermediate tables."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from address_engine.operators import cleaning as ops
from address_engine.sources.tables import Tables


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the checkpoint root."""
    return posixpath.join(checkpoint_root(spark), "address_engine", job, uuid.uuid4().hex)


def save(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read it back, cutting lineage.

    Used where a later step must not recompute its input: replies of a
    lookup, rows about to be appended, snapshots.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(spark: SparkSession, tables_dir: str, raw: DataFrame | None = None) -> DataFrame:
    """Raw rows cleaned, validated and keyed (key NULL for rejected rows)."""
    t = Tables(spark, tables_dir)
    return ops.keyed_rows(t.raw() if raw is None else raw, t.rules())
