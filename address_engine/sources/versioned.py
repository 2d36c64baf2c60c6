"""Tables replaced as a whole: each write is a new version folder.

A table is a folder of versions ``v=0000000001``, ``v=0000000002`` ...; a
version counts once its ``_SUCCESS`` marker exists, and readers take the
newest complete one.  Replacing a table therefore never shows readers a mix
of old and new files.  An interrupted write leaves the old version in place,
and its number is not used again.  Old versions are kept until an operator
removes them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _folders(spark: SparkSession, root: str) -> dict[int, bool]:
    """Every version folder of the table at ``root``, and whether it is complete."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return {}
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = {st.getPath().getName(): st for st in fs.listStatus(hroot) if st.isDirectory()}
    return {int(name[len(PREFIX):]): fs.exists(path(st.getPath(), "_SUCCESS"))
            for name, st in names.items() if name.startswith(PREFIX) and name[len(PREFIX):].isdigit()}


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table at ``root``, oldest first."""
    return sorted(v for v, complete in _folders(spark, root).items() if complete)


def version_path(root: str, v: int) -> str:
    return posixpath.join(root, f"{PREFIX}{v:010d}")


def current_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return version_path(root, vs[-1]) if vs else None


def resolved(spark: SparkSession, root: str) -> str:
    """The folder that holds the table's files: its current version, or ``root`` for a plain table."""
    return current_path(spark, root) or root


def read_current(spark: SparkSession, root: str, schema) -> DataFrame:
    """The newest complete version, or an empty frame if there is none."""
    p = current_path(spark, root)
    if p is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(p)


def hide_replaced(spark: SparkSession, root: str) -> None:
    """Give every version but the newest a hidden name, so that whoever reads ``root`` as a plain folder finds one copy.

    Nothing is removed.  A job that is still reading a replaced version has to start again.
    """
    fs, _ = _fs(spark, root)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for v in versions(spark, root)[:-1]:
        old = version_path(root, v)
        fs.rename(path(old), path(posixpath.join(root, "." + posixpath.basename(old))))


def write_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the next version of ``root`` and return it read back."""
    spark = df.sparkSession
    path = version_path(root, max(_folders(spark, root), default=0) + 1)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
