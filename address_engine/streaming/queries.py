"""Streaming queries over arriving source rows."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from address_engine import schemas
from address_engine.operators import cleaning as clean_ops
from address_engine.sources.tables import CleaningRules


def address_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Source rows arriving as Parquet files under ``path`` (a folder or glob), fixed schema."""
    reader = spark.readStream.schema(schemas.RAW_ADDRESSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# A stream that may meet any key again remembers all of them.  RocksDB keeps them on the
# executors' disks, within a fixed amount of memory, where the default store fills the heap.
KEYS_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _start_remembering(writer, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps its keys on disk, unless the session says how to keep them.

    A query takes its settings when it starts, so the session gets its own back.
    A restarted query goes on with the kind of store that its checkpoint names.
    """
    unset = [k for k in KEYS_ON_DISK if spark.conf.get(k, None) is None]
    try:
        for k in unset:
            spark.conf.set(k, KEYS_ON_DISK[k])
        return writer.start()
    finally:
        for k in unset:
            spark.conf.unset(k)


# -- hourly intake ---------------------------------------------------------

def start_intake_counts(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Count rows per one-hour window of ``created_at``, late rows included.

    No watermark: a row counts in its window however late it arrives, so
    the state holds one running count per hour seen.  Each micro-batch writes
    the windows it changed into ``sink/batch_id=N``; a replayed batch rewrites
    the same folder, so the sink is exact across restarts.
    """
    counts = rows.groupBy(F.window("created_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(F.col("w.start").alias("window_start"), "n_rows", F.lit(batch_id).alias("batch_id"))
        out.write.mode("overwrite").parquet(posixpath.join(sink, f"batch_id={batch_id}"))

    w = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


def read_intake_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current count per window: the value written by the latest batch."""
    s = spark.read.parquet(sink)
    return s.groupBy("window_start").agg(F.max_by("n_rows", "batch_id").alias("n_rows"))


# -- de-duplicated source rows ----------------------------------------------

def start_dedupe_source(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                        interval: str = "1 minute") -> StreamingQuery:
    """Write each distinct ``(source_id, loaded_at)`` row once to a Parquet sink.

    Copies share both columns, so they are dropped by streaming
    de-duplication, whose state remembers every key seen (rows may arrive in
    any order, so no watermark can expire it).  The file sink commits each
    micro-batch exactly once.
    """
    out = rows.dropDuplicates(["source_id", "loaded_at"])
    w = out.writeStream.format("parquet").outputMode("append").option("path", sink) \
        .option("checkpointLocation", checkpoint)
    return _start_remembering(_trigger(w, available_now, interval), rows.sparkSession)


def read_parquet_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Rows committed by a streaming file sink (its log decides which files count)."""
    return spark.read.schema(schema).parquet(sink)


# -- first sight of each valid address ----------------------------------------

NEW_ADDRESS_COLUMNS = ["address_key", *schemas.ADDRESS_FIELDS]


def start_new_addresses(rows: DataFrame, rules: CleaningRules, sink: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Emit each valid address key once, the first time it is seen."""
    keyed = clean_ops.only_valid(clean_ops.keyed_rows(rows, rules))
    out = keyed.select(*NEW_ADDRESS_COLUMNS).dropDuplicates(["address_key"])
    w = out.writeStream.format("parquet").outputMode("append").option("path", sink) \
        .option("checkpointLocation", checkpoint)
    return _start_remembering(_trigger(w, available_now, interval), rows.sparkSession)


# -- hourly counts closed by a watermark ---------------------------------------

def start_late_drop_counts(rows: DataFrame, sink: str, checkpoint: str, delay: str = "2 hours",
                           available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Count rows per hour of creation, closing each hour ``delay`` after it.

    The watermark trails the latest ``created_at`` seen by ``delay``; an hour
    is written once the watermark passes its end, and rows for closed hours
    are dropped.  State is bounded: only open hours are kept.
    """
    counts = rows.withWatermark("created_at", delay).groupBy(F.window("created_at", "1 hour").alias("w")) \
        .agg(F.count(F.lit(1)).alias("n_rows")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_rows")
    w = counts.writeStream.format("parquet").outputMode("append").option("path", sink) \
        .option("checkpointLocation", checkpoint)
    return _trigger(w, available_now, interval).start()


# -- continuous geocoding ---------------------------------------------------


def read_appended(spark: SparkSession, runs_dir: str) -> DataFrame:
    """All rows appended by the batches of a streaming geocoding query (none before the first)."""
    from pyspark.errors import AnalysisException

    cols = [c for c in schemas.RESULT_COLUMNS if c != "geocoded_at"]
    try:
        staged = spark.read.schema(schemas.GEOCODED_ADDRESSES).parquet(posixpath.join(runs_dir, "batch=*", "staged"))
    except AnalysisException:
        return spark.createDataFrame([], schemas.GEOCODED_ADDRESSES).select(*cols)
    return staged.select(*cols)
