"""Whole jobs over a folder of tables.

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame.
Jobs that write (appends, exports, saved replies) write under a fresh
folder inside the session's ``spark.checkpoint.dir``, the shared location a
cluster names for such data, and return what they wrote read back.
"""
