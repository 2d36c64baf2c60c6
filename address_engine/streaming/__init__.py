"""Structured Streaming versions of the address jobs.

Each ``start_*`` function takes a streaming DataFrame of source rows (for
example ``address_stream``), starts a query with its checkpoint in
``checkpoint`` and returns the ``StreamingQuery``.  Each ``read_*`` function
reads the sink back as a batch DataFrame.  Progress lives in the checkpoint,
so a stopped query started again with the same checkpoint resumes after the
last committed micro-batch, neither losing nor repeating rows.

Stateful queries keep one state entry per window, row or address key; on a
cluster set ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB
provider so that state lives on local disk rather than in the JVM heap.
"""
