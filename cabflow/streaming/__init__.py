"""Structured Streaming jobs over trip files as they land.

Both jobs read the landing folder with the Parquet file source, which keeps
the list of processed files in its checkpoint, and apply each micro-batch
with ``foreachBatch`` to stored tables in a way that is safe to replay: a
batch that is re-run after a failure rewrites exactly what it wrote before.
"""
