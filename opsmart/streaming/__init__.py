"""Structured Streaming versions of the session and alarm loads.

Feed files arriving in a folder are read with the file stream source, one
or more files per micro-batch. Landing uses the exactly-once parquet file
sink; keyed state is merged in ``foreachBatch`` with idempotent upserts into
versioned tables, so a micro-batch replayed after a restart changes nothing.
"""
