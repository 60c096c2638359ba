"""opsmart: IT-operations and workforce analytics on Spark.

Raw feeds are landed in bronze, conformed into silver and aggregated into
gold marts; dashboard KPI queries read the marts, and employee change
requests are applied to the employee table as set operations.

Layout:
    functions/  column expressions, thresholds and lookup rules
    sources/    feed schemas, readers, audit columns and table storage
    operators/  conform, merge, mart, KPI and workforce transforms
    plans/      whole jobs (refresh, resume, readiness) and per-query entry points
    streaming/  Structured Streaming versions of the session and alarm loads
"""

__all__ = ["config", "session"]
