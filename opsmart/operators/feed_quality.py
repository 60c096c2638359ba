"""Measured quality of the feeds: records landed, unusable and repeated for each day, with the unusable ones kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.functions.columns import batch_date_of, ratio_pct
from opsmart.functions.usable import rejection
from opsmart.sources.feeds import dns_fields


def judge_records(records: DataFrame, feed: str) -> DataFrame:
    """One slim row for each record: feed, feed_date, digest of all its columns, reason (NULL if usable), and the record
    itself as JSON if it is not usable."""
    whole = F.to_json(F.struct(*(F.col(c) for c in records.columns)))
    rows = records.select("*", whole.alias("_record"))
    if feed == "dns_log_lines":
        rows = rows.select("source_file", "_record", *dns_fields()).withColumn("_reason", F.when(
            F.col("dns_server") == "", F.lit("line is no DNS query")).otherwise(rejection("dns_queries")))
    else:
        rows = rows.withColumn("_reason", rejection(feed))
    return rows.select(
        F.lit(feed).alias("feed"), batch_date_of("source_file").alias("feed_date"), F.unhex(F.sha2("_record", 256)).alias("digest"),
        F.col("_reason").alias("reason"), F.when(F.col("_reason").isNotNull(), F.col("_record")).alias("record"))


def feed_quality_report(judged: DataFrame) -> DataFrame:
    """For each feed and day: records, rejected, repeated (records beyond the different ones) and the share of usable ones.

    Records are counted by digest first, so a record that was sent very often costs no more than others.
    """
    different = judged.groupBy("feed", "feed_date", "digest").agg(F.count(F.lit(1)).alias("n"), F.count("reason").alias("bad"))
    days = different.groupBy("feed", "feed_date").agg(
        F.sum("n").alias("records"), F.sum("bad").alias("rejected"), (F.sum("n") - F.count(F.lit(1))).alias("repeated"))
    return days.withColumn("quality_pct", ratio_pct(F.col("records") - F.col("rejected"), F.col("records")))


def quarantine(judged: DataFrame) -> DataFrame:
    """The rejected records, each with its feed, date and reason."""
    return judged.where(F.col("reason").isNotNull()).select("feed", "feed_date", "reason", "record")
