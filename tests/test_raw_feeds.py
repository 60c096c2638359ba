"""The endpoint refresh reads raw daily files (JSON lines, CSV with multi-line quoted fields,
syslog text) and lands the same tables as from the parquet extracts."""

from __future__ import annotations

import csv
import json
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from opsmart.plans import queries as Q
from opsmart.plans import refresh as RF
from opsmart.sources.tables import TableStore


def _daily_files(df, folder, fmt):
    """Write one raw file per source_file, named as the feed names it, from a small test table."""
    os.makedirs(folder, exist_ok=True)
    by_file = {}
    for row in df.collect():
        by_file.setdefault(row["source_file"], []).append(row.asDict())
    columns = [c for c in df.columns if c != "source_file"]
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as fh:
            if fmt == "json":
                for r in rows:
                    fh.write(json.dumps({c: r[c] for c in columns}, ensure_ascii=False) + "\n")
            elif fmt == "csv":
                w = csv.writer(fh, quoting=csv.QUOTE_MINIMAL, doublequote=True)
                w.writerow(columns)
                for r in rows:
                    w.writerow(["" if r[c] is None else ("true" if r[c] is True else "false" if r[c] is False else r[c]) for c in columns])
            else:
                for r in rows:
                    fh.write(r["line"] + "\n")


def test_refresh_from_raw_files_matches_parquet(spark, sf001):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/raw-{uuid.uuid4().hex[:8]}"
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    formats = {"app_sessions": "json", "segment_samples": "csv", "endpoint_reports": "json",
               "dns_log_lines": "text", "tickets": "csv"}
    feeds = {}
    for feed, fmt in formats.items():
        _daily_files(Q.feed(spark, sf001, feed), f"{folder}/{feed}", fmt)
        feeds[feed] = (f"{folder}/{feed}", fmt)
    raw = dict(((l, t), n) for l, t, n in RF.endpoint_refresh(spark, TableStore(spark, f"{root}/store"), feeds))
    ref = dict(((l, t), n) for l, t, n in RF.endpoint_refresh(
        spark, TableStore(spark, f"{root}/ref"), RF.parquet_feeds(sf001, RF.ENDPOINT_FEEDS)))
    assert raw == ref
    # Ticket text with line breaks and quotes survives the CSV round trip.
    landed = TableStore(spark, f"{root}/store").read_bronze("ingest_tickets").select("case_number", "description", "source_file")
    source = Q.feed(spark, sf001, "tickets").select("case_number", "description", "source_file")
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0
    assert source.filter(F.col("description").contains("\n")).count() > 0
