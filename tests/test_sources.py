"""Feed readers and the DNS parser on made-up feed files."""

from __future__ import annotations

import csv
import os
import tempfile

from opsmart.sources import feeds
from opsmart.sources.schemas import feed_schema


def test_dns_parser_keeps_matching_lines_only(spark):
    # Made-up syslog lines for the test.
    lines = [
        ("Jan 09 12:00:00 ns1.example.net named[77]: client 10.0.0.5#53: query: www.example.org IN A response: NOERROR (4.25ms)", "dns_20260109.log"),
        ("Jan 09 12:00:01 ns1.example.net named[77]: client 10.0.0.5#53: query: ec2.example.org IN A response: NXDOMAIN (n/ams)", "dns_20260109.log"),
        ("Jan 09 12:00:02 ns1.example.net named[77]: zone transfer started", "dns_20260109.log"),
        ("Jan 09 12:00:03 ns1.example.net named[77]: client 10.0.0.5#53: query: trunc", "dns_20260109.log"),
        ("", "dns_20260109.log"),
    ]
    df = spark.createDataFrame(lines, "line string, source_file string")
    out = feeds.parse_dns_log(df).collect()
    assert len(out) == 2
    assert out[0].response_ms == 4.25 and out[1].response_ms is None and out[0]._batch_date == "20260109"
    from opsmart.operators.conform_endpoint import conform_dns_queries

    flagged = conform_dns_queries(feeds.parse_dns_log(df)).collect()
    assert [r.is_suspicious for r in flagged] == [False, True] and [r.is_failure for r in flagged] == [False, True]


def test_multiline_csv_keeps_quotes_and_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "tickets_20260301.csv")
    names = [f.name for f in feed_schema("tickets", with_source_file=False).fields]
    # A made-up case whose description spans lines and quotes a phrase.
    desc = 'User said "it broke",\nthen "again"\nÜber-retry'
    row = {n: "" for n in names}
    row.update({"case_number": "CS1", "subject": "Mail, down", "description": desc, "priority": "P1", "affected_devices": "3",
                "sla_breached": "true", "mttr_minutes": "oops"})
    with open(path, "w", newline="", encoding="utf-8") as fh:
        w = csv.DictWriter(fh, fieldnames=names, quoting=csv.QUOTE_MINIMAL, doublequote=True)
        w.writeheader()
        w.writerow(row)
    out = feeds.read_csv_multiline(spark, path).collect()
    assert len(out) == 1
    assert out[0].description == desc and out[0].subject == "Mail, down"
    assert out[0].affected_devices == 3 and out[0].mttr_minutes is None and out[0].source_file == "tickets_20260301.csv"


def test_typed_json_keeps_record_with_bad_value(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "app_sessions_20260301.jsonl")
    with open(path, "w") as fh:
        fh.write('{"session_id": "s1", "response_time_ms": "slow", "experience_score": 80.5}\n')
        fh.write('{"session_id": "s2", "response_time_ms": 12, "experience_score": 70}\n')
    out = sorted(feeds.read_jsonl_typed(spark, path, "app_sessions").collect(), key=lambda r: r.session_id)
    assert [r.session_id for r in out] == ["s1", "s2"]
    assert out[0].response_time_ms is None and out[1].response_time_ms == 12


def test_ingest_is_lossless(spark, sf001):
    from opsmart.plans import queries as Q

    raw = Q.feed(spark, sf001, "tickets")
    landed = Q.ingest_tickets(spark, sf001).drop("_ingested_at", "_source_file", "_batch_date")
    assert landed.exceptAll(raw).count() == 0 and raw.exceptAll(landed).count() == 0
