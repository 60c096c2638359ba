"""Reports over several feeds, compared with plain Python over the same records, odd ones among them."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from opsmart.config import ALL_FEEDS, DEFAULT_AS_OF
from opsmart.functions.columns import parse_iso_ts
from opsmart.operators import conform_endpoint as CE
from opsmart.operators import conform_network as CN
from opsmart.operators import feed_quality as FQ
from opsmart.operators import history as H
from opsmart.plans import queries as Q
from opsmart.sources.feeds import ingest, parse_dns_log, read_feed
from opsmart.sources.tables import TableStore
from tests.conftest import assert_same_rows, data_dir

SCALES = ("sf0.001", "odd")
WHITE = " \t"


@pytest.mark.parametrize("scale", SCALES)
def test_compliance_history_equals_replaying_the_reports(spark, scale):
    reports = [(r.device_id, r.at, r.compliance_state and r.compliance_state.strip(WHITE).upper()) for r in Q.feed(
        spark, data_dir(scale), "endpoint_reports").withColumn("at", parse_iso_ts("timestamp")).collect() if r.device_id is not None and r.at]
    reports.sort(key=lambda r: (r[1], r[2] is not None, [-ord(c) for c in r[2] or ""]))  # of equal times, the winner last
    expected, latest, at = [], {}, 0
    for day in sorted({r[1].date() for r in reports}):
        while at < len(reports) and reports[at][1].date() <= day:
            latest[reports[at][0]] = reports[at][1:]
            at += 1
        states = Counter(state for _, state in latest.values())
        silent = sum((day - when.date()).days > 7 for when, _ in latest.values())
        expected.append((day, len(latest), states["COMPLIANT"], states["NON_COMPLIANT"], silent, 100 * states["COMPLIANT"] / len(latest)))
    assert_same_rows(Q.device_compliance_history(spark, data_dir(scale)).collect(), expected)


@pytest.mark.parametrize("scale", SCALES)
def test_network_impact_counts_each_session_once(spark, scale):
    folder, order = data_dir(scale), ["HEALTHY", "DEGRADED", "CRITICAL"]
    worst = defaultdict(int)
    for s in Q.conform_segment_samples(spark, folder).collect():
        if s.segment_id is not None and s.event_timestamp is not None:
            key = s.segment_id, s.event_timestamp.replace(minute=0, second=0, microsecond=0)
            worst[key] = max(worst[key], order.index(s.health_status))
    groups, total = defaultdict(list), 0
    for s in Q.conform_app_sessions(spark, folder).collect():
        if s.event_timestamp is not None:
            key = s.network_segment and s.network_segment.strip(WHITE), s.event_timestamp.replace(minute=0, second=0, microsecond=0)
            groups[s.app_name, order[worst[key]] if key in worst else "UNKNOWN"].append(s)
            total += 1
    expected = [(*key, len(rows), len({r.user_email for r in rows} - {None}), sum(bool(r.has_error) for r in rows),
                 fmean(r.experience_score for r in rows), fmean(r.response_time_ms for r in rows)) for key, rows in groups.items()]
    found = Q.app_network_impact(spark, folder).collect()
    assert_same_rows(found, expected)
    assert sum(r.sessions for r in found) == total


@pytest.mark.parametrize("scale", SCALES)
def test_lead_times_equal_going_through_the_alerts(spark, scale):
    folder = data_dir(scale)
    alerts = defaultdict(list)
    for a in Q.feed(spark, folder, "infra_alerts").withColumn("at", parse_iso_ts("timestamp")).collect():
        if a.alert_id is not None:
            alerts[a.ticket_id].append(a)
    ranks = {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}
    cases = defaultdict(list)
    for t in Q.feed(spark, folder, "tickets").withColumn("at", F.try_to_timestamp("opened_date", F.lit("yyyy-MM-dd HH:mm:ss"))).collect():
        if t.case_number is not None:
            cases[t.case_number].append(t)
    expected = []
    for number, rows in cases.items():
        named = alerts[number]
        opened = min((t.at for t in rows if t.at), default=None)
        first = min((a.at for a in named if a.at), default=None)
        expected.append((
            number, min((t.priority.strip(WHITE).upper() for t in rows if t.priority is not None), default=None), opened,
            len({a.alert_id for a in named}), min((ranks.get((a.severity or "").strip(WHITE).upper(), 5) for a in named), default=None),
            first, (opened - first).total_seconds() / 60 if opened and first else None))
    assert_same_rows(Q.alert_ticket_lead_time(spark, folder).collect(), expected)


def test_lookbacks_equal_separate_runs(spark):
    folder, hours = data_dir("sf0.001"), []
    for domain, name, measure, hour, rows in (
        ("APPLICATION", "app_name", "experience_score", "timestamp", Q.app_health_hourly(spark, folder)),
        ("NETWORK", "segment_id", "packet_loss_rate", "snapshot_hour", Q.segment_health_hourly(spark, folder)),
    ):
        hours += [(domain, r[name], r[hour], r[measure]) for r in rows.collect()]
    as_of, expected = DEFAULT_AS_OF - dt.timedelta(days=1, hours=3), []
    counted = {back: [h for h in hours if as_of - dt.timedelta(hours=back) <= h[2] < as_of] for back in H.LOOKBACK_HOURS}
    for key in {h[:2] for h in counted[720]}:
        means = {back: [h[3] for h in counted[back] if h[:2] == key] for back in counted}
        for back, values in means.items():
            seen = {h[2] for h in counted[back] if h[:2] == key}
            expected.append((*key, back, len(seen), fmean(values) if values else None, fmean(means[720])))
    assert_same_rows(Q.recent_health_comparison(spark, folder, as_of).collect(), expected)


CLEAN = {
    "app_sessions": CE.clean_app_sessions, "segment_samples": CE.conform_segment_samples, "endpoint_reports": CE.clean_endpoints,
    "dns_log_lines": lambda rows: CE.conform_dns_queries(parse_dns_log(rows)), "tickets": CE.clean_tickets, "alarms": CN.flatten_alarms,
    "device_polls": CN.conform_device_polls, "app_transactions": CN.conform_app_transactions, "throughput_samples": CN.conform_throughput,
    "inventory_records": CN.conform_inventory, "flows": CN.conform_flows, "infra_alerts": CE.clean_infra_alerts,
}


def test_feed_quality_agrees_with_the_silver_steps(spark):
    folder = data_dir("odd")
    report = Q.feed_quality_report(spark, folder).collect()
    by_feed = defaultdict(lambda: [0, 0, 0])
    for r in report:
        assert r.quality_pct == pytest.approx(100 * (r.records - r.rejected) / r.records)
        by_feed[r.feed] = [a + b for a, b in zip(by_feed[r.feed], (r.records, r.rejected, r.repeated))]
    for feed in ALL_FEEDS:
        rows = Q.feed(spark, folder, feed)
        total = rows.count()
        assert by_feed[feed] == [total, total - CLEAN[feed](rows).count(), total - rows.distinct().count()], feed


def test_quarantine_keeps_the_record_and_the_reason(spark):
    rows = spark.createDataFrame(
        [("a", None, "f_20260301.csv"), (None, "x", "f_20260301.csv"), (None, "x", "f_20260301.csv"), (None, None, "f_20260302.csv")],
        "case_number string, subject string, source_file string")
    judged = FQ.judge_records(rows, "tickets")
    kept = [(r.feed, r.feed_date, r.reason, json.loads(r.record)) for r in FQ.quarantine(judged).collect()]
    assert len(kept) == 3 and {k[:3] for k in kept} == {("tickets", d, "case_number is missing") for d in ("20260301", "20260302")}
    assert {"subject": "x", "source_file": "f_20260301.csv"} in [k[3] for k in kept]
    assert {(r.feed_date, r.records, r.rejected, r.repeated) for r in FQ.feed_quality_report(judged).collect()} == {("20260301", 3, 2, 1), ("20260302", 1, 1, 0)}


def test_flow_fields_are_found_in_all_files(spark):
    root = f"{spark.conf.get('spark.checkpoint.dir')}/flows-{uuid.uuid4().hex[:8]}"
    lines = {  # Made-up flow records: most fields are missing in most lines.
        "flows_20260301.jsonl": ['{"event.created": 1, "host.name": "a"}', '{"event.created": 2, "tcp.flags.tags": []}'],
        "flows_20260302.jsonl": ['{"event.created": 3, "source.port": 443, "tcp.flags.tags": ["SYN"], "event.start": "2026-03-02T00:00:00.000Z"}'],
    }
    rows = [(line, name) for name, held in lines.items() for line in held]
    spark.createDataFrame(rows, "value string, source_file string").write.partitionBy("source_file").text(f"{root}/feed")
    flows = read_feed(spark, f"{root}/feed", "flows", "json")
    assert flows.schema.simpleString() == Q.feed(spark, data_dir("sf0.001"), "flows").schema.simpleString()
    store = TableStore(spark, f"{root}/t")
    store.write_bronze(ingest(flows), "flows")
    store.write_bronze(ingest(flows.where("source_file like '%0301%'")), "flows")  # sent again
    found = {r.event_created: r for r in store.read_bronze("flows").collect()}
    assert len(found) == store.read_bronze("flows").count() == 3
    assert (found[1].host_name, found[1].tcp_flags_tags, found[2].tcp_flags_tags) == ("a", None, [])
    assert (found[3].source_port, found[3].tcp_flags_tags, found[3].event_start, found[3]._batch_date) == (443, ["SYN"], "2026-03-02T00:00:00.000Z", "20260302")
