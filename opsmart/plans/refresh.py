"""Refresh jobs: new feed files to bronze, silver and gold, for one as-of time.

A job is a list of table steps. It processes the files that it is given, whether all of a feed or one day's, and
carries them on:

* bronze steps land the feed records and replace only the batch dates that came;
* silver steps read only what this run landed. Keyed tables (sessions, devices, cases, alarms, alerts) merge it on their
  key, others replace its batch dates. When a date was sent again, the keys that its old records had decided are decided
  anew from bronze;
* hourly marts are built anew for the event dates that changed, the other marts from the silver tables.

Every table write is all-or-nothing and carries the run's id, so a run that stopped part-way is completed by starting it
again: finished tables are skipped. The first failing table stops the job with ``RefreshFailed``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmart.config import DASHBOARD_MARTS, DEFAULT_AS_OF, ENDPOINT_FEEDS, MONITORING_FEEDS, NETWORK_FEEDS, as_of_value
from opsmart.functions.columns import batch_date_of
from opsmart.operators import conform_endpoint as CE
from opsmart.operators import conform_network as CN
from opsmart.operators import marts_endpoint as ME
from opsmart.operators import marts_network as MN
from opsmart.operators.merge import latest_per_key, reject_null_keys
from opsmart.sources.feeds import ingest, parse_dns_log, read_feed
from opsmart.sources.tables import BATCH_DATE, BRONZE, GOLD, SILVER, TableStore, new_run

RESULT_DDL = "layer string, table_name string, row_count bigint"
EVENT_DATE = "_event_date"
# The batch date of the record that a keyed silver row was taken from.
BATCH = "_batch"


@dataclass
class Context:
    spark: SparkSession
    store: TableStore
    feeds: dict[str, tuple[str, str]]
    as_of: object
    run_id: str
    # Which batch dates of the feeds to process; all if None.
    dates: Callable[[Column], Column] | None = None
    # A date that ends as the feeds hold it, also if that is empty.
    day: str | None = None

    def feed(self, name: str) -> DataFrame:
        """The feed's records. Files of other dates are not opened: the condition needs their names alone."""
        path, fmt = self.feeds[name]
        records = read_feed(self.spark, path, name, fmt)
        return records if self.dates is None else records.where(self.dates(batch_date_of("source_file")))

    def silver(self, name: str) -> DataFrame:
        df = self.store.read(SILVER, name)
        if df is None:
            raise FileNotFoundError(f"silver table {name} does not exist")
        return AGED[name](df, self.as_of) if name in AGED else df


# Silver tables with columns that depend on the as-of time; rows written by earlier runs get them anew.
AGED = {"conform_endpoints": CE.with_checkin_age, "conform_inventory": CN.with_inventory_age}


@dataclass(frozen=True)
class Step:
    """One table. Bronze builds it from its feed's records, silver from bronze rows and gold from the context."""

    layer: str
    name: str
    feeds: tuple[str, ...]
    build: Callable
    # Silver: the bronze table that it reads; hourly marts: the silver table.
    source: str | None = None
    # Keyed silver tables: the key, which of its rows stays, and the time whose date they are stored by.
    keys: tuple[str, ...] = ()
    order: Callable[[], Sequence[Column]] = tuple
    time: str = "event_timestamp"
    after: tuple[str, ...] = ()
    # Silver tables of other feeds without which the step can't run.
    needs: tuple[str, ...] = ()
    # Hourly marts are stored by event date and name their hour.
    hour: str | None = None

    @property
    def wave(self) -> int:
        """Steps of one wave only read tables of earlier waves, so they can run at the same time."""
        return {BRONZE: 0, SILVER: 1, GOLD: 2}[self.layer] + (1 if self.after else 0)


class RefreshFailed(RuntimeError):
    def __init__(self, layer: str, name: str, cause: BaseException, completed: list[tuple[str, str]]):
        super().__init__(f"{layer}.{name} failed: {cause}")
        self.layer = layer
        self.table_name = name
        self.completed = completed


def _land(name: str, feed: str, parse: Callable[[DataFrame], DataFrame] = ingest) -> Step:
    return Step(BRONZE, name, (feed,), parse)


def _dated(name: str, feed: str, source: str, conform: Callable) -> Step:
    """A silver table with one row for each usable record, stored by batch date."""
    return Step(SILVER, name, (feed,), conform, source)


def _keyed(name: str, feed: str, source: str, clean: Callable, key: str, order: Callable, time: str = "event_timestamp") -> Step:
    """A silver table with one current row for each key."""
    return Step(SILVER, name, (feed,), clean, source, (key,), order, time)


def _batch() -> tuple[Column]:
    return (batch_date_of("source_file").alias(BATCH),)


def _by_event_time() -> list[Column]:
    return [F.col("event_timestamp")]


KEEP = (BATCH_DATE,)


def _endpoint_steps() -> list[Step]:
    return [
        _land("ingest_app_sessions", "app_sessions"),
        _land("ingest_segment_samples", "segment_samples"),
        _land("ingest_endpoint_reports", "endpoint_reports"),
        _land("parse_dns_log", "dns_log_lines", parse_dns_log),
        _land("ingest_tickets", "tickets"),
        _keyed("conform_app_sessions", "app_sessions", "ingest_app_sessions",
               lambda rows, _: CE.clean_app_sessions(rows, _batch()), "session_id", _by_event_time),
        _dated("conform_segment_samples", "segment_samples", "ingest_segment_samples",
               lambda rows, _: CE.conform_segment_samples(rows, keep=KEEP)),
        _keyed("conform_endpoints", "endpoint_reports", "ingest_endpoint_reports",
               lambda rows, as_of: CE.clean_endpoints(rows, as_of, _batch()), "device_id", _by_event_time),
        _dated("conform_dns_queries", "dns_log_lines", "parse_dns_log", lambda rows, _: CE.conform_dns_queries(rows, keep=KEEP)),
        _keyed("conform_tickets", "tickets", "ingest_tickets", lambda rows, _: CE.clean_tickets(rows), "case_number",
               CE.ticket_order, "opened_ts"),
        Step(GOLD, "app_health_from_sessions", ("app_sessions",),
             lambda c: ME.app_health_from_sessions(c.silver("conform_app_sessions"), c.as_of)),
        Step(GOLD, "segment_health_from_samples", ("segment_samples",),
             lambda c: ME.segment_health_from_samples(c.silver("conform_segment_samples"), c.as_of)),
        Step(GOLD, "root_cause_from_anomalies", ("segment_samples",),
             lambda c: ME.root_cause_from_anomalies(c.silver("conform_segment_samples"), c.as_of)),
        Step(GOLD, "device_health_from_endpoints", ("endpoint_reports",),
             lambda c: ME.device_health_from_endpoints(c.silver("conform_endpoints"), c.as_of)),
        Step(GOLD, "dns_health_from_queries", ("dns_log_lines",),
             lambda c: ME.dns_health_from_queries(c.silver("conform_dns_queries"), c.as_of)),
        Step(GOLD, "issues_from_tickets", ("tickets",),
             lambda c: ME.issues_from_tickets(c.silver("conform_tickets"), c.as_of)),
        Step(GOLD, "version_sprawl_from_endpoints", ("endpoint_reports",),
             lambda c: ME.version_sprawl_from_endpoints(c.silver("conform_endpoints"), c.as_of)),
        Step(GOLD, "app_health_hourly", ("app_sessions",), lambda rows, _: ME.app_health_hourly(rows),
             "conform_app_sessions", hour="timestamp"),
        Step(GOLD, "segment_health_hourly", ("segment_samples",), ME.segment_health_hourly,
             "conform_segment_samples", hour="snapshot_hour"),
        Step(GOLD, "issue_trends", ("tickets",),
             lambda c: ME.issue_trends(c.store.read(GOLD, "issues_from_tickets"), c.as_of), after=("issues_from_tickets",)),
        Step(GOLD, "ingestion_status", ENDPOINT_FEEDS, _endpoint_status),
    ]


def _network_steps() -> list[Step]:
    return [
        _land("ingest_alarms", "alarms"),
        _land("ingest_device_polls", "device_polls"),
        _land("ingest_app_transactions", "app_transactions"),
        _land("ingest_throughput_samples", "throughput_samples"),
        _land("ingest_inventory_records", "inventory_records"),
        _keyed("conform_alarms", "alarms", "ingest_alarms", lambda rows, _: CN.flatten_alarms(rows, _batch()), "alert_key", CN.alarm_order),
        _dated("conform_device_polls", "device_polls", "ingest_device_polls", lambda rows, _: CN.conform_device_polls(rows, keep=KEEP)),
        _dated("conform_app_transactions", "app_transactions", "ingest_app_transactions",
               lambda rows, _: CN.conform_app_transactions(rows, keep=KEEP)),
        _dated("conform_throughput", "throughput_samples", "ingest_throughput_samples",
               lambda rows, _: CN.conform_throughput(rows, keep=KEEP)),
        _dated("conform_inventory", "inventory_records", "ingest_inventory_records",
               lambda rows, as_of: CN.conform_inventory(rows, as_of, keep=KEEP)),
        Step(GOLD, "app_health_from_transactions", ("app_transactions",),
             lambda c: MN.app_health_from_transactions(c.silver("conform_app_transactions"), c.as_of)),
        Step(GOLD, "segment_health_from_throughput", ("throughput_samples",),
             lambda c: MN.segment_health_from_throughput(c.silver("conform_throughput"), c.as_of)),
        Step(GOLD, "root_cause_from_congestion", ("throughput_samples",),
             lambda c: MN.root_cause_from_congestion(c.silver("conform_throughput"), c.as_of)),
        Step(GOLD, "device_health_from_inventory", ("inventory_records", "device_polls"),
             lambda c: MN.device_health_from_inventory(
                 c.silver("conform_inventory"), c.silver("conform_device_polls"), c.as_of),
             needs=("conform_inventory", "conform_device_polls")),
        Step(GOLD, "sensor_health_from_throughput", ("throughput_samples",),
             lambda c: MN.sensor_health_from_throughput(c.silver("conform_throughput"), c.as_of)),
        Step(GOLD, "issues_from_alarms", ("alarms",),
             lambda c: MN.issues_from_alarms(c.silver("conform_alarms"), c.as_of)),
        Step(GOLD, "version_sprawl_from_inventory", ("inventory_records",),
             lambda c: MN.version_sprawl_from_inventory(c.silver("conform_inventory"), c.as_of)),
        Step(GOLD, "ingestion_status_network", NETWORK_FEEDS, _network_status),
    ]


def _monitoring_steps() -> list[Step]:
    """Flow records and infrastructure alerts, which neither dashboard family reads."""
    return [
        _land("ingest_flows", "flows"),
        _land("ingest_infra_alerts", "infra_alerts"),
        _dated("conform_flows", "flows", "ingest_flows", lambda rows, _: CN.conform_flows(rows, keep=KEEP)),
        _keyed("conform_infra_alerts", "infra_alerts", "ingest_infra_alerts",
               lambda rows, _: CE.clean_infra_alerts(rows, _batch()), "alert_id", _by_event_time),
        Step(GOLD, "flow_summary", ("flows",), lambda c: MN.flow_summary(c.silver("conform_flows"))),
    ]


def _endpoint_status(c: Context) -> DataFrame:
    return ME.endpoint_ingestion_status(c.spark, {f: c.store.read(BRONZE, b) for f, b in ENDPOINT_BRONZE.items()}, c.as_of)


def _network_status(c: Context) -> DataFrame:
    return ME.network_ingestion_status(c.spark, {f: c.store.read(BRONZE, b) for f, b in NETWORK_BRONZE.items()}, c.as_of)


# Feed table -> its bronze table.
ENDPOINT_BRONZE = {
    "app_sessions": "ingest_app_sessions",
    "segment_samples": "ingest_segment_samples",
    "endpoint_reports": "ingest_endpoint_reports",
    "dns_log_lines": "parse_dns_log",
    "tickets": "ingest_tickets",
}
NETWORK_BRONZE = {
    "alarms": "ingest_alarms",
    "device_polls": "ingest_device_polls",
    "app_transactions": "ingest_app_transactions",
    "throughput_samples": "ingest_throughput_samples",
    "inventory_records": "ingest_inventory_records",
}

# Dashboard mart name -> the gold table that holds it, per family.
ENDPOINT_DASHBOARD = dict(zip(DASHBOARD_MARTS, (
    "app_health_from_sessions", "segment_health_from_samples", "root_cause_from_anomalies",
    "device_health_from_endpoints", "dns_health_from_queries", "issues_from_tickets",
    "version_sprawl_from_endpoints", "ingestion_status",
)))
NETWORK_DASHBOARD = dict(zip(DASHBOARD_MARTS, (
    "app_health_from_transactions", "segment_health_from_throughput", "root_cause_from_congestion",
    "device_health_from_inventory", "sensor_health_from_throughput", "issues_from_alarms",
    "version_sprawl_from_inventory", "ingestion_status_network",
)))


def parquet_feeds(data_dir: str, names: Iterable[str]) -> dict[str, tuple[str, str]]:
    """Feed locations for a folder holding one ``<feed>.parquet`` extract per feed."""
    return {n: (f"{data_dir.rstrip('/')}/{n}.parquet", "parquet") for n in names}


def run_id_for(feeds: dict[str, tuple[str, str]], as_of, family: str) -> str:
    """A run id fixed by the inputs and as-of time, so a restart continues the same run.

    The inputs are the feeds' files with their sizes and modification times: a corrected file starts a new run.
    """
    files = SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", "true").load(
        sorted({path for path, _ in feeds.values()}))
    state = files.select(F.struct("path", "length", "modificationTime").cast("string").alias("file")).agg(
        F.count("file"), F.sum(F.pmod(F.xxhash64("file"), F.lit(1 << 40)))).first()
    text = "|".join([family, str(as_of_value(as_of)), str(tuple(state))] + [f"{k}={v[0]}:{v[1]}" for k, v in sorted(feeds.items())])
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def _one_of(column: str, dates: Iterable[str | None]) -> Column:
    """Whether a date column holds one of the dates, of which None is the missing one. Never NULL."""
    dates = list(dates)
    known = F.coalesce(F.col(column).cast("string").isin([d for d in dates if d is not None]), F.lit(False))
    return known | F.col(column).isNull() if None in dates else known


def _merge_keyed(ctx: Context, step: Step) -> int:
    """Merge this run's records into a keyed table.

    Rows taken from a batch date that has been sent again go, and their keys are decided anew: from the other dates'
    records of these keys, and the new ones.
    """
    store, keys, order = ctx.store, list(step.keys), step.order()
    rows, forget = step.build(store.read(BRONZE, step.source, run_id=ctx.run_id), ctx.as_of), None
    sent_again = store.dates(BRONZE, step.source, ctx.run_id, replaced=True)
    if sent_again and store.exists(SILVER, step.name):
        forget = _one_of(BATCH, sent_again)
        undecided = store.read(SILVER, step.name).where(forget).select(*keys)
        landed = store.dates(BRONZE, step.source, ctx.run_id)
        others = step.build(store.read(BRONZE, step.source).where(~_one_of(BATCH_DATE, landed)), ctx.as_of)
        rows = rows.unionByName(others.join(undecided, keys, "left_semi").select(*rows.columns))
    best = latest_per_key(reject_null_keys(rows, keys), keys, order).withColumn("_processed_at", F.current_timestamp())
    return store.upsert_partitioned(best, SILVER, step.name, keys, F.to_date(step.time), EVENT_DATE, order, forget, ctx.run_id)


def _replace_hours(ctx: Context, step: Step) -> int:
    """Build an hourly mart anew for the event dates that this run changed in its silver table."""
    store, source = ctx.store, ctx.silver(step.source)
    if BATCH in source.columns:  # stored by event date
        dates = store.dates(SILVER, step.source, ctx.run_id)
    elif store.dates(SILVER, step.source, ctx.run_id, replaced=True):  # the old records' dates are unknown
        dates = [r[0] for r in source.select(F.to_date("event_timestamp").cast("string")).distinct().collect()]
        dates += store.dates(GOLD, step.name)
    else:
        changed = store.read(SILVER, step.source, run_id=ctx.run_id)
        dates = [r[0] for r in changed.select(F.to_date("event_timestamp").cast("string")).distinct().collect()]
    dates = sorted({d for d in dates if d is not None})
    rows = source.withColumn(EVENT_DATE, F.to_date("event_timestamp")).where(_one_of(EVENT_DATE, dates))
    hours = step.build(rows.drop(EVENT_DATE), ctx.as_of).withColumn(EVENT_DATE, F.to_date(step.hour))
    return store.replace_partitions(hours, GOLD, step.name, EVENT_DATE, dates, ctx.run_id)


def _write_step(ctx: Context, step: Step) -> int:
    if step.layer == BRONZE:
        return ctx.store.write_bronze(step.build(ctx.feed(step.feeds[0])), step.name, ctx.run_id, [ctx.day] if ctx.day else [])
    if step.keys:
        return _merge_keyed(ctx, step)
    if step.layer == SILVER:
        rows = step.build(ctx.store.read(BRONZE, step.source, run_id=ctx.run_id), ctx.as_of)
        landed = ctx.store.dates(BRONZE, step.source, ctx.run_id)
        return ctx.store.replace_partitions(rows, SILVER, step.name, BATCH_DATE, landed, ctx.run_id)
    if step.hour:
        return _replace_hours(ctx, step)
    return ctx.store.write(step.build(ctx), GOLD, step.name, ctx.run_id)


def run_steps(
    spark: SparkSession,
    store: TableStore,
    steps: list[Step],
    feeds: dict[str, tuple[str, str]],
    as_of=DEFAULT_AS_OF,
    run_id: str | None = None,
    parallelism: int = 4,
    dates: Callable[[Column], Column] | None = None,
    day: str | None = None,
) -> list[tuple[str, str, int]]:
    """Run steps wave by wave, skipping tables that this run has written; returns (layer, table, rows).

    Steps of one wave are independent Spark jobs submitted from ``parallelism`` threads, so small tables do not leave the
    cluster idle. The first failing step stops the job: steps that have not begun never do.
    """
    ctx = Context(spark, store, feeds, as_of, run_id or new_run(), dates, day)
    rows: dict[str, int] = {}
    for wave in sorted({s.wave for s in steps}):
        now = [s for s in steps if s.wave == wave]
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            tasks = {pool.submit(_resume_step, ctx, s): s for s in now}
            done, waiting = wait(tasks, return_when=FIRST_EXCEPTION)
            failed = next((t for t in done if t.exception() is not None), None)
            if failed is not None:
                for task in waiting:
                    task.cancel()
        if failed is not None:
            step = tasks[failed]
            completed = [(s.layer, s.name) for s in steps if store.written_by(s.layer, s.name, ctx.run_id)]
            raise RefreshFailed(step.layer, step.name, failed.exception(), completed) from failed.exception()
        rows |= {s.name: t.result() for t, s in tasks.items()}
    return [(s.layer, s.name, rows[s.name]) for s in steps]


def _resume_step(ctx: Context, step: Step) -> int:
    if ctx.store.written_by(step.layer, step.name, ctx.run_id):
        return ctx.store.row_count(step.layer, step.name)
    return _write_step(ctx, step)


def results_frame(spark: SparkSession, results: list[tuple[str, str, int]]) -> DataFrame:
    """The per-table summary (one row per written table) as a DataFrame."""
    return spark.createDataFrame(results, RESULT_DDL)


def endpoint_refresh(
    spark: SparkSession, store: TableStore, feeds: dict[str, tuple[str, str]], as_of=DEFAULT_AS_OF, resume: bool = True
) -> list[tuple[str, str, int]]:
    """The endpoint-family job: five feeds to bronze, silver and eleven gold tables."""
    run_id = run_id_for(feeds, as_of, "endpoint") if resume else None
    return run_steps(spark, store, _endpoint_steps(), feeds, as_of, run_id)


def network_refresh(
    spark: SparkSession, store: TableStore, feeds: dict[str, tuple[str, str]], as_of=DEFAULT_AS_OF, resume: bool = True
) -> list[tuple[str, str, int]]:
    """The network-family job: five feeds to bronze, silver and eight gold tables."""
    run_id = run_id_for(feeds, as_of, "network") if resume else None
    return run_steps(spark, store, _network_steps(), feeds, as_of, run_id)


def daily_refresh(
    spark: SparkSession, store: TableStore, feeds: dict[str, tuple[str, str]], day: str, as_of=DEFAULT_AS_OF,
    backfill: bool = False, run_id: str | None = None,
) -> list[tuple[str, str, int]]:
    """Bring all tables up to date with the feed files of one day (yyyyMMdd), or with all files before it.

    Covers the tables that need no other feeds than ``feeds``. Files of other days are not read, and stored dates without
    new records keep their files. A day that is run again, with corrected files, the same ones or none, replaces its
    records. Pass a ``run_id`` to complete a run that stopped.
    """
    steps = [s for s in _endpoint_steps() + _network_steps() + _monitoring_steps() if set(s.feeds) <= set(feeds)]
    if backfill:
        return run_steps(spark, store, steps, feeds, as_of, run_id, dates=lambda date: date < day)
    return run_steps(spark, store, steps, feeds, as_of, run_id, dates=lambda date: date == day, day=day)


def daily_summary(spark: SparkSession, before: list[tuple[str, str, int]], after: list[tuple[str, str, int]]) -> DataFrame:
    """For each feed of the runs: records stored by an earlier run, those that the next one added, and the rows of its silver table."""
    earlier, now = ({name: rows for _, name, rows in run} for run in (before, after))
    steps = _endpoint_steps() + _network_steps() + _monitoring_steps()
    bronze = {s.feeds[0]: s.name for s in steps if s.layer == BRONZE}
    silver = {s.feeds[0]: s.name for s in steps if s.layer == SILVER}
    return spark.createDataFrame(
        [(feed, earlier[b], now[b] - earlier[b], now[silver[feed]]) for feed, b in bronze.items() if b in now],
        "feed string, bronze_before bigint, bronze_added bigint, silver_rows bigint")


def refresh_hours(spark: SparkSession, store: TableStore, feeds: dict[str, tuple[str, str]], as_of=DEFAULT_AS_OF) -> list[tuple[str, str, int]]:
    """Bring only the hourly marts, and the tables that they come from, up to date."""
    steps = _endpoint_steps()
    marts = [s for s in steps if s.hour]
    silver = [s for s in steps if s.name in {m.source for m in marts}]
    return run_steps(spark, store, [s for s in steps if s.name in {x.source for x in silver}] + silver + marts, feeds, as_of)


def refresh_source(
    spark: SparkSession, store: TableStore, feeds: dict[str, tuple[str, str]], source: str, as_of=DEFAULT_AS_OF
) -> list[tuple[str, str, int]]:
    """Refresh one named feed (bronze, silver, the gold tables reading it and the family status) or ALL.

    Names match case-insensitively after trimming; an unknown name writes nothing.
    """
    name = (source or "").strip().lower()
    if name == "all":
        return endpoint_refresh(spark, store, feeds, as_of, resume=False) + network_refresh(
            spark, store, feeds, as_of, resume=False
        )
    for family_feeds, steps in (
        (ENDPOINT_FEEDS, _endpoint_steps()), (NETWORK_FEEDS, _network_steps()), (MONITORING_FEEDS, _monitoring_steps())
    ):
        if name in family_feeds:
            # The family status table lists every feed of the family, so it is always included.
            # A mart that also reads another feed's table waits until that table exists.
            chosen = [s for s in steps if name in s.feeds]
            built = {s.name for s in chosen}
            chosen = [s for s in chosen if all(t in built or store.exists(SILVER, t) for t in s.needs)]
            return run_steps(spark, store, chosen, feeds, as_of)
    return []


def mart_readiness(spark: SparkSession, store: TableStore, dashboard: dict[str, str] = ENDPOINT_DASHBOARD) -> DataFrame:
    """Whether each of the eight dashboard marts exists and can be read, with its row count."""
    parts = []
    for mart, table in dashboard.items():
        df = None
        try:
            df = store.read(GOLD, table)
        except Exception:
            df = None
        if df is None:
            parts.append(spark.range(1).select(
                F.lit(mart).alias("table_name"), F.lit(False).alias("readable"), F.lit(None).cast("bigint").alias("row_count")
            ))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(mart).alias("table_name"), F.lit(True).alias("readable"), "row_count"
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
