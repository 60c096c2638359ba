"""The employee change job: apply a request log once, and store everything that follows from it.

Writes, under a ``TableStore``:

* ``silver/employees``: the new employee table;
* ``silver/department_transfers``: every valid transfer request with whether it applied, stored by log, so that a new
  log joins the older ones;
* ``gold/batch_upload_reports`` and ``gold/rejected_requests``: one row for each uploaded batch, and for each request that
  changed nothing, with the reason;
* ``gold/dept_salary_summary``, ``gold/location_headcount`` and ``gold/salary_band_distribution``: the payroll tables.

The log is folded once; what each request did is stored first, and all later tables derive from it. Every write carries the
log's id, so the job can stop anywhere: started again, it completes the missing tables and changes no other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmart.operators import workforce as W
from opsmart.sources.tables import GOLD, SILVER, TableStore

EMPLOYEES = "employees"
TRANSFERS = "department_transfers"
UPLOAD_REPORTS = "batch_upload_reports"
REJECTED = "rejected_requests"
OUTCOMES = "request_outcomes"
# Payroll table: how it is built, and its columns for the group and the number of staff.
PAYROLL = {
    "dept_salary_summary": (W.dept_salary_summary, "department", "headcount"),
    "location_headcount": (W.location_headcount, "location", "headcount"),
    "salary_band_distribution": (W.salary_band_distribution, "salary_band", "employee_count"),
}


def apply_employee_changes(
    spark: SparkSession,
    store: TableStore,
    requests: DataFrame,
    employees: DataFrame | None = None,
    kinds: tuple[str, ...] | None = None,
    log_id: str | None = None,
) -> list[tuple[str, str, int]]:
    """Apply ``requests`` (optionally only some kinds) to the stored employee table, or to ``employees`` when given, and
    store the results; returns (layer, table, rows) for each table.

    A log is applied once: a second run with the same ``log_id`` (by default an id of its content) changes nothing.
    """
    log = requests if kinds is None else requests.filter(F.col("kind").isin(*kinds))
    log_id = log_id or _content_id(log)
    run_id = f"log_{log_id}"

    def once(layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if not store.written_by(layer, name, run_id):
            store.write(build(), layer, name, run_id)
        return store.read(layer, name)

    def fold() -> tuple[DataFrame, DataFrame]:
        base = employees if employees is not None else store.read(SILVER, EMPLOYEES)
        if base is None:
            raise FileNotFoundError("no employee table: pass one or store it first")
        return W.apply_request_log(base, log, keep=lambda df, name: once(SILVER, f"request_log_{name}", lambda: df))

    # The employees that the log applies to are needed until the new table is written, and not after.
    outcomes = once(SILVER, OUTCOMES, lambda: fold()[1])
    table = once(SILVER, EMPLOYEES, lambda: fold()[0])
    if not store.written_by(SILVER, TRANSFERS, run_id):
        audit = W.transfer_audit(table, log, outcomes=outcomes).withColumn("log_id", F.lit(log_id))
        store.replace_partitions(audit, SILVER, TRANSFERS, "log_id", [log_id], run_id)
    once(GOLD, UPLOAD_REPORTS, lambda: W.upload_report_of(log, outcomes))
    once(GOLD, REJECTED, lambda: W.rejected_requests(log, outcomes))
    for name, (build, _, _) in PAYROLL.items():
        once(GOLD, name, lambda build=build: build(table))
    written = [(SILVER, EMPLOYEES), (SILVER, TRANSFERS), (GOLD, UPLOAD_REPORTS), (GOLD, REJECTED), *((GOLD, name) for name in PAYROLL)]
    return [(*step, store.row_count(*step)) for step in written]


def payroll_overview(store: TableStore) -> DataFrame:
    """The rows of the stored payroll tables in one: table_name, group_name, headcount, avg_salary."""
    parts = [store.read(GOLD, name).select(
        F.lit(name).alias("table_name"), F.col(group).alias("group_name"), F.col(staff).alias("headcount"), "avg_salary")
        for name, (_, group, staff) in PAYROLL.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _content_id(log: DataFrame) -> str:
    """An id that equal request logs share."""
    rows, total = log.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64(*log.columns), F.lit(1 << 40)))).first()
    return f"{rows}x{total or 0:x}"
