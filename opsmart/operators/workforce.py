"""Employee reads, payroll summaries and change requests applied as set operations.

Change requests (``seq``-ordered) are applied to the employee table as
DataFrame operations that return the new table:

* upserts, updates, deactivations, creates and batch uploads only ever keep
  "first" or "last" values per employee, so they reduce to one aggregation
  per employee_id (``min_by``/``max_by`` on ``seq``, combined map-side) and a
  join with the table;
* transfers and the mixed request log depend on the state each earlier
  request left behind. The globally sorted log is cut into buckets of
  bounded size; each bucket is folded with the built-in ``aggregate``
  function under every entry state it can meet, and each employee then
  chains only its bucket summaries (``fold_request_log``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmart.functions import rules as R
from opsmart.functions.columns import is_blank, trim_ws

EMPLOYEE_COLUMNS = (
    "employee_id", "first_name", "last_name", "full_name", "department", "job_title", "salary",
    "salary_band", "hire_date", "location", "status", "_processed_at",
)
FIELDS = EMPLOYEE_COLUMNS[1:-1]
# Columns an upsert or update sets on an existing employee (department and hire date are kept).
UPSERT_SET = ("first_name", "last_name", "full_name", "job_title", "salary", "salary_band", "location", "status")
# Columns a batch upload sets on an existing employee.
BATCH_SET = ("job_title", "salary", "salary_band", "status")
EMPLOYEE_KINDS = ("upsert", "create", "update", "batch")


def _now(processed_at: Column | None) -> Column:
    return processed_at if processed_at is not None else F.current_timestamp()


def salary_band(salary: Column) -> Column:
    """NULL or <50k BAND_1_ENTRY, <80k BAND_2_MID, <120k BAND_3_SENIOR, <180k BAND_4_LEAD, else BAND_5_EXEC."""
    expr = F.when(salary.isNull(), F.lit(R.SALARY_BANDS[0][1]))
    for bound, label in R.SALARY_BANDS:
        expr = expr.when(salary < bound, F.lit(label))
    return expr.otherwise(F.lit(R.TOP_SALARY_BAND))


# Reads -----------------------------------------------------------------------

def _active(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("status") == "ACTIVE")


def employee_page(employees: DataFrame, department: str | None = "OPS", page: int = 0, size: int = 25) -> DataFrame:
    """One page of a department's active staff, highest salary first, with total, page count and last flag."""
    rows = _active(employees).filter(F.col("department") == F.lit(department))
    total = rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total",
        F.ceil(F.col("total") / F.lit(size)).cast("int").alias("total_pages"),
    ).select("total", "total_pages", (F.lit(page) >= F.col("total_pages") - 1).alias("last"))
    ordered = rows.orderBy(F.col("salary").desc_nulls_last(), F.col("employee_id").asc()).offset(page * size).limit(size)
    return ordered.crossJoin(F.broadcast(total)).select(*EMPLOYEE_COLUMNS, "total", "total_pages", "last")


def employee_lookup(employees: DataFrame, ids: DataFrame) -> DataFrame:
    """Employees whose id appears in ``ids.employee_id``, whatever their status."""
    wanted = ids.select("employee_id").filter(F.col("employee_id").isNotNull())
    return employees.join(wanted, "employee_id", "left_semi").select(*EMPLOYEE_COLUMNS)


def employee_search(
    employees: DataFrame,
    keyword: str | None = "an",
    department: str | None = None,
    location: str | None = None,
    band: str | None = None,
    limit: int | None = 500,
) -> DataFrame:
    """Active staff whose name or title contains the keyword (LIKE wildcards kept), sorted by name."""
    rows = _active(employees)
    if keyword is not None:
        pattern = f"%{keyword.lower()}%"
        rows = rows.filter(F.lower("full_name").like(pattern) | F.lower("job_title").like(pattern))
    for column, value in (("department", department), ("location", location), ("salary_band", band)):
        if value is not None:
            rows = rows.filter(F.col(column) == F.lit(value))
    ordered = rows.orderBy(F.col("full_name").asc_nulls_first(), F.col("employee_id").asc())
    return (ordered.limit(limit) if limit is not None else ordered).select(*EMPLOYEE_COLUMNS)


MEDIAN_BINS = 1024


def exact_medians(rows: DataFrame, group: str, value: str) -> DataFrame:
    """(_group, median) of a number column, the mean of the two middle values for an even count; NULLs are skipped.

    Equal values are counted first. Running totals over a fixed number of value ranges tell in which range a group's
    middle lies, and only the values of that range are put in order. So no task gathers a group.
    """
    v, in_group = F.col("_v"), F.col("_group").eqNullSafe(F.col("_g"))
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    ends = counted.groupBy(F.col("_group").alias("_g")).agg(F.min(v).alias("_low"), F.max(v).alias("_high"), F.sum("_n").alias("_all"))
    share = F.try_divide((v - F.col("_low")).cast("double"), (F.col("_high") - F.col("_low")).cast("double"))
    binned = counted.join(ends, in_group).select(
        "_group", "_v", "_n", F.floor((F.col("_all") - 1) / 2).alias("_first"), F.floor(F.col("_all") / 2).alias("_last"),
        F.least(F.floor(F.coalesce(share, F.lit(0.0)) * MEDIAN_BINS), F.lit(MEDIAN_BINS - 1)).alias("_bin"))
    before = F.sum("_n").over(Window.partitionBy("_g").orderBy("_b")) - F.col("_n")
    middle = binned.groupBy(F.col("_group").alias("_g"), F.col("_bin").alias("_b"), "_first", "_last").agg(F.sum("_n").alias("_n")).select(
        "_g", "_b", "_first", "_last", before.alias("_before"), "_n").where(
        (F.col("_before") <= F.col("_last")) & (F.col("_before") + F.col("_n") > F.col("_first"))).select("_g", "_b", "_before")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_group", "_bin").orderBy("_v"))
    placed = binned.join(middle, in_group & (F.col("_bin") == F.col("_b"))).select("_group", "_v", "_first", "_last", (upto - F.col("_n")).alias("_from"), upto.alias("_upto"))

    def at(place: str) -> Column:
        return F.max(F.when((F.col("_from") <= F.col(place)) & (F.col(place) < F.col("_upto")), v))

    return placed.groupBy("_group").agg(((at("_first") + at("_last")) / 2).cast("double").alias("median"))


def dept_salary_summary(employees: DataFrame) -> DataFrame:
    """Per department of active staff: headcount and salary average, total, max, min, median and avg/max."""
    active = _active(employees)
    g = active.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.avg("salary").alias("_avg"),
        F.sum("salary").alias("_sum"),
        F.max("salary").alias("max_salary"),
        F.min("salary").alias("min_salary"),
    )
    g = g.join(exact_medians(active, "department", "salary"), F.col("department").eqNullSafe(F.col("_group")), "left")
    return g.select(
        "department",
        "headcount",
        F.round("_avg", 2).cast("decimal(18,2)").alias("avg_salary"),
        F.coalesce(F.col("_sum"), F.lit(0)).cast("decimal(18,2)").alias("total_payroll"),
        F.col("max_salary").cast("decimal(18,2)").alias("max_salary"),
        F.col("min_salary").cast("decimal(18,2)").alias("min_salary"),
        F.col("median").alias("median_salary"),
        F.try_divide(F.col("_avg").cast("double") * F.lit(100.0), F.col("max_salary").cast("double")).alias(
            "avg_salary_pct_of_max"
        ),
    ).orderBy(F.col("total_payroll").desc(), F.col("department").asc_nulls_first())


def location_headcount(employees: DataFrame) -> DataFrame:
    """Active headcount per (trimmed) location with average salary and number of departments."""
    g = _active(employees).groupBy(trim_ws("location").alias("location")).agg(
        F.count(F.lit(1)).alias("headcount"),
        F.round(F.avg("salary"), 2).cast("decimal(18,2)").alias("avg_salary"),
        F.count_distinct("department").alias("dept_count"),
    )
    return g.orderBy(F.col("headcount").desc(), F.col("location").asc_nulls_first())


def salary_band_distribution(employees: DataFrame) -> DataFrame:
    """Active staff per recomputed salary band with average salary and payroll."""
    g = _active(employees).groupBy(salary_band(F.col("salary")).alias("salary_band")).agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.round(F.avg("salary"), 2).cast("decimal(18,2)").alias("avg_salary"),
        F.coalesce(F.sum("salary"), F.lit(0)).cast("decimal(18,2)").alias("total_payroll"),
    )
    return g.orderBy("salary_band")


def workforce_summary(dept_summary: DataFrame, locations: DataFrame) -> DataFrame:
    """Dashboard totals and per-department payroll in millions, from the two summaries."""
    per_dept = dept_summary.agg(
        F.coalesce(F.sum("headcount"), F.lit(0)).cast("bigint").alias("total_headcount"),
        F.coalesce(F.sum("total_payroll"), F.lit(0)).cast("decimal(18,2)").alias("total_payroll"),
        F.count(F.lit(1)).alias("department_count"),
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("total_payroll")).alias("_k1"),
                    F.col("department").alias("_k2"),
                    F.struct(
                        F.col("department").alias("department"),
                        F.round(F.col("total_payroll").cast("double") / F.lit(1_000_000.0), 2).alias("payroll_millions"),
                    ).alias("_v"),
                )
            )
        ).alias("_depts"),
    )
    loc = locations.agg(F.count(F.lit(1)).alias("location_count"))
    avg = F.when(F.col("total_headcount") == 0, F.lit(0).cast("decimal(18,2)")).otherwise(
        F.round(F.col("total_payroll") / F.col("total_headcount"), 2).cast("decimal(18,2)")
    )
    return per_dept.crossJoin(loc).select(
        "total_headcount",
        "total_payroll",
        avg.alias("avg_salary"),
        "department_count",
        "location_count",
        F.transform("_depts", lambda x: x["_v"]).alias("dept_payroll_millions"),
    )


# Request preparation ----------------------------------------------------------

def normalize_requests(requests: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored form of employee requests: recomputed band, default full name and default status; ``keep`` passes extra columns."""
    rows = requests.filter(F.col("kind").isin(*EMPLOYEE_KINDS))
    return rows.select(
        "seq",
        "employee_id",
        "first_name",
        "last_name",
        F.coalesce(F.col("full_name"), F.concat_ws(" ", F.col("first_name"), F.col("last_name"))).alias("full_name"),
        "department",
        "job_title",
        "salary",
        salary_band(F.col("salary")).alias("salary_band"),
        "hire_date",
        "location",
        F.coalesce(F.col("status"), F.lit("ACTIVE")).alias("status"),
        *keep,
    )


def _error_list(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]))


def request_errors(requests: DataFrame) -> Column:
    """The sorted list of fields a request fails, by kind."""
    kind = F.col("kind")
    employee_checks = [(c, is_blank(c)) for c in ("first_name", "last_name", "department", "job_title", "location")]
    employee_checks += [
        ("salary", F.col("salary").isNull() | (F.col("salary") < 0)),
        ("hire_date", F.col("hire_date").isNull()),
    ]
    transfer_checks = [(c, is_blank(c)) for c in ("employee_id", "from_dept", "to_dept")]
    batch_checks = [("first_name", F.col("first_name").isNull()), ("salary", F.col("salary").isNull())]
    errors = (
        F.when(kind.isin("upsert", "create", "update"), _error_list(employee_checks))
        .when(kind == "transfer", _error_list(transfer_checks))
        .when(kind == "deactivate", _error_list([("employee_id", is_blank("employee_id"))]))
        .when(kind == "batch", _error_list(batch_checks))
        .otherwise(F.array().cast("array<string>"))
    )
    return F.array_sort(F.array_distinct(errors))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Per request: kind, whether it passes the entry rules, and the failing fields."""
    return requests.select("seq", "kind", request_errors(requests).alias("errors")).select(
        "seq", "kind", (F.size("errors") == 0).alias("valid"), "errors"
    )


def _valid(requests: DataFrame, kind: str) -> DataFrame:
    rows = requests.filter(F.col("kind") == kind)
    return rows.filter(F.size(request_errors(rows)) == 0)


def new_employee_id(*parts: Column) -> Column:
    """A UUID-shaped id derived from the request content, stable across reruns."""
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def _content_id(kind: str) -> Column:
    return new_employee_id(F.lit(kind), F.col("batch_ref"), F.col("seq"), *[F.col(c) for c in FIELDS])


# Set-based writes -------------------------------------------------------------

def _merge(
    employees: DataFrame,
    changes: DataFrame,
    updates: dict[str, Column],
    inserts: dict[str, Column] | None,
    processed_at: Column | None,
) -> DataFrame:
    """Apply one row of ``changes`` per employee_id: matched rows take ``updates``,
    unmatched ids are inserted from ``inserts`` (when given), other rows stay.

    The table is left-joined to the (usually much smaller) change set, which the
    planner can broadcast, and only the id column of the table is scanned to find inserts.
    """
    now = _now(processed_at)
    ch = changes.withColumn("_hit", F.lit(True))
    joined = employees.join(ch, "employee_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    matched = joined.select(
        "employee_id",
        *[F.when(hit, updates[c]).otherwise(F.col(f"e_{c}")).alias(c) if c in updates else F.col(f"e_{c}").alias(c) for c in FIELDS],
        F.when(hit, now).otherwise(F.col("e__processed_at")).alias("_processed_at"),
    )
    if inserts is None:
        return matched
    fresh = ch.join(employees.select("employee_id"), "employee_id", "left_anti")
    inserted = fresh.select("employee_id", *[inserts[c].alias(c) for c in FIELDS], now.alias("_processed_at"))
    return matched.unionByName(inserted)


def _prefixed(employees: DataFrame) -> DataFrame:
    return employees.select("employee_id", *[F.col(c).alias(f"e_{c}") for c in EMPLOYEE_COLUMNS[1:]])


def upsert_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Valid upserts with an id, last request per id winning; unknown ids are inserted."""
    reqs = normalize_requests(_valid(requests, "upsert").filter(F.col("employee_id").isNotNull()))
    per_id = reqs.groupBy("employee_id").agg(
        F.max_by(F.struct(*UPSERT_SET), "seq").alias("last"),
        F.min_by(F.struct("department", "hire_date"), "seq").alias("first"),
    )
    updates = {c: F.col(f"last.{c}") for c in UPSERT_SET}
    inserts = {**{c: F.col(f"first.{c}") for c in ("department", "hire_date")}, **updates}
    return _merge(_prefixed(employees), per_id, updates, inserts, processed_at).select(*EMPLOYEE_COLUMNS)


def create_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Valid creates inserted as ACTIVE under a new content-derived id."""
    created = normalize_requests(_valid(requests, "create"), ("batch_ref",)).select(
        _content_id("create").alias("employee_id"),
        *[F.lit("ACTIVE").alias(c) if c == "status" else F.col(c) for c in FIELDS],
        _now(processed_at).alias("_processed_at"),
    )
    created = created.join(employees.select("employee_id"), "employee_id", "left_anti")
    return employees.select(*EMPLOYEE_COLUMNS).unionByName(created)


def update_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Valid updates of existing employees, last request per id winning; an omitted status reactivates."""
    reqs = normalize_requests(_valid(requests, "update").filter(F.col("employee_id").isNotNull()))
    per_id = reqs.groupBy("employee_id").agg(F.max_by(F.struct(*UPSERT_SET), "seq").alias("last"))
    updates = {c: F.col(f"last.{c}") for c in UPSERT_SET}
    return _merge(_prefixed(employees), per_id, updates, None, processed_at).select(*EMPLOYEE_COLUMNS)


def update_not_found(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid update requests whose id is NULL or not in the table."""
    reqs = _valid(requests, "update")
    return reqs.join(employees.select("employee_id"), "employee_id", "left_anti").select(
        "seq", "employee_id", F.lit("employee not found").alias("reason")
    )


def deactivate_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Active employees named by a deactivate request become INACTIVE; nothing else changes."""
    reqs = requests.filter((F.col("kind") == "deactivate") & F.col("employee_id").isNotNull())
    ids = reqs.select("employee_id").distinct()
    now = _now(processed_at)
    joined = employees.join(ids.withColumn("_hit", F.lit(True)), "employee_id", "left")
    applies = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("status") == "ACTIVE")
    return joined.select(
        *[
            F.when(applies, F.lit("INACTIVE")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
            for c in EMPLOYEE_COLUMNS[:-1]
        ],
        F.when(applies, now).otherwise(F.col("_processed_at")).alias("_processed_at"),
    )


def deactivate_not_found(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Deactivate requests that change nothing: NULL or unknown id, already inactive, or a repeat."""
    reqs = requests.filter(F.col("kind") == "deactivate")
    first = reqs.groupBy("employee_id").agg(F.min("seq").alias("_first"))
    joined = reqs.join(first, "employee_id", "left").join(
        employees.select("employee_id", F.col("status").alias("_status")), "employee_id", "left"
    )
    applies = (F.col("_status") == "ACTIVE") & (F.col("seq") == F.col("_first"))
    return joined.filter(~F.coalesce(applies, F.lit(False))).select(
        "seq", "employee_id", F.lit("employee not found or not active").alias("reason")
    )


def with_positions(requests: DataFrame) -> DataFrame:
    """Requests with ``_pos``, their place in the log: the rows of an upload apply at its first seq, in their own order."""
    rows = requests.filter(F.col("kind") == "batch")
    # One small row for each upload, joined back.
    starts = rows.groupBy(F.col("batch_ref").alias("_ref")).agg(F.min("seq").alias("_pos"))
    placed = rows.join(starts, F.col("batch_ref").eqNullSafe(F.col("_ref"))).drop("_ref")
    return placed.unionByName(requests.filter(F.col("kind") != "batch").withColumn("_pos", F.col("seq")))


def _place() -> Column:
    return F.struct("_pos", "seq")


def _accepted() -> Column:
    return F.col("first_name").isNotNull() & F.col("salary").isNotNull()


def _accepted_batch_rows(requests: DataFrame, keep: tuple[str, ...] = ("batch_ref",)) -> DataFrame:
    return normalize_requests(requests.filter((F.col("kind") == "batch") & _accepted()), keep)


def batch_upsert_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Apply batch uploads, one after another in the order of their first rows: rows without id become new ACTIVE
    employees; matched ids get new title, pay, band and status; new ids are inserted by their first row."""
    rows = _accepted_batch_rows(with_positions(requests), ("batch_ref", "_pos"))
    with_id = rows.filter(F.col("employee_id").isNotNull())
    per_id = with_id.groupBy("employee_id").agg(
        F.max_by(F.struct(*BATCH_SET), _place()).alias("last"),
        F.min_by(F.struct(*FIELDS), _place()).alias("first"),
    )
    updates = {c: F.col(f"last.{c}") for c in BATCH_SET}
    inserts = {**{c: F.col(f"first.{c}") for c in FIELDS}, **updates}
    merged = _merge(_prefixed(employees), per_id, updates, inserts, processed_at)
    anonymous = rows.filter(F.col("employee_id").isNull()).select(
        _content_id("batch").alias("employee_id"),
        *[F.lit("ACTIVE").alias(c) if c == "status" else F.col(c) for c in FIELDS],
        _now(processed_at).alias("_processed_at"),
    )
    anonymous = anonymous.join(employees.select("employee_id"), "employee_id", "left_anti")
    return merged.unionByName(anonymous).select(*EMPLOYEE_COLUMNS)


REJECTED_BATCH_ROW = "row {seq}: first_name and salary are required"


def batch_upload_report(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Per batch_ref: rows submitted, inserted, updated and rejected, with one message per rejected row."""
    rows = with_positions(requests.filter(F.col("kind") == "batch"))
    firsts = (
        rows.filter(_accepted() & F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(F.min(_place())["seq"].alias("_first"))
        .join(employees.select("employee_id"), "employee_id", "left_anti")
    )
    marked = rows.join(firsts, "employee_id", "left").withColumn(
        "inserted", F.col("employee_id").isNull() | F.coalesce(F.col("seq") == F.col("_first"), F.lit(False)))
    return _upload_counts(marked)


def upload_report_of(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The same report from what the rows did when the whole log was applied (see ``apply_request_log``)."""
    rows = requests.filter(F.col("kind") == "batch")
    return _upload_counts(rows.join(outcomes.select("seq", "inserted"), "seq"))


def _upload_counts(rows: DataFrame) -> DataFrame:
    marked = rows.select("batch_ref", "seq", _accepted().alias("_ok"), (_accepted() & F.col("inserted")).alias("_ins"))
    g = marked.groupBy("batch_ref").agg(
        F.count(F.lit(1)).alias("submitted"),
        F.count_if(F.col("_ins")).alias("inserted"),
        F.count_if(F.col("_ok") & ~F.col("_ins")).alias("updated"),
        F.count_if(~F.col("_ok")).alias("rejected"),
        F.sort_array(
            F.collect_list(
                F.when(~F.col("_ok"), F.struct("seq", F.format_string(REJECTED_BATCH_ROW.replace("{seq}", "%d"), F.col("seq")).alias("m")))
            )
        ).alias("_errs"),
    )
    return g.select(
        "batch_ref", "submitted", "inserted", "updated", "rejected", F.transform("_errs", lambda x: x["m"]).alias("errors")
    )


# Ordered request log ------------------------------------------------------------

_STATE_TYPES = {
    "first_name": "string", "last_name": "string", "full_name": "string", "department": "string",
    "job_title": "string", "salary": "decimal(18,2)", "salary_band": "string", "hire_date": "date",
    "location": "string", "status": "string",
}


def _keyed_requests(requests: DataFrame) -> DataFrame:
    """Requests that name an existing or new employee id, with validity and their position in the log.

    A batch applies at the position of its first row; its rows keep their own order.
    """
    errors = request_errors(requests)
    rows = with_positions(requests)
    kind = F.col("kind")
    band = salary_band(F.col("salary"))
    full_name = F.coalesce(F.col("full_name"), F.concat_ws(" ", F.col("first_name"), F.col("last_name")))
    status = F.coalesce(F.col("status"), F.lit("ACTIVE"))
    return rows.select(
        "employee_id",
        F.struct(
            F.col("_pos").alias("pos"),
            F.col("seq").alias("seq"),
            kind.alias("kind"),
            (F.size(errors) == 0).alias("ok"),
            *[F.col(c).cast(_STATE_TYPES[c]).alias(c) for c in ("first_name", "last_name")],
            full_name.alias("full_name"),
            *[F.col(c).cast(_STATE_TYPES[c]).alias(c) for c in ("department", "job_title", "salary")],
            band.alias("salary_band"),
            *[F.col(c).cast(_STATE_TYPES[c]).alias(c) for c in ("hire_date", "location")],
            status.alias("status"),
            "from_dept",
            "to_dept",
        ).alias("r"),
    ).filter(F.col("employee_id").isNotNull() & (kind != "create"))


def _state_table(employees: DataFrame) -> DataFrame:
    return employees.select(
        "employee_id",
        F.col("employee_id").alias("employee_id_found"),
        *[F.col(c).alias(f"e_{c}") for c in EMPLOYEE_COLUMNS[1:]],
    )


# Stores an intermediate table under a name and returns it as read back.
Keep = Callable[[DataFrame, str], DataFrame]

# Requests per bucket of the globally ordered log; bounds what one group holds.
DEFAULT_BUCKET_SIZE = 4096


def _scenario_init(scn: Column) -> Column:
    """Bucket fold start for an assumed entry state: exists, active, and the department class."""
    return F.struct(
        scn["e"].alias("exists"),
        scn["a"].alias("active"),
        scn["c"].alias("cls"),
        *[F.lit(False).alias(f"{c}_set") for c in _STATE_TYPES],
        *[F.lit(None).cast(t).alias(c) for c, t in _STATE_TYPES.items()],
        F.array().cast("array<bigint>").alias("applied"),
        F.array().cast("array<bigint>").alias("inserted"),
    )


def _scenario_step(froms: Column):
    def step(acc: Column, x: Column) -> Column:
        kind = x["kind"]
        exists = acc["exists"]
        active = acc["active"]
        known = F.coalesce(acc["department"] == x["from_dept"], F.lit(False))
        assumed = (acc["cls"] > 0) & F.coalesce(
            F.try_element_at(froms, F.greatest(acc["cls"], F.lit(1))) == x["from_dept"], F.lit(False)
        )
        in_from = F.when(acc["department_set"], known).otherwise(assumed)
        set8 = kind.isin("upsert", "update") & exists
        insert = kind.isin("upsert", "batch") & ~exists
        set4 = (kind == "batch") & exists
        deactivate = (kind == "deactivate") & exists & active
        transfer = (kind == "transfer") & exists & active & in_from
        applied = set8 | insert | set4 | deactivate | transfer
        sets, values = [], []
        for c in _STATE_TYPES:
            cond = insert
            value = F.when(insert, x[c])
            if c in UPSERT_SET:
                cond = cond | set8
                value = value.when(set8, x[c])
            if c in BATCH_SET:
                cond = cond | set4
                value = value.when(set4, x[c])
            if c == "status":
                cond = cond | deactivate
                value = value.when(deactivate, F.lit("INACTIVE"))
            if c == "department":
                cond = cond | transfer
                value = value.when(transfer, x["to_dept"])
            sets.append((acc[f"{c}_set"] | cond).alias(f"{c}_set"))
            values.append(value.otherwise(acc[c]).alias(c))
        status_written = insert | set8 | set4
        return F.struct(
            (exists | insert).alias("exists"),
            F.when(status_written, F.coalesce(x["status"] == "ACTIVE", F.lit(False)))
            .when(deactivate, F.lit(False))
            .otherwise(active)
            .alias("active"),
            acc["cls"].alias("cls"),
            *sets,
            *values,
            F.when(applied, F.concat(acc["applied"], F.array(x["seq"]))).otherwise(acc["applied"]).alias("applied"),
            F.when(insert, F.concat(acc["inserted"], F.array(x["seq"]))).otherwise(acc["inserted"]).alias("inserted"),
        )

    return step


def _bucket_summaries(keyed: DataFrame, bucket_size: int) -> DataFrame:
    """Per (employee, bucket): the bucket's outcome for every entry state it can meet.

    The log is sorted globally (range partitioning) and numbered, and cut into
    buckets of ``bucket_size`` consecutive requests, so no group holds more than
    that many. Entry states are: not existing; or existing, active or not, with a
    department equal to one of the bucket's transfer source departments or none.
    """
    ordered = keyed.orderBy(F.col("r.pos"), F.col("r.seq")).select(
        "employee_id", "r", F.monotonically_increasing_id().alias("_oid")
    )
    groups = ordered.groupBy("employee_id", F.floor(F.col("_oid") / F.lit(bucket_size)).alias("bucket")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_oid", "r"))), lambda e: e["r"]).alias("log")
    )
    froms = F.array_distinct(
        F.transform(F.filter("log", lambda x: x["kind"] == "transfer"), lambda x: x["from_dept"])
    )
    with_froms = groups.select("employee_id", "bucket", "log", froms.alias("froms"))
    n = F.size("froms")
    scenarios = F.concat(
        F.array(F.struct(F.lit(False).alias("e"), F.lit(False).alias("a"), F.lit(0).alias("c"))),
        F.transform(
            F.sequence(F.lit(0), n * 2 + 1),
            lambda i: F.struct(F.lit(True).alias("e"), (i > n).alias("a"), (i % (n + 1)).alias("c")),
        ),
    )
    results = F.transform(scenarios, lambda scn: F.aggregate("log", _scenario_init(scn), _scenario_step(F.col("froms"))))
    return with_froms.select("employee_id", "bucket", "froms", results.alias("results"))


def _chain_init() -> Column:
    return F.struct(
        F.col("employee_id_found").isNotNull().alias("exists"),
        *[F.col(f"e_{c}").cast(t).alias(c) for c, t in _STATE_TYPES.items()],
        F.lit(False).alias("changed"),
        F.array().cast("array<int>").alias("choices"),
    )


def _chain_step(acc: Column, b: Column) -> Column:
    n = F.size(b["froms"])
    cls = F.coalesce(F.array_position(b["froms"], acc["department"]).cast("int"), F.lit(0))
    active = F.coalesce(acc["status"] == "ACTIVE", F.lit(False))
    idx = F.when(~acc["exists"], F.lit(0)).otherwise(F.lit(1) + F.when(active, n + 1).otherwise(F.lit(0)) + cls)
    res = F.element_at(b["results"], idx + 1)
    return F.struct(
        res["exists"].alias("exists"),
        *[F.when(res[f"{c}_set"], res[c]).otherwise(acc[c]).alias(c) for c in _STATE_TYPES],
        (acc["changed"] | (F.size(res["applied"]) > 0)).alias("changed"),
        F.concat(acc["choices"], F.array(idx.cast("int"))).alias("choices"),
    )


def _as_is(df: DataFrame, name: str) -> DataFrame:
    return df


def _bucketed_fold(employees: DataFrame, keyed: DataFrame, bucket_size: int, keep: Keep = _as_is) -> tuple[DataFrame, DataFrame]:
    """Fold the log in bounded buckets, then chain each employee's bucket summaries.

    The chain holds one small summary per bucket, so an employee named by n
    requests contributes n / bucket_size entries to its single task.
    """
    buckets = keep(_bucket_summaries(keyed, bucket_size), "buckets")
    chains = buckets.groupBy("employee_id").agg(
        F.array_sort(F.collect_list(F.struct("bucket", "froms", "results"))).alias("chain")
    )
    joined = chains.join(_state_table(employees), "employee_id", "left")
    folded = keep(joined.select(
        "employee_id",
        F.transform("chain", lambda b: b["bucket"]).alias("_buckets"),
        F.aggregate("chain", _chain_init(), _chain_step).alias("state"),
        F.col("e__processed_at").alias("_processed_at"),
    ), "states")
    chosen = folded.select(
        "employee_id", F.explode(F.arrays_zip(F.col("_buckets").alias("bucket"), F.col("state.choices").alias("idx"))).alias("z")
    ).select("employee_id", F.col("z.bucket").alias("bucket"), F.col("z.idx").alias("idx"))
    picked = chosen.join(buckets, ["employee_id", "bucket"]).select(
        F.element_at("results", F.col("idx") + 1).alias("res")
    )
    applied = picked.select(F.explode("res.applied").alias("seq"), F.lit(True).alias("_applied"))
    inserted = picked.select(F.explode("res.inserted").alias("seq"), F.lit(True).alias("_inserted"))
    return folded.drop("_buckets"), applied.join(inserted, "seq", "left")


def fold_request_log(
    employees: DataFrame, requests: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE, keep: Keep = _as_is
) -> tuple[DataFrame, DataFrame]:
    """State of every employee named by a request after applying the log in order, and per-request outcomes.

    Returns (employee_id, ``state`` (exists, fields, changed), stored ``_processed_at``) and
    (seq, _applied, _inserted) for requests that applied.
    """
    return _bucketed_fold(employees, _keyed_requests(requests).filter(F.col("r.ok")), bucket_size, keep)


def apply_request_log(
    employees: DataFrame,
    requests: DataFrame,
    processed_at: Column | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    keep: Keep = _as_is,
) -> tuple[DataFrame, DataFrame]:
    """Apply the whole request log in order; returns (new employee table, per-request outcomes).

    Outcomes have seq, kind, employee_id (the new id for created rows), applied and inserted. ``keep`` may store the
    two intermediate tables that both results read, so that the log is folded once.
    """
    now = _now(processed_at)
    folded, keyed_outcomes = fold_request_log(employees, requests, bucket_size, keep)
    touched = folded.filter(F.col("state.exists")).select(
        "employee_id",
        *[F.col(f"state.{c}").alias(c) for c in FIELDS],
        F.when(F.col("state.changed"), now).otherwise(F.col("_processed_at")).alias("_processed_at"),
    )
    untouched = employees.join(folded.select("employee_id"), "employee_id", "left_anti").select(*EMPLOYEE_COLUMNS)
    created = normalize_requests(_valid(requests, "create"), ("batch_ref",)).select(
        "seq",
        _content_id("create").alias("employee_id"),
        *[F.lit("ACTIVE").alias(c) if c == "status" else F.col(c) for c in FIELDS],
    )
    anon = _accepted_batch_rows(requests).filter(F.col("employee_id").isNull()).select(
        "seq",
        _content_id("batch").alias("employee_id"),
        *[F.lit("ACTIVE").alias(c) if c == "status" else F.col(c) for c in FIELDS],
    )
    # A request's id derives from its content, so one that an earlier run created is there already.
    new_rows = created.unionByName(anon).join(employees.select("employee_id"), "employee_id", "left_anti").select("seq", *EMPLOYEE_COLUMNS[:-1])
    table = touched.unionByName(untouched).unionByName(new_rows.drop("seq").withColumn("_processed_at", now))

    fresh = new_rows.select("seq", F.col("employee_id").alias("_new_id"), F.lit(True).alias("_fresh"))
    outcomes = (
        requests.select("seq", "kind", "employee_id")
        .join(keyed_outcomes, "seq", "left")
        .join(fresh, "seq", "left")
        .select(
            "seq",
            "kind",
            F.coalesce("employee_id", "_new_id").alias("employee_id"),
            (F.coalesce(F.col("_applied"), F.lit(False)) | F.coalesce(F.col("_fresh"), F.lit(False))).alias("applied"),
            F.coalesce(F.col("_inserted"), F.col("_fresh"), F.lit(False)).alias("inserted"),
        )
    )
    return table.select(*EMPLOYEE_COLUMNS), outcomes


def transfer_employees(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Apply valid transfers in order; each applies only to an active employee in its source department."""
    table, _ = apply_request_log(employees, requests.filter(F.col("kind") == "transfer"), processed_at)
    return table


def transfer_audit(employees: DataFrame, requests: DataFrame, processed_at: Column | None = None, outcomes: DataFrame | None = None) -> DataFrame:
    """One audit row per valid transfer request, with whether it changed the department."""
    if outcomes is None:
        _, outcomes = apply_request_log(employees, requests.filter(F.col("kind") == "transfer"), processed_at)
    transfers = _valid(requests, "transfer")
    return transfers.join(outcomes.select("seq", "applied"), "seq", "left").select(
        "seq",
        "employee_id",
        "from_dept",
        "to_dept",
        F.to_date("requested_at").alias("transfer_date"),
        F.coalesce(F.col("applied"), F.lit(False)).alias("applied"),
        _now(processed_at).alias("_processed_at"),
    )


def rejected_requests(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Requests that changed nothing, with the failing fields or the reason."""
    errors = request_errors(requests)
    joined = requests.select("seq", "kind", errors.alias("errors")).join(outcomes.select("seq", "applied"), "seq")
    return joined.filter(~F.col("applied")).select(
        "seq",
        "kind",
        F.when(F.size("errors") > 0, F.concat(F.lit("invalid: "), F.array_join("errors", ", ")))
        .otherwise(F.lit("no matching active employee"))
        .alias("reason"),
    )
