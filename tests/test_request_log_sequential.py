"""The whole request log applied by Spark equals applying the requests one at a time in Python."""

from __future__ import annotations

import re

import pytest

from opsmart.operators import workforce as W
from opsmart.plans import queries as Q
from tests.conftest import data_dir

FIELDS = ["first_name", "last_name", "full_name", "department", "job_title", "salary", "salary_band", "hire_date",
          "location", "status"]
SET8 = ["first_name", "last_name", "full_name", "job_title", "salary", "salary_band", "location", "status"]
SET4 = ["job_title", "salary", "salary_band", "status"]


def _blank(v) -> bool:
    return v is None or re.sub(r"[ \t\n\x0b\f\r]", "", v) == ""


def _band(salary) -> str:
    if salary is None or salary < 50000:
        return "BAND_1_ENTRY"
    for bound, label in ((80000, "BAND_2_MID"), (120000, "BAND_3_SENIOR"), (180000, "BAND_4_LEAD")):
        if salary < bound:
            return label
    return "BAND_5_EXEC"


def _normal(r: dict) -> dict:
    full = r["full_name"]
    if full is None:
        full = " ".join(p for p in (r["first_name"], r["last_name"]) if p is not None)
    return {**{c: r[c] for c in FIELDS if c in r}, "full_name": full, "salary_band": _band(r["salary"]),
            "status": r["status"] if r["status"] is not None else "ACTIVE"}


def _valid_employee(r: dict) -> bool:
    names_ok = not any(_blank(r[c]) for c in ("first_name", "last_name", "department", "job_title", "location"))
    return names_ok and r["salary"] is not None and r["salary"] >= 0 and r["hire_date"] is not None


def apply_one_by_one(employees: list[dict], requests: list[dict]):
    state = {e["employee_id"]: {c: e[c] for c in FIELDS} for e in employees}
    created = []
    first_seq = {}
    for r in requests:
        if r["kind"] == "batch":
            first_seq[r["batch_ref"]] = min(first_seq.get(r["batch_ref"], r["seq"]), r["seq"])
    ordered = sorted(requests, key=lambda r: (first_seq[r["batch_ref"]] if r["kind"] == "batch" else r["seq"], r["seq"]))
    for r in ordered:
        kind, eid = r["kind"], r["employee_id"]
        if kind in ("upsert", "update") and _valid_employee(r) and eid is not None:
            n = _normal(r)
            if eid in state:
                state[eid].update({c: n[c] for c in SET8})
            elif kind == "upsert":
                state[eid] = {c: n[c] for c in FIELDS}
        elif kind == "create" and _valid_employee(r):
            created.append({**{c: _normal(r)[c] for c in FIELDS}, "status": "ACTIVE"})
        elif kind == "deactivate" and eid in state and state[eid]["status"] == "ACTIVE":
            state[eid]["status"] = "INACTIVE"
        elif kind == "transfer" and not any(_blank(r[c]) for c in ("employee_id", "from_dept", "to_dept")):
            row = state.get(eid)
            if row is not None and row["status"] == "ACTIVE" and row["department"] == r["from_dept"]:
                row["department"] = r["to_dept"]
        elif kind == "batch" and r["first_name"] is not None and r["salary"] is not None:
            n = _normal(r)
            if eid is None:
                created.append({**{c: n[c] for c in FIELDS}, "status": "ACTIVE"})
            elif eid in state:
                state[eid].update({c: n[c] for c in SET4})
            else:
                state[eid] = {c: n[c] for c in FIELDS}
    return state, created


def _key(row: dict):
    return tuple("" if row[c] is None else str(row[c]) for c in FIELDS)


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_request_log_equals_sequential_application(spark, scale):
    folder = data_dir(scale)
    employees = Q.employees_table(spark, folder)
    requests = Q.employee_requests_table(spark, folder)
    state, created = apply_one_by_one([r.asDict() for r in employees.collect()], [r.asDict() for r in requests.collect()])
    table, _ = W.apply_request_log(employees, requests)
    rows = [r.asDict() for r in table.collect()]
    known = {r["employee_id"]: r for r in rows if r["employee_id"] in state}
    assert set(known) == set(state)
    for eid, expected in state.items():
        got = {c: known[eid][c] for c in FIELDS}
        assert got == expected, eid
    fresh = sorted(_key(r) for r in rows if r["employee_id"] not in state)
    assert fresh == sorted(_key(r) for r in created)
    assert len({r["employee_id"] for r in rows}) == len(rows)


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_transfer_audit_and_upload_report_equal_sequential_counts(spark, scale):
    folder = data_dir(scale)
    employees = Q.employees_table(spark, folder)
    requests = Q.employee_requests_table(spark, folder)
    emps = [r.asDict() for r in employees.collect()]
    reqs = sorted((r.asDict() for r in requests.collect()), key=lambda r: r["seq"])

    state = {e["employee_id"]: dict(e) for e in emps}
    applied = {}
    for r in reqs:
        if r["kind"] != "transfer" or any(_blank(r[c]) for c in ("employee_id", "from_dept", "to_dept")):
            continue
        row = state.get(r["employee_id"])
        ok = row is not None and row["status"] == "ACTIVE" and row["department"] == r["from_dept"]
        if ok:
            row["department"] = r["to_dept"]
        applied[r["seq"]] = ok
    audit = {a.seq: a.applied for a in W.transfer_audit(employees, requests).collect()}
    assert audit == applied

    known = {e["employee_id"] for e in emps}
    report = {}
    first_seq = {}
    for r in reqs:
        if r["kind"] == "batch":
            first_seq.setdefault(r["batch_ref"], r["seq"])
    for r in sorted((r for r in reqs if r["kind"] == "batch"), key=lambda r: (first_seq[r["batch_ref"]], r["seq"])):
        counts = report.setdefault(r["batch_ref"], [0, 0, 0, 0])
        counts[0] += 1
        if r["first_name"] is None or r["salary"] is None:
            counts[3] += 1
        elif r["employee_id"] is None or r["employee_id"] not in known:
            counts[1] += 1
            if r["employee_id"] is not None:
                known.add(r["employee_id"])
        else:
            counts[2] += 1
    got = {b.batch_ref: [b.submitted, b.inserted, b.updated, b.rejected] for b in W.batch_upload_report(employees, requests).collect()}
    assert got == report
