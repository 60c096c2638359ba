"""Employee changes: set-based results equal applying the requests one at a time in order."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from opsmart.operators import workforce as W
from opsmart.plans import queries as Q
from opsmart.sources.schemas import employee_schema, request_schema
from tests.folding import simple_fold

T0 = dt.datetime(2026, 1, 1)


def _emp(i, dept="OPS", status="ACTIVE", salary=60000):
    return (f"e{i}", f"F{i}", f"L{i}", f"F{i} L{i}", dept, "Analyst", decimal.Decimal(salary), None,
            dt.date(2020, 1, 1), "Site", status, T0)


def _req(seq, kind, eid=None, **kw):
    base = dict(seq=seq, kind=kind, batch_ref=None, employee_id=eid, first_name="N", last_name="M", full_name=None,
                department="OPS", job_title="Lead", salary=decimal.Decimal("90000.00"), hire_date=dt.date(2021, 1, 1),
                location="Site", status=None, from_dept=None, to_dept=None, reason=None,
                requested_at=dt.datetime(2026, 3, 1, 12))
    base.update(kw)
    return tuple(base[f.name] for f in request_schema().fields)


def _frames(spark, emps, reqs):
    return spark.createDataFrame(emps, employee_schema()), spark.createDataFrame(reqs, request_schema())


def _by_id(df):
    return {r.employee_id: r for r in df.collect()}


def test_update_keeps_department_and_reactivates(spark):
    e, r = _frames(spark, [_emp(1, status="INACTIVE")], [_req(1, "update", "e1", department="HR"), _req(2, "update", "e9")])
    out = _by_id(W.update_employees(e, r))
    assert out["e1"].department == "OPS" and out["e1"].status == "ACTIVE" and out["e1"].salary_band == "BAND_3_SENIOR"
    assert set(out) == {"e1"}
    assert [x.seq for x in W.update_not_found(e, r).collect()] == [2]


def test_deactivate_twice_reports_second(spark):
    e, r = _frames(spark, [_emp(1), _emp(2, status="INACTIVE")],
                   [_req(1, "deactivate", "e1"), _req(2, "deactivate", "e1"), _req(3, "deactivate", "e2"), _req(4, "deactivate", "zz")])
    out = _by_id(W.deactivate_employees(e, r))
    assert out["e1"].status == "INACTIVE" and out["e2"]._processed_at == T0
    assert sorted(x.seq for x in W.deactivate_not_found(e, r).collect()) == [2, 3, 4]


def test_transfer_chain_and_wrong_department(spark):
    reqs = [
        _req(1, "transfer", "e1", from_dept="OPS", to_dept="CYBER"),
        _req(2, "transfer", "e1", from_dept="CYBER", to_dept="HR"),
        _req(3, "transfer", "e2", from_dept="FIN", to_dept="HR"),
        _req(4, "transfer", "e3", from_dept="OPS", to_dept="HR"),
    ]
    e, r = _frames(spark, [_emp(1), _emp(2), _emp(3, status="INACTIVE")], reqs)
    out = _by_id(W.transfer_employees(e, r))
    assert out["e1"].department == "HR" and out["e2"].department == "OPS" and out["e3"].department == "OPS"
    audit = {x.seq: x.applied for x in W.transfer_audit(e, r).collect()}
    assert audit == {1: True, 2: True, 3: False, 4: False}


def test_batch_new_id_twice_first_fixes_names_last_sets_pay(spark):
    reqs = [
        _req(1, "batch", "n1", batch_ref="B1", first_name="First", department="HR", salary=decimal.Decimal("40000")),
        _req(2, "batch", "n1", batch_ref="B1", first_name="Second", department="OPS", salary=decimal.Decimal("130000")),
        _req(3, "batch", None, batch_ref="B1"),
        _req(4, "batch", "e1", batch_ref="B1", first_name=None),
        _req(5, "batch", "e1", batch_ref="B2", job_title="Chief", department="XX"),
    ]
    e, r = _frames(spark, [_emp(1)], reqs)
    out = _by_id(W.batch_upsert_employees(e, r))
    assert out["n1"].first_name == "First" and out["n1"].department == "HR" and out["n1"].salary_band == "BAND_4_LEAD"
    assert out["e1"].job_title == "Chief" and out["e1"].department == "OPS"
    assert len(out) == 3
    report = {x.batch_ref: x for x in W.batch_upload_report(e, r).collect()}
    assert (report["B1"].submitted, report["B1"].inserted, report["B1"].updated, report["B1"].rejected) == (4, 2, 1, 1)
    assert len(report["B1"].errors) == 1 and (report["B2"].inserted, report["B2"].updated) == (0, 1)


def _same_table(a, b):
    cols = [c for c in W.EMPLOYEE_COLUMNS if c != "_processed_at"]
    x, y = a.select(*cols), b.select(*cols)
    return x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_set_based_writes_equal_the_ordered_fold(spark, sf001):
    employees = Q.employees_table(spark, sf001)
    requests = Q.employee_requests_table(spark, sf001)
    # Uploads apply in seq order on their own but at their first seq inside the mixed log;
    # the two orders agree for a single upload.
    one_batch = requests.filter(F.col("kind") == "batch").groupBy("batch_ref").count().orderBy(F.desc("count")).first()[0]
    cases = (
        ("upsert", W.upsert_employees, F.col("kind") == "upsert"),
        ("update", W.update_employees, F.col("kind") == "update"),
        ("deactivate", W.deactivate_employees, F.col("kind") == "deactivate"),
        ("batch", W.batch_upsert_employees, (F.col("kind") == "batch") & (F.col("batch_ref") == one_batch)),
    )
    for kind, fn, cond in cases:
        only = requests.filter(cond)
        folded, _ = W.apply_request_log(employees, only)
        assert _same_table(fn(employees, only), folded), kind


def test_upsert_is_idempotent_and_keys_stay_unique(spark, sf001):
    employees = Q.employees_table(spark, sf001)
    requests = Q.employee_requests_table(spark, sf001)
    once = W.upsert_employees(employees, requests)
    twice = W.upsert_employees(once, requests)
    assert _same_table(once, twice)
    assert once.groupBy("employee_id").count().filter("count > 1").count() == 0


def test_change_batch_keys_unique_and_creates_stable(spark, sf001):
    employees = Q.employees_table(spark, sf001)
    requests = Q.employee_requests_table(spark, sf001)
    first, _ = W.apply_request_log(employees, requests)
    second, _ = W.apply_request_log(employees, requests)
    assert first.groupBy("employee_id").count().filter("count > 1").count() == 0
    assert _same_table(first, second)


def test_pages_tile_the_department(spark, sf001):
    employees = Q.employees_table(spark, sf001)
    total = employees.filter("status = 'ACTIVE' AND department = 'OPS'").count()
    seen = []
    for page in range(0, total // 7 + 2):
        rows = W.employee_page(employees, "OPS", page, 7).collect()
        seen += [r.employee_id for r in rows]
        if rows:
            assert rows[0].total == total and rows[0].last == (page >= -(-total // 7) - 1)
    assert len(seen) == total == len(set(seen))


def test_search_keeps_like_wildcards(spark):
    e, _ = _frames(spark, [_emp(1), _emp(2)], [])
    assert W.employee_search(e, "f_ l").count() == 2 and W.employee_search(e, "f1%l1").count() == 1
    assert W.employee_search(e, None, department="HR").count() == 0


def test_bucketed_fold_equals_one_array_fold(spark, sf001, monkeypatch):
    employees = Q.employees_table(spark, sf001)
    requests = Q.employee_requests_table(spark, sf001)
    with monkeypatch.context() as patch:
        patch.setattr(W, "_bucketed_fold", simple_fold)
        base_table, base_outcomes = W.apply_request_log(employees, requests)
    for size in (1, 3):
        table, outcomes = W.apply_request_log(employees, requests, bucket_size=size)
        assert _same_table(table, base_table)
        assert outcomes.exceptAll(base_outcomes).count() == 0 and base_outcomes.exceptAll(outcomes).count() == 0


def test_chained_transfers_across_buckets(spark):
    reqs = [
        _req(1, "transfer", "e1", from_dept="OPS", to_dept="CYBER"),
        _req(2, "deactivate", "e1"),
        _req(3, "transfer", "e1", from_dept="CYBER", to_dept="HR"),
        _req(4, "update", "e1"),
        _req(5, "transfer", "e1", from_dept="CYBER", to_dept="FIN"),
        _req(6, "transfer", "e1", from_dept="FIN", to_dept="OPS"),
    ]
    e, r = _frames(spark, [_emp(1)], reqs)
    for size in (1, 2, 4096):
        table, outcomes = W.apply_request_log(e, r, bucket_size=size)
        row = table.collect()[0]
        assert row.department == "OPS" and row.status == "ACTIVE", size
        assert {o.seq: o.applied for o in outcomes.collect()} == {1: True, 2: True, 3: False, 4: True, 5: True, 6: True}


def _upload(seq, ref, eid, title, salary=decimal.Decimal(60000)):
    return _req(seq, "batch", eid, batch_ref=ref, job_title=title, salary=salary)


def test_interleaved_uploads_apply_one_after_another(spark):
    # Upload U1 begins first, so all of it comes before U2, also its row with the highest seq.
    reqs = [_upload(1, "U1", "e1", "First"), _upload(2, "U2", "e1", "Second"), _upload(3, "U1", "e1", "Third"),
            _upload(4, "U2", "n1", "New by U2"), _upload(5, "U1", "n1", "New by U1")]
    e, r = _frames(spark, [_emp(1)], reqs)
    titles = {x.employee_id: x.job_title for x in W.batch_upsert_employees(e, r).collect()}
    assert titles == {"e1": "Second", "n1": "New by U2"}
    report = {x.batch_ref: (x.inserted, x.updated) for x in W.batch_upload_report(e, r).collect()}
    assert report == {"U1": (1, 2), "U2": (0, 2)}
    _, outcomes = W.apply_request_log(e, r)
    assert {x.batch_ref: (x.inserted, x.updated) for x in W.upload_report_of(r, outcomes).collect()} == report


def test_medians_equal_sorting(spark):
    import random
    import statistics

    rng = random.Random(2)
    rows = [(rng.choice(["a", "b", None]), rng.choice([None, 10.25, rng.randint(1, 9_000) / 4])) for _ in range(400)] + [("one", 5.0), ("none", None), ("far", 1.0), ("far", 1e15), ("far", 2.0), ("far", 3.0)]
    found = {r._group: r.median for r in W.exact_medians(spark.createDataFrame(rows, "d string, v double"), "d", "v").collect()}
    groups = {d for d, v in rows if v is not None}
    assert found == {d: statistics.median(v for g, v in rows if g == d and v is not None) for d in groups}


JOB_TABLES = (("silver", "employees"), ("silver", "department_transfers"), ("gold", "batch_upload_reports"), ("gold", "rejected_requests"),
              ("gold", "dept_salary_summary"), ("gold", "location_headcount"), ("gold", "salary_band_distribution"))


def _stored(store):
    return {t: sorted(str(tuple(r)) for r in store.read(*t).drop("_processed_at").collect()) for t in JOB_TABLES}


def test_change_job_stopped_anywhere_ends_in_the_same_tables(spark, sf001, monkeypatch):
    import uuid

    from opsmart.plans.workforce_job import apply_employee_changes
    from opsmart.sources.tables import TableStore

    employees = Q.employees_table(spark, sf001)
    requests = Q.employee_requests_table(spark, sf001)

    def store():
        return TableStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/wf-{uuid.uuid4().hex[:8]}")

    clean = store()
    first = dict(((l, t), n) for l, t, n in apply_employee_changes(spark, clean, requests, employees))
    expected = _stored(clean)
    assert first[("silver", "employees")] == W.apply_request_log(employees, requests)[0].count()
    assert first[("gold", "batch_upload_reports")] == requests.filter("kind = 'batch'").select("batch_ref").distinct().count()
    assert sum(r.headcount for r in clean.read("gold", "dept_salary_summary").collect()) == clean.read("silver", "employees").where("status = 'ACTIVE'").count()

    assert dict(((l, t), n) for l, t, n in apply_employee_changes(spark, clean, requests)) == first  # from the stored table
    assert _stored(clean) == expected

    stopped, write = store(), TableStore.write
    for stop in ("employees", "batch_upload_reports", "salary_band_distribution"):  # one run stops before each of these writes
        def until(self, df, layer, name, run_id=None, stop=stop):
            if name == stop:
                raise OSError("stopped")
            return write(self, df, layer, name, run_id)

        with monkeypatch.context() as patch:
            patch.setattr(TableStore, "write", until)
            with pytest.raises(OSError):
                apply_employee_changes(spark, stopped, requests, employees)
    apply_employee_changes(spark, stopped, requests, employees)
    assert _stored(stopped) == expected
