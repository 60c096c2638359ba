"""The request log folded in one array for each employee, to compare the bucketed fold with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsmart.operators.workforce import _STATE_TYPES, BATCH_SET, UPSERT_SET, _state_table


def _initial_state(prefix: str = "e_") -> Column:
    exists = F.col("employee_id_found").isNotNull()
    return F.struct(
        exists.alias("exists"),
        *[F.col(f"{prefix}{c}").cast(t).alias(c) for c, t in _STATE_TYPES.items()],
        F.lit(False).alias("changed"),
        F.array().cast("array<bigint>").alias("applied"),
        F.array().cast("array<bigint>").alias("inserted"),
    )


def _step(acc: Column, x: Column) -> Column:
    kind = x["kind"]
    ok = x["ok"]
    exists = acc["exists"]
    active = exists & F.coalesce(acc["status"] == "ACTIVE", F.lit(False))
    set8 = ok & kind.isin("upsert", "update") & exists
    insert = ok & kind.isin("upsert", "batch") & ~exists
    set4 = ok & (kind == "batch") & exists
    deactivate = (kind == "deactivate") & active
    transfer = ok & (kind == "transfer") & active & F.coalesce(acc["department"] == x["from_dept"], F.lit(False))
    applied = set8 | insert | set4 | deactivate | transfer

    def pick(c: str) -> Column:
        expr = F.when(insert, x[c])
        if c in UPSERT_SET:
            expr = expr.when(set8, x[c])
        if c in BATCH_SET:
            expr = expr.when(set4, x[c])
        if c == "status":
            expr = expr.when(deactivate, F.lit("INACTIVE"))
        if c == "department":
            expr = expr.when(transfer, x["to_dept"])
        return expr.otherwise(acc[c])

    return F.struct(
        (exists | insert).alias("exists"),
        *[pick(c).alias(c) for c in _STATE_TYPES],
        (acc["changed"] | applied).alias("changed"),
        F.when(applied, F.concat(acc["applied"], F.array(x["seq"]))).otherwise(acc["applied"]).alias("applied"),
        F.when(insert, F.concat(acc["inserted"], F.array(x["seq"]))).otherwise(acc["inserted"]).alias("inserted"),
    )


def simple_fold(employees: DataFrame, keyed: DataFrame, *_) -> tuple[DataFrame, DataFrame]:
    """Fold each employee's whole request list in one array."""
    per_id = keyed.groupBy("employee_id").agg(F.array_sort(F.collect_list("r")).alias("log"))
    joined = per_id.join(_state_table(employees), "employee_id", "left")
    folded = joined.select(
        "employee_id",
        F.aggregate("log", _initial_state(), _step).alias("state"),
        F.col("e__processed_at").alias("_processed_at"),
    )
    applied = folded.select(F.explode("state.applied").alias("seq"), F.lit(True).alias("_applied"))
    inserted = folded.select(F.explode("state.inserted").alias("seq"), F.lit(True).alias("_inserted"))
    return folded, applied.join(inserted, "seq", "left")
