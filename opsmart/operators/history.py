"""Histories and look-backs: device compliance by day, and recent hours compared with the usual ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsmart.config import DEFAULT_AS_OF
from opsmart.functions.columns import as_of_ts, parse_iso_ts, ratio_pct, upper_trim

# A device is silent on days that lie further behind its last report.
SILENT_AFTER_DAYS = 7
LOOKBACK_HOURS = (1, 4, 24, 720)


def device_compliance_history(reports: DataFrame, silent_after: int = SILENT_AFTER_DAYS) -> DataFrame:
    """One row for each day with reports: devices known by then, and their latest compliance state on that day.

    Each device is reduced to its last report of a day. Of these, each changes the counts on its own day: its new state
    adds one, the state before it takes one away. Running sums over the days give the history, so a device costs as much
    as it reports, however many days it stays the same.
    """
    state = upper_trim("compliance_state")
    timed = reports.where(F.col("device_id").isNotNull()).select("device_id", parse_iso_ts("timestamp").alias("at"), state.alias("state"))
    # Latest time first; at equal times the state that sorts first, a missing one last.
    last = F.min(F.struct((-F.unix_micros("at")).alias("at"), F.col("state").isNull().alias("none"), "state"))["state"]
    daily = timed.where(F.col("at").isNotNull()).groupBy("device_id", F.to_date("at").alias("day")).agg(last.alias("state"))
    by_day = Window.partitionBy("device_id").orderBy("day")
    spells = daily.select("day", "state", F.row_number().over(by_day).alias("n"), F.lag("state").over(by_day).alias("old"), F.lead("day").over(by_day).alias("next"))

    def change(day: Column, devices: Column, compliant: Column, non_compliant: Column, silent: Column, reported: bool) -> Column:
        counts = {"devices": devices, "compliant": compliant, "non_compliant": non_compliant, "silent": silent, "reports": F.lit(int(reported))}
        return F.struct(day.alias("day"), *(value.cast("long").alias(name) for name, value in counts.items()))

    def moved(value: str) -> Column:
        return F.coalesce(F.col("state") == value, F.lit(False)).cast("int") - F.coalesce(F.col("old") == value, F.lit(False)).cast("int")

    zero, one, quiet = F.lit(0), F.lit(1), F.date_add("day", silent_after + 1)
    goes_quiet = F.col("next").isNull() | (F.col("next") > quiet)
    changes = F.array_compact(F.array(
        change(F.col("day"), (F.col("n") == 1), moved("COMPLIANT"), moved("NON_COMPLIANT"), zero, True),
        F.when(goes_quiet, change(quiet, zero, zero, zero, one, False)),
        F.when(goes_quiet & F.col("next").isNotNull(), change(F.col("next"), zero, zero, zero, -one, False))))
    names = ("devices", "compliant", "non_compliant", "silent", "reports")
    days = spells.select(F.explode(changes).alias("c")).select("c.*").groupBy("day").agg(*(F.sum(c).alias(c) for c in names))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # over days, not devices
    running = days.select("day", "reports", *(F.sum(c).over(so_far).alias(c) for c in names[:-1]))
    return running.where(F.col("reports") > 0).select(
        "day", "devices", "compliant", "non_compliant", F.col("silent").alias("silent_devices"),
        ratio_pct(F.col("compliant"), F.col("devices")).alias("compliance_rate"))


def recent_health_comparison(
    app_hours: DataFrame, segment_hours: DataFrame, as_of=DEFAULT_AS_OF, lookbacks: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """Mean experience score of each application and mean packet loss of each segment over several look-backs in hours.

    Takes the stored hourly marts and reads the longest look-back once: each hour keeps a sum and a count, and every
    look-back adds up those of its hours. usual_value is the mean of the longest one.
    """
    now, longest = as_of_ts(as_of), max(lookbacks)

    def hours(rows: DataFrame, domain: str, name: str, measure: str, hour: str) -> DataFrame:
        since = F.timestamp_add("HOUR", F.lit(-longest), now)
        return rows.where((F.col(hour) >= since) & (F.col(hour) < now)).groupBy(
            F.lit(domain).alias("domain"), F.col(name).alias("name"), F.col(hour).alias("hour")).agg(
            F.sum(measure).alias("total"), F.count(measure).alias("n"))

    both = hours(app_hours, "APPLICATION", "app_name", "experience_score", "timestamp").unionByName(
        hours(segment_hours, "NETWORK", "segment_id", "packet_loss_rate", "snapshot_hour"))

    def mean(back: int) -> Column:
        counts = F.col("hour") >= F.timestamp_add("HOUR", F.lit(-back), now)
        return F.struct(
            F.lit(back).alias("lookback_hours"), F.count_if(counts).alias("hours_with_data"),
            F.try_divide(F.sum(F.when(counts, F.col("total"))), F.sum(F.when(counts, F.col("n")))).alias("avg_value"))

    wide = both.groupBy("domain", "name").agg(*(mean(back).alias(f"b{back}") for back in lookbacks))
    return wide.select("domain", "name", F.explode(F.array(*(F.col(f"b{back}") for back in lookbacks))).alias("b"), F.col(f"b{longest}.avg_value").alias("usual_value")).select(
        "domain", "name", "b.lookback_hours", "b.hours_with_data", "b.avg_value", "usual_value")
