"""Reports that join feeds: sessions with the state of their network segment, cases with the alerts that name them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsmart.functions.columns import count_true, parse_iso_ts, parse_ts, trim_ws, upper_trim
from opsmart.operators.conform_endpoint import TICKET_TIME_FORMAT, severity_rank

SEGMENT_STATES = ("HEALTHY", "DEGRADED", "CRITICAL")
UNKNOWN_STATE = "UNKNOWN"
# Sessions of one segment and hour go to as many tasks.
HOUR_SPLITS = 8


def segment_states(samples: DataFrame) -> DataFrame:
    """segment, hour and the worst health status among its samples of that hour."""
    rank = F.array_position(F.array(*map(F.lit, SEGMENT_STATES)), F.col("health_status"))
    worst = samples.where(F.col("segment_id").isNotNull() & F.col("event_timestamp").isNotNull()).groupBy(
        F.col("segment_id").alias("segment"), F.date_trunc("hour", "event_timestamp").alias("hour")).agg(F.max(rank).alias("rank"))
    return worst.select("segment", "hour", F.element_at(F.array(*map(F.lit, SEGMENT_STATES)), F.col("rank").cast("int")).alias("segment_state"))


def app_network_impact(sessions: DataFrame, samples: DataFrame, splits: int = HOUR_SPLITS) -> DataFrame:
    """Session experience for each application and state of the user's segment in the session's hour.

    Takes conformed sessions and samples. There is one state for each segment and hour, so a session counts once. A
    segment can hold a large share of an hour's sessions, so these are dealt to ``splits`` tasks, each with a copy of the
    state; sessions without a segment meet none.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(splits - 1)))
    states = segment_states(samples).withColumn("part", part)
    timed = sessions.where(F.col("event_timestamp").isNotNull()).select(
        "app_name", "user_email", "has_error", "experience_score", "response_time_ms", trim_ws("network_segment").alias("segment"),
        F.date_trunc("hour", "event_timestamp").alias("hour"), F.pmod(F.hash("session_id"), F.lit(splits)).alias("part"))
    return timed.join(states, ["segment", "hour", "part"], "left").groupBy(
        "app_name", F.coalesce("segment_state", F.lit(UNKNOWN_STATE)).alias("segment_state")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_email").alias("users"),
        count_true("has_error").alias("error_sessions"),
        F.avg("experience_score").alias("avg_experience_score"),
        F.avg("response_time_ms").alias("avg_response_time_ms"),
    )


def alert_ticket_lead_time(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each service-desk case: how many alerts name it, how severe they were, and the minutes by which the first came
    before the case (negative if after). Takes feed records; repeated ones change nothing."""
    cases = tickets.where(F.col("case_number").isNotNull()).groupBy("case_number").agg(
        F.min(upper_trim("priority")).alias("priority"), F.min(parse_ts("opened_date", TICKET_TIME_FORMAT)).alias("opened_ts"))
    named = alerts.where(F.col("alert_id").isNotNull() & F.col("ticket_id").isNotNull()).groupBy(F.col("ticket_id").alias("case_number")).agg(
        F.count_distinct("alert_id").alias("alert_count"), F.min(severity_rank(F.col("severity"))).alias("worst_severity_rank"),
        F.min(parse_iso_ts("timestamp")).alias("first_alert_ts"))
    lead = (F.unix_micros("opened_ts") - F.unix_micros("first_alert_ts")) / F.lit(60_000_000.0)
    return cases.join(named, "case_number", "left").select(
        "case_number", "priority", "opened_ts", F.coalesce("alert_count", F.lit(0)).alias("alert_count"), "worst_severity_rank",
        "first_alert_ts", lead.alias("lead_minutes"))
