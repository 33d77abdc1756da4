"""Small learned models over the fleet's history: next status, reporting
rhythm anomalies, and an hourly message-rate forecast.

Training data are aggregates (counts per status, hour and taxi), so the models
themselves are small tables built with Spark aggregations and applied with
joins; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statusflow.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, floor_to, utc_literal
from statusflow.operators.fleet import KNOWN_STATUSES


def _majority(counts: DataFrame, keys: list[str], label: str = "to_status") -> DataFrame:
    """Most frequent label per key, ties broken by label text."""
    w = Window.partitionBy(*keys).orderBy(F.desc("n"), F.asc(label))
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(*keys, F.col(label).alias("predicted"), "n")


def next_status_model(
    transitions: DataFrame,
    test_from: str = "2024-03-09 00:00:00",
    statuses=KNOWN_STATUSES,
    prior_changes: int = 20,
) -> DataFrame:
    """Predict each test change's new status from its previous status and hour.

    Two candidate models are learned from changes before ``test_from``: the
    most frequent next status per previous status, and the same per previous
    status and hour of day, where the status's shares over all hours count as
    ``prior_changes`` changes more in every hour.  The hour-aware model is used only when it
    scores better on the last training day, having been refit without it.
    """
    cut = utc_literal(test_from)
    t = transitions.where(F.col("to_status").isin(*statuses)).withColumn("hour", F.floor(F.pmod(F.unix_micros("changed_at"), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int"))
    train = t.where(F.col("changed_at") < cut)
    test = t.where(F.col("changed_at") >= cut)
    valid_from = F.timestamp_micros(F.unix_micros(cut) - F.lit(MICROS_PER_DAY))

    def fit(rows: DataFrame):
        hourly = rows.groupBy("from_status", "hour", "to_status").agg(F.count("*").alias("in_hour"))
        counts = hourly.groupBy("from_status", "to_status").agg(F.sum("in_hour").alias("n"))
        by_from = _majority(counts, ["from_status"])
        share = F.col("n") / F.sum("n").over(Window.partitionBy("from_status"))
        smoothed = (
            hourly.select("from_status", "hour").distinct()
            .join(counts.withColumn("share", share).drop("n"), "from_status")
            .join(hourly, ["from_status", "hour", "to_status"], "left")
            .withColumn("n", F.coalesce("in_hour", F.lit(0)) + F.lit(prior_changes) * F.col("share"))
        )
        by_hour = _majority(smoothed, ["from_status", "hour"])
        return by_from.select("from_status", F.col("predicted").alias("p_from")), by_hour.select(
            "from_status", "hour", F.col("predicted").alias("p_hour")
        )

    def score(rows: DataFrame, model) -> DataFrame:
        by_from, by_hour = model
        j = rows.join(by_from, "from_status", "left").join(by_hour, ["from_status", "hour"], "left")
        return j.withColumn("p_hourly", F.coalesce("p_hour", "p_from"))

    early = fit(train.where(F.col("changed_at") < valid_from))
    checked = score(train.where(F.col("changed_at") >= valid_from), early).agg(
        F.avg((F.col("p_from") == F.col("to_status")).cast("double")).alias("a_from"),
        F.avg((F.col("p_hourly") == F.col("to_status")).cast("double")).alias("a_hour"),
    )
    use_hour = checked.select((F.coalesce(F.col("a_hour") - F.col("a_from"), F.lit(0.0)) > F.lit(0.005)).alias("use_hour"))
    scored = score(test, fit(train)).crossJoin(F.broadcast(use_hour))
    predicted = F.when(F.col("use_hour"), F.col("p_hourly")).otherwise(F.col("p_from"))
    fallback = F.lit(statuses[0])
    return scored.select(
        "seq", "taxi_id", F.col("to_status").alias("actual_status"), F.coalesce(predicted, fallback).alias("predicted_status")
    )


def reporting_anomalies(events: DataFrame, z_threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Hours in which a taxi's report count deviates sharply from its norm.

    For each taxi, every hour between its first and last report (silent hours
    count as zero) is compared with the taxi's mean and standard deviation of
    hourly counts; hours with |z| >= ``z_threshold`` are returned as a burst or
    a drop.  With fewer than ``min_hours`` hours of its own, a taxi's mean and
    variance are drawn towards the fleet's medians, the more the fewer it has.
    """
    hourly = events.groupBy("taxi_id", floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start")).agg(
        F.countDistinct("message_id").alias("messages")
    )
    span = hourly.groupBy("taxi_id").agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select("taxi_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    filled = grid.join(hourly, ["taxi_id", "hour_start"], "left").na.fill(0, ["messages"])
    norms = filled.groupBy("taxi_id").agg(
        F.avg("messages").alias("own_mean"), F.var_pop("messages").alias("own_var"), F.count("*").alias("hours")
    )

    def typical(name: str):
        known = F.when(F.col("hours") >= min_hours, F.col(name))
        return F.coalesce(F.percentile_approx(known, 0.5), F.percentile_approx(name, 0.5))

    fleet = norms.agg(typical("own_mean").alias("fleet_mean"), typical("own_var").alias("fleet_var"))
    own = F.least(F.lit(1.0), F.col("hours") / F.lit(min_hours))
    norms = norms.crossJoin(F.broadcast(fleet)).select(
        "taxi_id",
        (own * F.col("own_mean") + (1 - own) * F.col("fleet_mean")).alias("mean"),
        F.sqrt(own * F.col("own_var") + (1 - own) * F.col("fleet_var")).alias("std"),
    )
    z = (F.col("messages") - F.col("mean")) / F.col("std")
    return (
        filled.join(norms, "taxi_id")
        .where(F.col("std") > 0)
        .withColumn("z_score", z)
        .where(F.abs("z_score") >= z_threshold)
        .select(
            "taxi_id",
            "hour_start",
            "messages",
            F.col("mean").alias("expected"),
            "z_score",
            F.when(F.col("z_score") > 0, "burst").otherwise("drop").alias("kind"),
        )
    )


def hourly_rate_forecast(messages: DataFrame, history_days: int = 7) -> DataFrame:
    """Forecast messages per hour for the day after the feed ends.

    Each forecast hour takes the mean and spread of the same hour of day over
    the last ``history_days`` complete days, scaled by the ratio of the last
    complete day's volume to the mean daily volume (a damped level adjustment).  Silent
    hours count as zero.  A day is complete if the feed covers its first and last hour;
    a feed without a complete day is taken hour by hour as it is.
    """
    counts = messages.groupBy(floor_to("publish_time", MICROS_PER_HOUR).alias("hour_start")).agg(F.countDistinct("seq").alias("messages"))
    hour = F.floor(F.unix_micros("hour_start") / F.lit(MICROS_PER_HOUR))
    counts = counts.select(hour.alias("hour"), "messages")
    span = counts.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    start, end = F.ceil(F.col("first") / 24) * 24, F.floor((F.col("last") + 1) / 24) * 24
    whole = end > start
    bounds = span.select(
        F.when(whole, F.greatest(start, end - 24 * history_days)).otherwise(F.col("first")).alias("start"),
        F.when(whole, end).otherwise(F.col("last") + 1).alias("end"),
        ((F.floor(F.col("last") / 24) + 1) * 24).alias("next_day"),
    ).where("end is not null")
    hours = bounds.select(F.explode(F.sequence("start", F.col("end") - 1)).alias("hour"))
    hist = hours.join(counts, "hour", "left").select("hour", F.coalesce("messages", F.lit(0)).alias("messages"))
    hist = hist.withColumns({"hod": F.pmod("hour", F.lit(24)).cast("int"), "day": F.floor(F.col("hour") / 24)})
    daily = hist.groupBy("day").agg(F.avg("messages").alias("rate"))
    level = daily.agg(F.max_by("rate", "day").alias("last"), F.avg("rate").alias("mean"), F.count("*").alias("days")).select(
        F.when(F.col("mean") > 0, (F.col("last") / F.col("mean") + 1) / 2).otherwise(1.0).alias("level"), "mean", "days"
    )
    profile = hist.groupBy("hod").agg(F.avg("messages").alias("hourly"), F.stddev_samp("messages").alias("std"))
    future = bounds.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hod"), "next_day")
    expected = F.coalesce("hourly", "mean")
    spread = 2 * F.coalesce("std", F.lit(0.0))
    return (
        future.join(profile, "hod", "left")
        .crossJoin(F.broadcast(level))
        .select(
            F.timestamp_micros((F.col("next_day") + F.col("hod")) * F.lit(MICROS_PER_HOUR)).alias("hour_start"),
            (expected * F.col("level")).alias("expected_messages"),
            (F.greatest(F.lit(0.0), expected - spread) * F.col("level")).alias("low"),
            ((expected + spread) * F.col("level")).alias("high"),
            F.col("days").alias("history_days"),
        )
    )
