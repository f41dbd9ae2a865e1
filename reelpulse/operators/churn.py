"""How likely each account is to watch nothing in the coming week, learned from earlier weeks.

An account's past is one whole number: bit k is set if it watched something
in the k-th week before the report date. The chance of a silent week is the
share of accounts with a like past (weeks since the last viewing, and number
of weeks with any viewing among the last eight) that were silent in the week
before, so what is learned stays a table of a few dozen rows at any size.
Learning from more than the latest week made the estimates worse, since the
share of silent accounts changes with time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.periods import wall_micros

WEEK = dt.timedelta(days=7)
LOOK_BACK = 8  # weeks of an account's past that tell its chance
LONG_IDLE = 4  # from so many weeks without viewing on, accounts count as alike
LEARN_FROM = 1  # latest weeks with a known outcome to learn from
PRIOR = 20  # a rare past is drawn towards the share of all accounts, as if by so many accounts


def weeks_watched(events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``user_id`` and ``weeks``: bit k tells of an event in the week that ends k weeks before ``as_of``, its end included."""
    age = F.expr(f"{(as_of - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)}L") - wall_micros("ts")
    week = F.floor(age / F.lit(WEEK // dt.timedelta(microseconds=1))).cast("int")
    seen = events.where(F.col("ts") <= F.lit(as_of)).select("user_id", week.alias("week")).where("week < 63")
    return seen.groupBy("user_id").agg(F.bit_or(F.expr("shiftleft(1L, week)")).alias("weeks"))


def _past(weeks: Column, ago: str) -> list[Column]:
    """What the weeks before the one judged tell: weeks since the last viewing (at most LONG_IDLE) and weeks with any."""
    past = F.call_function("shiftright", weeks, F.col(ago)).bitwiseAND(F.lit(2**LOOK_BACK - 1))
    lowest = past.bitwiseAND(-past)
    return [F.least(F.bit_count(lowest - 1), F.lit(LONG_IDLE)).alias("idle"), F.bit_count(past).alias("active")]


def forecast_churn(users: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Two rows per account: its chance of watching nothing in the last week before ``as_of``, and in the week after it.

    ``week_start`` is the moment from which the week runs; accounts created
    later have no row for it. ``lost`` tells what happened, null for the coming
    week. Each estimate rests on events up to its ``week_start`` alone.
    """
    judged = F.explode(F.sequence(F.lit(0), F.lit(1 + LEARN_FROM))).alias("ago")
    start = F.lit(as_of) - F.col("ago") * F.lit(WEEK)
    accounts = users.select(F.col("id").alias("user_id"), "created_at").join(weeks_watched(events, as_of), "user_id", "left")
    accounts = accounts.select("user_id", "created_at", F.coalesce("weeks", F.lit(0).cast("bigint")).alias("weeks"), judged)
    silent = F.call_function("shiftright", F.col("weeks"), F.col("ago") - 1).bitwiseAND(F.lit(1)) == 0
    rows = accounts.select(
        "user_id", "created_at", "ago", start.cast("timestamp_ntz").alias("week_start"), *_past(F.col("weeks"), "ago"),
        F.when(F.col("ago") > 0, silent).alias("lost"),
    ).where("created_at <= week_start")
    # Week `ago` learns from the outcomes of the weeks that started 1 to LEARN_FROM weeks before it.
    outcomes = rows.where("ago > 0").groupBy("ago", "idle", "active").agg(F.count(F.lit(1)).alias("n"), F.count_if("lost").alias("silent"))
    target = F.explode(F.array(F.lit(0), F.lit(1))).alias("target")
    usable = outcomes.select("*", target).where(F.col("ago").between(F.col("target") + 1, F.col("target") + LEARN_FROM))
    sums = [F.sum("n").alias("n"), F.sum("silent").alias("silent")]
    overall = usable.groupBy(F.col("target").alias("ago")).agg(*sums).select("ago", (F.col("silent") / F.col("n")).alias("share"))
    alike = usable.groupBy(F.col("target").alias("ago"), "idle", "active").agg(*sums)
    share = F.coalesce("share", F.lit(0.5))  # no account existed before: nothing is known
    chance = (F.coalesce("silent", F.lit(0)) + PRIOR * share) / (F.coalesce("n", F.lit(0)) + PRIOR)
    return rows.where("ago <= 1").join(overall, "ago", "left").join(alike, ["ago", "idle", "active"], "left").select(
        "week_start", "user_id", chance.cast("double").alias("churn_probability"), F.when(F.col("ago") == 1, F.col("lost")).alias("lost")
    )


def forecast_error(forecast: DataFrame, events: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: mean squared error over the last known week, of the forecast and of one constant for all accounts.

    The constant is the share of these accounts that watched nothing in the week before.
    """
    before = weeks_watched(events, as_of).select("user_id", (F.col("weeks").bitwiseAND(F.lit(2)) != 0).alias("active"))
    known = forecast.where("lost IS NOT NULL").join(before, "user_id", "left")
    lost = F.col("lost").cast("double")
    figures = known.agg(
        F.count(F.lit(1)).alias("accounts"), F.avg(lost).alias("share_lost"), F.avg("churn_probability").alias("mean_probability"),
        F.avg(F.pow(F.col("churn_probability") - lost, F.lit(2))).alias("error"),
        F.avg((~F.coalesce("active", F.lit(False))).cast("double")).alias("constant"),
    )
    spread = F.col("share_lost") * (1 - F.col("share_lost"))
    return figures.withColumn("constant_error", spread + F.pow(F.col("constant") - F.col("share_lost"), F.lit(2)))
