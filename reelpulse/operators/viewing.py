"""How accounts watch over time: sessions, simultaneous viewers, growing audiences, and whether accounts come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.core import round_ratio
from reelpulse.functions.periods import from_wall_micros, wall_micros
from reelpulse.operators.catalog import published
from reelpulse.streaming.playback import distinct_events

IDLE = dt.timedelta(minutes=30)
WEEK = dt.timedelta(days=7)
SECOND = 1_000_000
HOUR = 3600 * SECOND


def _month(column: str) -> Column:
    """The first day of the calendar month."""
    return F.trunc(F.to_date(column), "month")


def playback_sessions(events: DataFrame) -> DataFrame:
    """Each account's viewing sessions, parted by more than thirty idle minutes.

    Two events in one half hour of the clock always share a session, so events
    are first summed up by account, half hour and video. What is left of an
    account is at most 48 rows a day, however active it is, and only those
    rows are put in order to find the gaps.
    """
    half_hour = [F.to_date("ts").alias("day"), (F.hour("ts") * 2 + F.floor(F.minute("ts") / 30)).cast("int").alias("half")]
    watched = distinct_events(events).groupBy("user_id", *half_hour, "video_id").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"),
        F.sum(F.coalesce("watch_seconds", F.lit(0))).alias("watch_seconds"),
    )
    order = Window.partitionBy("user_id").orderBy("day", "half")
    halves = watched.groupBy("user_id", "day", "half").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    before = F.lag("last").over(order)
    begins = halves.withColumn("begins", F.when(before.isNull() | (F.col("first") - before > F.lit(IDLE)), F.col("first")))
    session = begins.select("user_id", "day", "half", F.last("begins", ignorenulls=True).over(order).alias("session_start"))
    return watched.join(session, ["user_id", "day", "half"]).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("events").alias("events"), F.countDistinct("video_id").alias("videos"),
        F.sum("watch_seconds").alias("watch_seconds"),
    )


def retention_cohorts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Of the accounts that signed up in a month, how many watched something in that and each later month.

    Only the last event of each account and month is kept: it tells whether any
    of them came at or after the sign-up. Repeated events change nothing.
    """
    last = events.groupBy(F.col("user_id").alias("id"), _month("ts").alias("active_month")).agg(F.max("ts").alias("last"))
    accounts = users.select("id", "created_at", _month("created_at").alias("cohort_month"))
    sizes = accounts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = last.join(accounts, "id").where(F.col("last") >= F.col("created_at")).groupBy("cohort_month", "active_month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "active_month", F.months_between("active_month", "cohort_month").cast("bigint").alias("months_since"),
        "cohort_size", "active_users",
        round_ratio(F.col("active_users") * 100, F.col("cohort_size"), 2).cast("decimal(5,2)").alias("retention_pct"),
    )


def _watched_stretches(events: DataFrame) -> DataFrame:
    """``user_id``, ``hour``, ``begin`` and ``end`` (microseconds) of every stretch that a user watched without a break, cut at full hours.

    An event covers the ``watch_seconds`` before its ``ts``. Events that begin
    within one second of the clock all overlap, as each lasts a second or
    more, so their union is a plain minimum and maximum. What is left of a
    user is at most 3,600 rows an hour, however many events there are.
    """
    end = wall_micros("ts")
    covered = events.where("watch_seconds > 0").select("user_id", (end - F.col("watch_seconds") * SECOND).alias("begin"), end.alias("end"))
    seconds = covered.groupBy("user_id", F.floor(F.col("begin") / SECOND).alias("second")).agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    first, last = (F.expr(f"{c} div {HOUR}") for c in ("begin", "(end - 1)"))
    hourly = seconds.select("user_id", "begin", "end", F.explode(F.sequence(first, last)).alias("hour")).select(
        "user_id", "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end")
    )
    order = Window.partitionBy("user_id", "hour").orderBy("begin", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    breaks = F.when(reached.isNull() | (F.col("begin") > reached), 1).otherwise(0)
    return hourly.withColumn("_new", breaks).withColumn("_stretch", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "user_id", "hour", "_stretch"
    ).agg(F.min("begin").alias("begin"), F.max("end").alias("end")).drop("_stretch")


def concurrent_viewers(events: DataFrame) -> DataFrame:
    """Per clock hour: the greatest number of users watching at one moment, the earliest such moment, and all users seen in the hour.

    An event shows its user watching from ``watch_seconds`` before ``ts`` up
    to, but not at, ``ts``; a user counts once at any moment. Events without a
    positive ``watch_seconds`` show nothing, and hours without viewers have no row.

    Arrivals and departures are first summed up by second, so that the running
    count starts anew in each second and no task has to walk through a whole busy hour.
    """
    stretches = _watched_stretches(events)
    change = F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))
    moments = stretches.select("hour", change).where(F.col("at") < (F.col("hour") + 1) * HOUR).groupBy(
        "hour", F.expr(f"at div {SECOND}").alias("second"), "at"
    ).agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("hour", "second").agg(F.sum("change").alias("net")).select(
        "hour", "second", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("before")
    )
    running = Window.partitionBy("hour", "second").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    watching = moments.withColumn("within", F.sum("change").over(running)).join(before, ["hour", "second"]).select(
        "hour", "at", (F.col("before") + F.col("within")).alias("watching")
    )
    peaks = watching.groupBy("hour").agg(F.min(F.struct((-F.col("watching")).alias("fewer"), "at")).alias("peak"))
    viewers = stretches.groupBy("hour").agg(F.countDistinct("user_id").alias("viewers"))
    return peaks.join(viewers, "hour").select(
        from_wall_micros(F.col("hour") * HOUR).alias("hour"), (-F.col("peak.fewer")).alias("peak_viewers"),
        from_wall_micros("peak.at").alias("peak_at"), "viewers",
    )


def trending_videos(events: DataFrame, videos: DataFrame, as_of: dt.datetime, k: int = 18) -> DataFrame:
    """Per region the ``k`` published videos whose number of distinct viewers grew most from the week before to the last one.

    A week is seven times 24 hours up to and including its end. Regions count
    in upper case; events without one count nowhere. Ties go to more viewers,
    then to the smaller id. A video without growth has no row.

    Each viewer of a video is first reduced to one row that tells in which of
    the two weeks it watched, so a very popular video is spread over many tasks.
    """
    this_week = F.col("ts") > F.lit(as_of - WEEK)
    known = published(videos).select(F.col("id").alias("video_id"))
    recent = events.where((F.col("ts") > F.lit(as_of - 2 * WEEK)) & (F.col("ts") <= F.lit(as_of)) & F.col("region").isNotNull())
    viewers = recent.groupBy(F.upper("region").alias("region"), "video_id", "user_id").agg(
        F.max(this_week.cast("int")).alias("now"), F.max((~this_week).cast("int")).alias("before")
    )
    grown = viewers.groupBy("region", "video_id").agg(F.sum("now").alias("viewers"), F.sum("before").alias("viewers_before")).withColumn(
        "growth", F.col("viewers") - F.col("viewers_before")
    ).where("growth > 0").join(known, "video_id", "left_semi")
    best = Window.partitionBy("region").orderBy(F.col("growth").desc(), F.col("viewers").desc(), "video_id")
    return grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "region", F.col("rank").cast("bigint"), "video_id", "viewers", "viewers_before", "growth"
    )
