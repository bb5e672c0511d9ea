"""App usage reports.

Events are pre-aggregated to one row per half hour, day or week before per-user window functions run,
so partition size is bounded by the time range rather than the user's event volume.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    to_micros,
    micros_between,
    time_bucket,
    utc_day,
    utc_week,
)
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import safe_divide, sum_or_zero
from ledgerlake.operators.asof import asof_join
from ledgerlake.operators.joins import lookup
from ledgerlake.sources.scratch import store

# Length in days of each rolling window, ending on the reported day.
ACTIVE_WINDOWS = {"daily_users": 1, "weekly_users": 7, "monthly_users": 30}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and monthly active user counts for each day with events.

    Each active day is forward-filled until the user's next one. A user is therefore counted only through
    their latest active day on or before the reported day, so sums replace a distinct count per window.
    """
    max_window_days = max(ACTIVE_WINDOWS.values())
    active_days = (
        _filter_valid_events(events)
        .select("user_id", utc_day(F.col("event_time")).alias("active_day"))
        .distinct()
    )
    next_active_day = F.lead("active_day").over(
        Window.partitionBy("user_id").orderBy("active_day")
    )
    forward_filled = (
        active_days.withColumn(
            "days_standing",
            F.least(F.datediff(next_active_day, "active_day"), F.lit(max_window_days)),
        )
        .groupBy("active_day", "days_standing")
        .agg(F.count("*").alias("users"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_standing") - 1)))
    )
    window_counts = [
        F.sum(F.when(F.col("age") < days, F.col("users"))).alias(name)
        for name, days in ACTIVE_WINDOWS.items()
    ]
    return (
        forward_filled.groupBy(F.date_add("active_day", F.col("age")).alias("day"))
        .agg(*window_counts)
        .where(all_not_null("daily_users"))
        .withColumn("stickiness", safe_divide("daily_users", "monthly_users"))
    )


def sessionize_events(
    events: DataFrame, session_timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events, starting a new session after any gap longer than ``session_timeout``.

    A time bucket as wide as the timeout cannot span two sessions, so buckets are aggregated first and then merged.
    """
    buckets = (
        _filter_valid_events(events)
        .groupBy(
            "user_id", time_bucket(F.col("event_time"), session_timeout).alias("slot")
        )
        .agg(
            F.min(F.struct("event_time", "seq", "event_name", "app_version")).alias(
                "first"
            ),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            F.sum("engagement_ms").alias("engagement_ms"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap_micros = micros_between(
        F.lag("ended_at").over(user_window), F.col("first.event_time")
    )
    first_event = F.min("first")
    return (
        buckets.withColumn("after_pause", gap_micros > to_micros(session_timeout))
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            first_event["event_time"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("events").alias("events"),
            sum_or_zero("engagement_ms").alias("engagement_ms"),
            first_event["event_name"].alias("first_event"),
            first_event["app_version"].alias("app_version"),
        )
        .drop("session")
    )


def version_adoption(events: DataFrame) -> DataFrame:
    """Count users by their last app version of each week, and how many switched since their previous active week."""
    latest_version = F.max(F.struct("event_time", "seq", "app_version"))["app_version"]
    previous_version = F.lag("app_version").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    share = safe_divide("users", F.sum("users").over(Window.partitionBy("week_start")))
    return (
        _filter_valid_events(events)
        .where(all_not_null("app_version"))
        .groupBy("user_id", utc_week(F.col("event_time")).alias("week_start"))
        .agg(latest_version.alias("app_version"))
        .withColumn("switched", previous_version != F.col("app_version"))
        .groupBy("week_start", "app_version")
        .agg(
            F.count("*").alias("users"), F.count_if("switched").alias("switched_users")
        )
        .select(
            "week_start", "app_version", "users", share.alias("share"), "switched_users"
        )
    )


def with_device(transactions: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each transaction with the user's city, app version and phone model as of its timestamp."""
    device_history = events.select(
        "user_id",
        "seq",
        F.col("event_time").alias("seen_at"),
        F.col("city_geoip").alias("city"),
        "app_version",
        F.col("device_model").alias("phone_model"),
    )
    return asof_join(
        transactions, device_history, "user_id", "timestamp", "seen_at", tie_break="seq"
    )


def ratings_by_version(
    users: DataFrame, events: DataFrame, low_rating_threshold: float = 2
) -> DataFrame:
    """Aggregate ratings of one to five stars by the app version in use at rating time (null if unknown)."""
    stars = F.col("stars")
    valid_ratings = users.where(
        all_not_null("user_id", "rated_at") & stars.between(1, 5)
    )
    ratings = store(
        valid_ratings.select("user_id", "rated_at", stars).distinct(), "ratings"
    )
    versions = events.select("user_id", "seq", "event_time", "app_version").where(
        all_not_null("app_version")
    )
    versions = lookup(
        versions, ratings.select("user_id").distinct(), "user_id", "left_semi"
    )
    return (
        asof_join(
            ratings, versions, "user_id", "rated_at", "event_time", tie_break="seq"
        )
        .groupBy("app_version")
        .agg(
            F.count("*").alias("ratings"),
            F.count_distinct("user_id").alias("users"),
            F.avg(stars).alias("mean_stars"),
            F.count_if(stars <= low_rating_threshold).alias("low_ratings"),
        )
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    return events.where(all_not_null("user_id", "event_time"))
