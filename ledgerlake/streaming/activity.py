"""Streaming jobs that detect inactive users and ledger entries with no matching app event."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.dates import (
    DAY,
    instant,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket,
)
from ledgerlake.functions.names import all_not_null
from ledgerlake.operators.joins import union_by_name
from ledgerlake.sources.exports import ANALYTICS, TRANSACTIONS
from ledgerlake.streaming.job import UpsertJob, cached

_ENTRY_COLUMNS = ("document_id", "user_id", "timestamp")
_EVENT_COLUMNS = ("user_id", "event_time")
_SLOT_KEYS = ("user_id", "slot")


@dataclass
class DormantSpellsJob(UpsertJob):
    """Tracks periods longer than ``silence`` in which a user made no transactions.

    The state holds each user's activity intervals and the gap after each. Late rows can only extend,
    merge or add intervals, so this is enough to recompute the inactivity periods. An ongoing period is
    measured up to ``closing_time``, or the current time if unset. Rows at or after ``closing_time`` are ignored.
    """

    closing_time: datetime | None = None
    silence: timedelta = timedelta(days=30)

    def changes(self) -> DataFrame:
        df = TRANSACTIONS.decode(
            self.inbox.rows(TRANSACTIONS), "user_id", "timestamp"
        ).dropna()
        return (
            df.where(F.col("timestamp") < instant(self.closing_time))
            if self.closing_time
            else df
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        intervals_table = self.table("stretches", "user_id")
        with cached(
            _aggregate_activity_by_slot(batch_df, "timestamp", self.silence)
        ) as new_df:
            existing_df = intervals_table.read(matching=new_df.select("user_id"))
            intervals_table.upsert(
                batch_id,
                _merge_activity_intervals(
                    (
                        new_df
                        if existing_df is None
                        else union_by_name([new_df, existing_df])
                    ),
                    self.silence,
                ),
            )

    def result(self) -> DataFrame | None:
        intervals_df = self.table("stretches", "user_id").read()
        if intervals_df is None:
            return None
        end_time = (
            instant(self.closing_time) if self.closing_time else F.current_timestamp()
        )
        gap_micros = micros_between(
            F.col("last_seen_at"), F.coalesce("returned_at", end_time)
        )
        silent_days = (
            F.call_function("div", gap_micros, F.lit(to_micros(DAY)))
            .cast("int")
            .alias("silent_days")
        )
        inactivity_df = intervals_df.where(gap_micros > to_micros(self.silence))
        return inactivity_df.select(
            "user_id", "last_seen_at", "returned_at", silent_days
        )


@dataclass
class UnmatchedEntriesJob(UpsertJob):
    """Tracks new entries with no app event from the same user within ``reach`` of their timestamp.

    An unmatched entry is reported immediately and retracted if a matching event arrives later. Only each
    user's first and last event times are stored per time slot of width ``2 * reach``: an entry's window
    spans the end of one slot and the start of the next, so those two times are enough to detect a match.
    """

    reach: timedelta = timedelta(minutes=10)
    exports = (TRANSACTIONS, ANALYTICS)
    columns_read = {ANALYTICS.name: _EVENT_COLUMNS}

    def changes(self) -> DataFrame:
        created_df = self.inbox.rows(TRANSACTIONS).where(F.col("operation") == "CREATE")
        events_df = ANALYTICS.decode(self.inbox.rows(ANALYTICS), *_EVENT_COLUMNS)
        return union_by_name(
            [
                TRANSACTIONS.decode(created_df, *_ENTRY_COLUMNS).dropna(),
                events_df.dropna(),
            ]
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        activity_table = self.table("activity", *_SLOT_KEYS)
        unmatched_table = self.table(
            "unmatched", *_ENTRY_COLUMNS, located_by=["user_id"]
        )
        # Aggregate events by slot and deduplicate entries (whose slot is null) in a single pass.
        with cached(
            _aggregate_activity_by_slot(
                batch_df, "event_time", 2 * self.reach, keys=_ENTRY_COLUMNS
            )
        ) as agg_df:
            slots_df = agg_df.where(all_not_null("slot")).drop(
                "document_id", "timestamp"
            )
            existing_df = activity_table.read(matching=slots_df.select(*_SLOT_KEYS))
            time_bounds = F.min("first_seen_at").alias("first_seen_at"), F.max(
                "last_seen_at"
            ).alias("last_seen_at")
            activity_table.upsert(
                batch_id,
                (
                    slots_df
                    if existing_df is None
                    else union_by_name([slots_df, existing_df])
                    .groupBy(*_SLOT_KEYS)
                    .agg(*time_bounds)
                ),
            )

            entries_df = agg_df.select(*_ENTRY_COLUMNS).dropna()
            new_activity_df = activity_table.written_by(batch_id)
            candidate_activity_df = activity_table.read(
                matching=self._in_slots(entries_df).select(*_SLOT_KEYS)
            )
            reported_df = unmatched_table.read(
                matching=new_activity_df.select("user_id").distinct()
            )
            unmatched_table.upsert(
                batch_id,
                self._join_in_reach(entries_df, candidate_activity_df, "left_anti"),
                cleared=(
                    None
                    if reported_df is None
                    else self._join_in_reach(reported_df, new_activity_df, "left_semi")
                ),
            )

    def result(self) -> DataFrame | None:
        return self.table("unmatched", *_ENTRY_COLUMNS).read()

    def _in_slots(self, entries_df: DataFrame) -> DataFrame:
        bounds = (
            shift_timestamp(F.col("timestamp"), sign * self.reach) for sign in (-1, 1)
        )
        return entries_df.withColumn(
            "slot",
            F.explode(F.array(*(time_bucket(ts, 2 * self.reach) for ts in bounds))),
        )

    def _join_in_reach(
        self, entries_df: DataFrame, activity_df: DataFrame, how: str
    ) -> DataFrame:
        """Range join each slot to windows starting in it or the previous slot, so an entry matches at most two rows."""
        window_start, window_end = (
            shift_timestamp(F.col("timestamp"), sign * self.reach) for sign in (-1, 1)
        )
        opening_slot = F.explode(F.array(F.col("slot") - 1, "slot")).alias(
            "opening_slot"
        )
        slots_df = activity_df.select(
            F.col("user_id").alias("active_user"),
            opening_slot,
            "first_seen_at",
            "last_seen_at",
        )
        same_user = F.col("user_id") == F.col("active_user")
        same_slot = time_bucket(window_start, 2 * self.reach) == F.col("opening_slot")
        overlaps = (F.col("last_seen_at") >= window_start) & (
            F.col("first_seen_at") <= window_end
        )
        return entries_df.join(slots_df, same_user & same_slot & overlaps, how)


def _aggregate_activity_by_slot(
    df: DataFrame,
    time_col: str,
    slot_width: timedelta,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    grouped = df.groupBy(*keys, time_bucket(F.col(time_col), slot_width).alias("slot"))
    return grouped.agg(
        F.min(time_col).alias("first_seen_at"), F.max(time_col).alias("last_seen_at")
    )


def _merge_activity_intervals(intervals_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each user's intervals that overlap or are at most ``max_gap`` apart, and add the next interval's start."""
    window = Window.partitionBy("user_id").orderBy("first_seen_at")
    active_until = F.max("last_seen_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_pause",
            micros_between(active_until, F.col("first_seen_at")) > to_micros(max_gap),
        )
        .withColumn("stretch", F.count_if("after_pause").over(window))
        .groupBy("user_id", "stretch")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .select(
            "user_id",
            "first_seen_at",
            "last_seen_at",
            F.lead("first_seen_at").over(window).alias("returned_at"),
        )
    )
