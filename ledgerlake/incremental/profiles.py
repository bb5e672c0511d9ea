"""Update user profiles incrementally from deliveries, and detect profile changes."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.incremental.deliveries import is_exported_before
from ledgerlake.operators.joins import join_features, union_by_name
from ledgerlake.operators.summaries import PartialAggregate, merge
from ledgerlake.plans.profile import (
    PROFILE_AGGREGATES,
    build_partial_summaries,
    profile_from_summaries,
    decode_profile_inputs,
)
from ledgerlake.sources.exports import PerExport
from ledgerlake.sources.scratch import store
from ledgerlake.sources.upsert_table import UpsertTable

RATING_TOLERANCE = 1e-9

_STORED_PARTS = (
    *PROFILE_AGGREGATES,
    PartialAggregate("last_delivery", "max", "last_delivery"),
)


class ProfileStore:
    """Persisted user profiles and the per-user summaries used to update them incrementally.

    Earlier deliveries are never reread: the summaries retain their aggregates, including for users
    who do not yet qualify for a profile.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.summaries = UpsertTable(spark, f"{path}/summaries", ["user_id"])
        self.profiles = UpsertTable(spark, f"{path}/profiles", ["user_id"])

    def apply(
        self, delivery_number: int, raw_dfs: PerExport[DataFrame], run_time: datetime
    ) -> None:
        """Upsert the users affected by a delivery, advancing their ``last_delivery`` to at least ``delivery_number``.

        Both tables track applied deliveries, so an interrupted run resumes with the table not yet updated.
        """
        delivery_id = str(delivery_number)
        if self.profiles.has(delivery_id):
            return
        is_resumed = self.summaries.has(delivery_id)
        if not is_resumed:
            partials_df = build_partial_summaries(
                decode_profile_inputs(raw_dfs)
            ).withColumn("last_delivery", F.lit(delivery_number))
            if self.summaries.read() is not None:
                partials_df = store(partials_df, "delivery")
                partials_df = union_by_name(
                    [
                        partials_df,
                        self.summaries.read(matching=partials_df.select("user_id")),
                    ]
                )
            self.summaries.upsert(
                delivery_id, merge(partials_df, ["user_id"], _STORED_PARTS)
            )

        affected_df = self.summaries.written_by(delivery_id)
        if is_resumed:
            affected_df = self.summaries.read(matching=affected_df.select("user_id"))
        self.profiles.upsert(
            delivery_id,
            profile_from_summaries(affected_df, run_time, keep=["last_delivery"]),
        )

    def read(self) -> DataFrame | None:
        """Read the stored profiles. Each user's day counts are as of the last delivery that affected that user."""
        return self.profiles.read()

    def as_of(self, run_time: datetime) -> DataFrame:
        """Rebuild all profiles from the summaries alone, with day counts as of ``run_time``."""
        return profile_from_summaries(
            self.summaries.read(), run_time, keep=["last_delivery"]
        )


def get_changed_profiles(
    staged_dfs: PerExport[DataFrame], last_run: date, run_time: datetime
) -> DataFrame:
    """Return the profiles ``added`` or ``changed`` by rows that were not exported before ``last_run``.

    Compares transaction count, last activity and rating. The old and new profiles are built from a single
    scan that aggregates each user's old and new rows separately.
    """
    compared_columns = ("no_of_transactions", "user_last_activity", "rating")
    flagged_dfs = PerExport(
        *(
            df.withColumn("is_old", is_exported_before(F.col("export_date"), last_run))
            for df in staged_dfs
        )
    )
    partials_df = store(
        build_partial_summaries(flagged_dfs, by=["is_old"]), "summaries"
    )

    def build_snapshot(prefix: str, summaries_df: DataFrame) -> DataFrame:
        profile_df = profile_from_summaries(
            merge(summaries_df, ["user_id"], PROFILE_AGGREGATES), run_time
        )
        return profile_df.select(
            "user_id",
            *(F.col(name).alias(f"{prefix}_{name}") for name in compared_columns),
        )

    def values_match(name: str) -> Column:
        return F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))

    is_rating_close = F.coalesce(
        F.abs(F.col("old_rating") - F.col("new_rating")) <= RATING_TOLERANCE,
        values_match("rating"),
    )
    is_unchanged = (
        values_match("no_of_transactions")
        & values_match("user_last_activity")
        & is_rating_close
    )
    change_type = F.when(F.col("old_no_of_transactions").isNull(), "added").otherwise(
        "changed"
    )
    return (
        join_features(
            [
                build_snapshot("new", partials_df),
                build_snapshot("old", partials_df.where("is_old")),
            ],
            how="left",
        )
        .where(~is_unchanged)
        .select(
            "user_id",
            change_type.alias("change"),
            *(
                f"{prefix}_{name}"
                for name in compared_columns
                for prefix in ("old", "new")
            ),
        )
    )
