"""Streaming jobs that maintain per-user tables. Aggregation state is one fixed-width summary per user."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ledgerlake.incremental.change_log import ACCOUNT_FIELDS, CurrentTable
from ledgerlake.operators.joins import union_by_name
from ledgerlake.operators.summaries import merge
from ledgerlake.plans import profile
from ledgerlake.plans.features import transaction_features
from ledgerlake.sources.exports import (
    ANALYTICS,
    EXPORTS,
    TRANSACTIONS,
    USERS,
    PerExport,
)
from ledgerlake.streaming.job import AggregateJob, UpsertJob, cached


class TransactionFeaturesJob(AggregateJob):
    """Maintains the nine transaction features for each user with at least one credit and one debit."""

    keys = ("user_id",)

    def changes(self) -> DataFrame:
        raw_df = self.inbox.rows(TRANSACTIONS)
        return transaction_features(
            TRANSACTIONS.decode(raw_df, *profile.PROFILE_INPUTS.transactions)
        )


@dataclass
class ProfileJob(UpsertJob):
    """Maintains full user profiles, as of ``run_time``, from all three exports.

    The streams feed a single aggregation and are never joined, so none blocks another. Each batch is
    pre-aggregated and merged into the stored summaries of its users, whose profiles are then upserted.
    """

    run_time: datetime
    exports = EXPORTS
    columns_read = {ANALYTICS.name: profile.PROFILE_INPUTS.analytics}
    keys = ("user_id",)

    def changes(self) -> DataFrame:
        raw_streams = PerExport(*(self.inbox.rows(export) for export in EXPORTS))
        return profile.build_partial_summaries(
            profile.decode_profile_inputs(raw_streams)
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        summaries_table = self.table("summaries", *self.keys)
        with cached(profile.condensed(batch_df)) as new_df:
            existing_df = summaries_table.read(matching=new_df.select(*self.keys))
            partials_df = (
                new_df if existing_df is None else union_by_name([new_df, existing_df])
            )
            summaries_table.upsert(
                batch_id, merge(partials_df, self.keys, profile.PROFILE_AGGREGATES)
            )
        updated_profiles_df = profile.profile_from_summaries(
            summaries_table.written_by(batch_id), self.run_time
        )
        self.table("table", *self.keys).upsert(batch_id, updated_profiles_df)

    def result(self) -> DataFrame | None:
        return self.table("table", *self.keys).read()


class CurrentUsersJob(UpsertJob):
    """Maintains one row per non-deleted account, reflecting its latest change."""

    exports = (USERS,)

    def changes(self) -> DataFrame:
        return self.inbox.rows(USERS)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        self._accounts.merge(batch_id, batch_df)

    def result(self) -> DataFrame | None:
        accounts_df = self._accounts.read()
        return (
            None
            if accounts_df is None
            else accounts_df.withColumnRenamed("document_id", "user_id")
        )

    @property
    def _accounts(self) -> CurrentTable:
        return CurrentTable(
            self.spark, f"{self.output_dir}/accounts", USERS, ACCOUNT_FIELDS
        )
