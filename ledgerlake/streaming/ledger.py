"""Streaming jobs that maintain ledger totals from transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cells import cell_text
from ledgerlake.functions.dates import utc_day
from ledgerlake.functions.names import all_not_null
from ledgerlake.functions.statistics import sum_or_zero
from ledgerlake.incremental.change_log import ENTRY_FIELDS, CurrentTable
from ledgerlake.operators.joins import union_by_name
from ledgerlake.reports.ledger import CUSTOMER_KEY, customer_balances
from ledgerlake.sources.exports import TRANSACTIONS
from ledgerlake.streaming.job import UpsertJob, cached

_DAILY_VOLUME_KEYS = ("day", "transaction_type")


class DailyVolumeJob(UpsertJob):
    """Maintains the count and total amount of new entries per day and type, deduplicating re-sent rows.

    Each entry's digest is stored. Batches are deduplicated before they are shuffled, and only entries
    with a previously unseen digest are added to the totals.
    """

    def changes(self) -> DataFrame:
        dedup_key = F.array(
            *(cell_text(F.col(name)) for name in ("document_id", "timestamp", "data"))
        )
        created_df = self.inbox.rows(TRANSACTIONS).where(F.col("operation") == "CREATE")
        created_df = created_df.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(dedup_key), 256))
        )
        return (
            TRANSACTIONS.decode(
                created_df,
                "timestamp",
                "has_document",
                "transaction_type",
                "amount",
                keep=["digest"],
            )
            .where(F.col("has_document") & F.col("timestamp").isNotNull())
            .select(
                "digest",
                utc_day(F.col("timestamp")).alias("day"),
                "transaction_type",
                "amount",
            )
        )

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        entries_table = self.table("entries", "digest")
        totals_table = self.table("totals", *_DAILY_VOLUME_KEYS)
        with cached(batch_df.distinct()) as entries_df:
            seen_df = entries_table.read(matching=entries_df.select("digest"))
            entries_table.upsert(
                batch_id,
                (
                    entries_df
                    if seen_df is None
                    else entries_df.join(seen_df, "digest", "left_anti")
                ),
            )
        batch_totals_df = _aggregate_daily_totals(
            entries_table.written_by(batch_id).withColumn("entries", F.lit(1))
        )
        existing_totals_df = totals_table.read(
            matching=batch_totals_df.select(*_DAILY_VOLUME_KEYS)
        )
        totals_table.upsert(
            batch_id,
            (
                batch_totals_df
                if existing_totals_df is None
                else _aggregate_daily_totals(
                    union_by_name([batch_totals_df, existing_totals_df])
                )
            ),
        )

    def result(self) -> DataFrame | None:
        totals_df = self.table("totals", *_DAILY_VOLUME_KEYS).read()
        return (
            None
            if totals_df is None
            else totals_df.withColumn("amount", F.col("amount").cast("double"))
        )


class CustomerBalancesJob(UpsertJob):
    """Maintains each customer's outstanding balance per shop, accounting for updates and deletes.

    Each batch is merged into the current entries table, and its changes are applied to a copy bucketed by
    customer. Balances are then recomputed from that copy for the old and new (shop, customer) pair of
    every changed entry, which also allows a pair's last entry time to decrease.
    """

    def changes(self) -> DataFrame:
        return self.inbox.rows(TRANSACTIONS)

    def apply(self, batch_id: str, batch_df: DataFrame) -> None:
        entries_table = CurrentTable(
            self.spark, f"{self.output_dir}/entries", TRANSACTIONS, ENTRY_FIELDS
        )
        entries_table.merge(batch_id, batch_df)
        changes_df = entries_table.changed_by(batch_id)
        upserts_df = (
            changes_df.where("not deleted")
            .select("document_id", *ENTRY_FIELDS)
            .where(all_not_null(*CUSTOMER_KEY))
        )
        replaced_df = changes_df.select("document_id", "replaced.*").where(
            all_not_null(*CUSTOMER_KEY)
        )
        by_customer_table = self.table(
            "by-customer", *CUSTOMER_KEY, "document_id", located_by=CUSTOMER_KEY
        )
        by_customer_table.upsert(batch_id, upserts_df, cleared=replaced_df)

        affected_keys_df = (
            union_by_name([upserts_df, replaced_df]).select(*CUSTOMER_KEY).distinct()
        )
        balances_df = customer_balances(
            by_customer_table.read(matching=affected_keys_df)
        )
        self.table("balances", *CUSTOMER_KEY).upsert(
            batch_id, balances_df, cleared=affected_keys_df
        )

    def result(self) -> DataFrame | None:
        return self.table("balances", *CUSTOMER_KEY).read()


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    amount = sum_or_zero("amount").cast("decimal(38,2)")
    return df.groupBy(*_DAILY_VOLUME_KEYS).agg(
        F.sum("entries").alias("entries"), amount.alias("amount")
    )
