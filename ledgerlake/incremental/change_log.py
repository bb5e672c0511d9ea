"""Derive the current state of records from change data capture (CDC) logs.

For each ``document_id``, the change with the latest timestamp wins; unparseable timestamps sort as oldest.
Ties are broken in favour of deletes, then by the greatest document text. Arrival order is ignored,
so duplicate, out-of-order and replayed rows yield the same result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.names import all_not_null
from ledgerlake.operators.fields import (
    Cell,
    Member,
    prevent_filter_pushdown,
    read_fields,
)
from ledgerlake.operators.joins import lookup, union_by_name
from ledgerlake.operators.ordered import (
    OrderedGroups,
    last_before,
    next_value,
    sum_before,
)
from ledgerlake.sources import files
from ledgerlake.sources.exports import USERS, Export
from ledgerlake.sources.scratch import store
from ledgerlake.sources.upsert_table import UpsertTable

ENTRY_FIELDS = ("user_id", "customer_id", "transaction_type", "amount", "entered_at")
ACCOUNT_FIELDS = (
    "business_name",
    "business_type",
    "referred_by",
    "stars",
    "signup_at",
    "last_activity_at",
)

_CHANGE_COLUMNS = ("document_id", "timestamp", "operation")
_PRECEDENCE_COLUMNS = ("updated_at", "deleted", "data")


def is_deletion() -> Column:
    """Return a null-safe predicate that checks whether ``operation`` is exactly DELETE."""
    return F.col("operation").eqNullSafe("DELETE")


def deduplicate_changes(export: Export, raw_df: DataFrame) -> DataFrame:
    """Deduplicate changes, adding each one's occurrence count (``copies``) and earliest export date."""
    dedup_keys = ["document_id", "timestamp", "operation", "data"]
    fields = {
        **{name: Cell(name) for name in dedup_keys},
        "export_date": export.declared["export_date"],
    }
    return (
        read_fields(raw_df, fields)
        .groupBy(*dedup_keys)
        .agg(
            F.count("*").alias("copies"),
            F.min("export_date").alias("first_export_date"),
        )
    )


def get_current_records(
    export: Export, raw_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return ``document_id``, ``updated_at`` and ``fields`` for each non-deleted record in the full change log.

    Only the typed fields are shuffled. Document text is compared only for the few records whose latest changes
    are tied and differ in those fields.
    """
    change_struct = F.struct("updated_at", "deleted", "digest", *fields)
    inverted_digest_struct = F.struct(
        "updated_at", "deleted", F.bitwise_not("digest").alias("rival")
    )
    changes_df = _decode_changes(export, raw_df)
    latest_df = (
        _with_decoded_fields(export, changes_df, fields)
        .withColumn("digest", F.xxhash64(*fields, *(F.isnull(name) for name in fields)))
        .groupBy("document_id")
        .agg(
            F.max(change_struct).alias("one"),
            F.max(inverted_digest_struct).alias("other"),
        )
        .where("not one.deleted")
    )
    is_tied = F.col("one.digest") != F.bitwise_not("other.rival")
    latest_df = store(
        latest_df.select("document_id", "one.*", is_tied.alias("is_tied")), "latest"
    )
    tied_df = lookup(
        changes_df,
        latest_df.where("is_tied").select("document_id"),
        "document_id",
        "left_semi",
    )
    resolved_dfs = [
        latest_df.where("not is_tied"),
        _with_decoded_fields(export, _get_latest_changes(tied_df), fields),
    ]
    return union_by_name(
        df.select("document_id", "updated_at", *fields) for df in resolved_dfs
    )


def read_current_records(
    spark: SparkSession, export: Export, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Read current records from the staged table in ``data_dir``, or fall back to the raw export.

    Unlike the input to ``get_current_records``, staged tables have no document text. Ties between updates with the
    same timestamp are instead broken by the greatest field values, compared in the export's declaration order.
    """
    if not files.exists(spark, export.staged_path(data_dir)):
        return get_current_records(export, export.load(spark, data_dir), fields)
    payload_columns = [
        name for name, field in export.derived.items() if isinstance(field, Member)
    ]
    changes_df = _select_change_columns(
        export.read(spark, data_dir, *_CHANGE_COLUMNS, *payload_columns),
        payload_columns,
    )
    latest_df = _get_latest_changes(
        changes_df, ["updated_at", "deleted", *payload_columns]
    )
    return latest_df.where("not deleted").select("document_id", "updated_at", *fields)


class CurrentTable:
    """A persisted equivalent of ``get_current_records``, updated incrementally one delivery at a time.

    Deleted records are kept as hidden tombstones so that a late-arriving older change cannot restore them.
    """

    def __init__(
        self, spark: SparkSession, path: str, export: Export, fields: Sequence[str]
    ):
        self.export = export
        self.fields = fields
        self.table = UpsertTable(spark, path, ["document_id"])

    def merge(self, delivery_id: str, raw_df: DataFrame) -> None:
        """Apply a delivery's inserts, updates and deletes. Already applied deliveries are skipped."""
        if self.table.has(delivery_id):
            return
        latest_df = _with_decoded_fields(
            self.export,
            _get_latest_changes(_decode_changes(self.export, raw_df)),
            self.fields,
        )
        stored_df = self.table.read(
            matching=self.export.decode(raw_df, "document_id").distinct()
        )
        values = F.struct(*self.fields)
        precedence = F.struct(*_PRECEDENCE_COLUMNS)
        if stored_df is None:
            upserts_df = latest_df.withColumn("replaced", F.when(F.lit(False), values))
        else:
            existing_df = stored_df.select(
                "document_id", precedence.alias("to_beat"), values.alias("replaced")
            )
            should_upsert = F.col("to_beat").isNull() | (precedence > F.col("to_beat"))
            upserts_df = (
                latest_df.join(existing_df, "document_id", "left")
                .where(should_upsert)
                .drop("to_beat")
            )
        self.table.upsert(delivery_id, upserts_df)

    def changed_by(self, delivery_id: str) -> DataFrame:
        """Return the records a delivery changed, including ``deleted`` ones, with prior values in ``replaced``."""
        return self.table.written_by(delivery_id).drop("data")

    def read(self, matching: DataFrame | None = None) -> DataFrame | None:
        """Return the non-deleted records; see ``UpsertTable.read``."""
        stored_df = self.table.read(matching)
        return (
            None
            if stored_df is None
            else stored_df.where("not deleted").select(
                "document_id", "updated_at", *self.fields
            )
        )


def build_account_history(
    raw_users_df: DataFrame, tracked: Sequence[str] = ("business_type", "stars")
) -> DataFrame:
    """Build an SCD Type 2 account history, with one numbered ``version`` per period of unchanged ``tracked`` fields.

    A delete closes the current version without opening a new one; ``valid_to`` is null for an open version.
    Changes with an unparseable timestamp, and non-deletes with a malformed document, are ignored.
    """
    changes_df = _decode_changes(USERS, raw_users_df).where(all_not_null("updated_at"))
    valid_df = _with_decoded_fields(
        USERS, changes_df, ["has_document", *tracked]
    ).where("deleted or has_document")
    # Null out a delete's values so they do not affect change detection; struct comparison treats nulls as equal.
    state = F.struct(
        "deleted",
        *(F.when(~F.col("deleted"), F.col(name)).alias(name) for name in tracked),
    )
    states_df = valid_df.groupBy(
        F.col("document_id").alias("user_id"), F.col("updated_at").alias("valid_from")
    ).agg(F.max_by(state, F.struct("deleted", "data")).alias("state"))
    periods = (
        OrderedGroups.of(states_df, ["user_id"], ["valid_from"])
        .scan(previous=last_before(F.col("state")))
        .where(~F.col("state").eqNullSafe(F.col("previous")))
        .scan(
            valid_to=next_value(F.col("valid_from")),
            earlier=sum_before((~F.col("state.deleted")).cast("int")),
        )
    )
    return periods.rows.where("not state.deleted").select(
        "user_id",
        (F.col("earlier") + 1).alias("version"),
        *(f"state.{name}" for name in tracked),
        "valid_from",
        "valid_to",
    )


def _decode_changes(export: Export, raw_df: DataFrame) -> DataFrame:
    return _select_change_columns(
        export.decode(raw_df, *_CHANGE_COLUMNS, "data"), ["data"]
    )


def _select_change_columns(df: DataFrame, payload_columns: Sequence[str]) -> DataFrame:
    updated_at = F.col("timestamp").alias("updated_at")
    deleted = is_deletion().alias("deleted")
    return df.where(all_not_null("document_id")).select(
        "document_id", updated_at, deleted, *payload_columns
    )


def _get_latest_changes(
    changes_df: DataFrame, precedence_columns: Sequence[str] = _PRECEDENCE_COLUMNS
) -> DataFrame:
    latest_df = changes_df.groupBy("document_id").agg(
        F.max(F.struct(*precedence_columns)).alias("change")
    )
    return latest_df.select("document_id", "change.*")


def _with_decoded_fields(
    export: Export, changes_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    decoded_df = read_fields(
        changes_df,
        {name: export.derived[name] for name in fields},
        keep=changes_df.columns,
    )
    return prevent_filter_pushdown(decoded_df, fields).select(
        *changes_df.columns, *fields
    )
