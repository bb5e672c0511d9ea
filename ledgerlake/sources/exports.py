"""Definitions of the app's three exports and the fields that jobs read from them.

``raw_transactions`` and ``raw_users`` are change logs: each row is one CREATE, UPDATE or DELETE of a
ledger entry or an account, with the full record as JSON in ``data``. ``raw_analytics`` is a flat
table of app events. A *user* is a shop; it records a *credit* when a customer takes goods on account
and a *debit* when the customer pays.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Generic, NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import cells
from ledgerlake.operators.fields import (
    Cell,
    Field,
    HasDocument,
    Member,
    Reader,
    prevent_filter_pushdown,
    read_fields,
    require_columns,
)
from ledgerlake.operators.normalize import Layout
from ledgerlake.sources import files
from ledgerlake.sources.csv_files import CsvFile, CsvScan, inspect_csv, scan_csv
from ledgerlake.sources.parquet import repartition_if_small

T = TypeVar("T")

# Row positions reserved per batch. Allows about a trillion lines per batch and eight million batches.
POSITIONS_PER_BATCH = 1 << 40


class PerExport(NamedTuple, Generic[T]):
    """Container with one value per export, such as a path or DataFrame."""

    transactions: T
    users: T
    analytics: T


@dataclass(frozen=True)
class Export:
    """Schema, field definitions and readers for one export.

    ``schema`` lists the columns of a full export and ``required`` lists the mandatory ones.
    ``declared`` holds fields by their flattened names, and ``derived`` holds extra fields by the names used in
    reports. The staged table has the declared fields, the derived fields in ``also_staged``, and all other leaf
    fields according to ``layout``. CSV rows without ``position_column`` are numbered by batch, path and line.
    """

    name: str
    schema: str
    required: tuple[str, ...]
    user_column: str
    time_column: str
    declared: Mapping[str, Field]
    derived: Mapping[str, Field] = field(default_factory=dict)
    also_staged: tuple[str, ...] = ()
    layout: Layout = Layout()
    position_column: str | None = None

    @property
    def fields(self) -> dict[str, Field]:
        """All declared and derived fields, by name."""
        return {**self.declared, **self.derived}

    @property
    def staged_fields(self) -> dict[str, Field]:
        """The fields that are always present in the export's staged table."""
        return {name: self.fields[name] for name in (*self.declared, *self.also_staged)}

    @property
    def short_name(self) -> str:
        """The export's directory name in the data lake."""
        return self.name.removeprefix("raw_")

    def staged_path(self, lake_dir: str) -> str:
        """Return the path of the export's staged table under ``lake_dir``."""
        return f"{lake_dir}/staged/{self.short_name}"

    def scan_csv(
        self, spark: SparkSession, csv_files: Sequence[CsvFile], batch_id: int = 0
    ) -> CsvScan:
        """Scan raw rows from inspected CSV files. Raises ``ValueError`` if a file is missing a required column."""
        for file in csv_files:
            if missing := file.lacks(self.required):
                raise ValueError(
                    f"{self.name} lacks required columns: {', '.join(missing)} in {file.uri}"
                )
        return scan_csv(
            spark, csv_files, self.position_column, batch_id * POSITIONS_PER_BATCH
        )

    def load(self, spark: SparkSession, data_dir: str, batch_id: int = 0) -> DataFrame:
        """Load raw rows from ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``."""
        parquet_path, csv_path = (
            f"{data_dir}/{self.name}.{suffix}" for suffix in ("parquet", "csv")
        )
        if not files.exists(spark, parquet_path) and files.exists(spark, csv_path):
            return self.scan_csv(spark, inspect_csv(spark, csv_path), batch_id).rows
        has_json_fields = any(
            isinstance(field_spec, Member) for field_spec in self.fields.values()
        )
        raw_df = spark.read.parquet(parquet_path)
        return repartition_if_small(raw_df) if has_json_fields else raw_df

    def decode(
        self, raw_df: DataFrame, *names: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Parse the named fields (default: all declared fields) from raw rows and append the ``keep`` columns."""
        require_columns(raw_df, self.required, self.name)
        fields = {name: self.fields[name] for name in names or self.declared}
        parsed_columns = [
            name
            for name, field_spec in fields.items()
            if field_spec != Cell(field_spec.source)
        ]
        return prevent_filter_pushdown(
            read_fields(raw_df, fields, keep), parsed_columns
        )

    def read(self, spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
        """Read the named fields from ``data_dir``. If it is a data lake, use the staged table and skip parsing."""
        if not files.exists(spark, self.staged_path(data_dir)):
            return self.decode(self.load(spark, data_dir), *names)
        staged_df = spark.read.parquet(self.staged_path(data_dir))
        return staged_df.select(
            *(self._from_staged(name).alias(name) for name in names or self.declared)
        )

    def _from_staged(self, name: str) -> Column:
        field_spec = self.fields[name]
        column_by_field = {
            spec: column_name for column_name, spec in self.staged_fields.items()
        }
        if field_spec in column_by_field:
            return F.col(column_by_field[field_spec])
        if isinstance(field_spec, Member) and field_spec.read is cells.as_epoch:
            return F.timestamp_seconds(
                column_by_field[replace(field_spec, read=cells.as_whole)]
            )
        raise ValueError(
            f"The field {name} of {self.name} is not staged; run this job on the raw exports."
        )


def _data_member(path: str, reader: Reader = cells.as_text) -> Member:
    return Member("data", tuple(path.split(".")), reader)


_CHANGE_SCHEMA = "document_id string, timestamp string, operation string, data string, export_date string"
_CHANGE_CELLS = {
    "document_id": Cell("document_id"),
    "timestamp": Cell("timestamp", cells.as_time),
    "operation": Cell("operation"),
    "export_date": Cell("export_date", cells.as_day),
}
_DOCUMENT_FIELDS = {
    "data": Cell("data"),
    "has_document": HasDocument("data"),
}

TRANSACTIONS = Export(
    name="raw_transactions",
    schema=_CHANGE_SCHEMA,
    required=("timestamp", "data"),
    user_column="data_user_id",
    time_column="timestamp",
    declared={
        **_CHANGE_CELLS,
        "data_user_id": _data_member("user_id"),
        "data_customer_id": _data_member("customer_id"),
        "data_amount": _data_member("amount", cells.as_float),
        "data_transaction_type": _data_member("transaction_type"),
        "data_entered_at__seconds": _data_member("entered_at._seconds", cells.as_whole),
        "data_note": _data_member("note"),
        "data_payment_method": _data_member("payment.method"),
        "data_payment_fee_amount": _data_member("payment.fee.amount", cells.as_number),
    },
    derived={
        **_DOCUMENT_FIELDS,
        "user_id": _data_member("user_id"),
        "customer_id": _data_member("customer_id"),
        "transaction_type": _data_member("transaction_type"),
        "amount": _data_member("amount", cells.as_money),
        "entered_at": _data_member("entered_at._seconds", cells.as_epoch),
    },
    # Also stage the exact amount: data_amount is a 32-bit float, which rounds 16777217 to 16777216.
    also_staged=("amount",),
)

USERS = Export(
    name="raw_users",
    schema=_CHANGE_SCHEMA,
    required=("timestamp", "data"),
    user_column="user_id",
    time_column="timestamp",
    declared={
        **_CHANGE_CELLS,
        "user_id": _data_member("id"),
        "data_business_name": _data_member("business.name"),
        "data_business_type": _data_member("business.type"),
        "data_referred_by": _data_member("referred_by"),
        "data_rating_stars": _data_member("rating.stars", cells.as_number),
        "data_rating_rated_timestamp__seconds": _data_member(
            "rating.rated_timestamp._seconds", cells.as_whole
        ),
        "data_user_signup_date__seconds": _data_member(
            "user_signup_date._seconds", cells.as_whole
        ),
        "data_user_last_activity__seconds": _data_member(
            "user_last_activity._seconds", cells.as_whole
        ),
    },
    derived={
        **_DOCUMENT_FIELDS,
        "business_name": _data_member("business.name"),
        "business_type": _data_member("business.type"),
        "referred_by": _data_member("referred_by"),
        "stars": _data_member("rating.stars", cells.as_number),
        "rated_at": _data_member("rating.rated_timestamp._seconds", cells.as_epoch),
        "signup_at": _data_member("user_signup_date._seconds", cells.as_epoch),
        "last_activity_at": _data_member("user_last_activity._seconds", cells.as_epoch),
    },
    layout=Layout(
        # Exclude location logs because they are large and contain personal data.
        left_out=("data/location/our_logs", "data/location/past_logs"),
        objects_only=(
            "data/user_signup_date",
            "data/rating/rated_timestamp",
            "data/user_last_activity",
        ),
    ),
)

ANALYTICS = Export(
    name="raw_analytics",
    schema=(
        "seq bigint, user_id string, event_time string, event_name string, device_id string,"
        " device_language string, city_geoip string, app_version string, device_model string,"
        " engagement_ms string, screen_scale string, is_offline string, carrier_code string, export_date string"
    ),
    required=(
        "user_id",
        "device_language",
        "city_geoip",
        "app_version",
        "device_model",
    ),
    user_column="user_id",
    time_column="event_time",
    position_column="seq",
    declared={
        "seq": Cell("seq", cells.as_integer),
        "user_id": Cell("user_id"),
        "event_time": Cell("event_time", cells.as_time),
        "event_name": Cell("event_name"),
        "device_id": Cell("device_id"),
        "device_language": Cell("device_language"),
        "city_geoip": Cell("city_geoip"),
        "app_version": Cell("app_version"),
        "device_model": Cell("device_model"),
        "engagement_ms": Cell("engagement_ms", cells.as_whole),
        "screen_scale": Cell("screen_scale", cells.as_number),
        "is_offline": Cell("is_offline", cells.as_boolean),
        "carrier_code": Cell("carrier_code"),
        "export_date": Cell("export_date", cells.as_day),
    },
)

EXPORTS = PerExport(TRANSACTIONS, USERS, ANALYTICS)
CHANGE_LOGS = (TRANSACTIONS, USERS)


def load_exports(
    spark: SparkSession, data_dir: str, batch_id: int = 0
) -> PerExport[DataFrame]:
    """Load the raw rows of all three exports from ``data_dir``."""
    return PerExport(*(export.load(spark, data_dir, batch_id) for export in EXPORTS))
