"""Stage transactions in monthly partitions from deliveries that may contain late-arriving rows.

Each delivery writes its own subpartition in every month it affects. Adding a delivery therefore
never rewrites existing rows, and replaying it overwrites only its own files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_day
from ledgerlake.plans.extract import declared_rows
from ledgerlake.sources.exports import TRANSACTIONS
from ledgerlake.sources.parquet import overwrite_partitions

UNKNOWN_MONTH = "unknown"


def stage_delivery(raw_df: DataFrame, path: str, delivery_id: str) -> None:
    """Stage raw transactions under ``month=YYYY-MM/delivery=<delivery_id>``."""
    month = F.coalesce(
        F.substring(utc_day(F.col("timestamp")).cast("string"), 1, 7),
        F.lit(UNKNOWN_MONTH),
    )
    staged_df = declared_rows(TRANSACTIONS, raw_df).withColumns(
        {"month": month, "delivery": F.lit(delivery_id)}
    )
    overwrite_partitions(staged_df, path, ["month", "delivery"])


def read_month_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged table, with the ``month`` and ``delivery`` partition columns as strings."""
    empty_df = spark.range(0).select(
        *(F.lit("").alias(name) for name in TRANSACTIONS.required)
    )
    schema = (
        declared_rows(TRANSACTIONS, empty_df)
        .withColumns({"month": F.lit(""), "delivery": F.lit("")})
        .schema
    )
    return spark.read.schema(schema).parquet(path)


def summarize_delivery_impact(staged_df: DataFrame, delivery_id: str) -> DataFrame:
    """Return each month's row count excluding and including a delivery, and whether the delivery affected it."""
    is_in_delivery = F.col("delivery") == delivery_id
    return staged_df.groupBy("month").agg(
        F.count_if(~is_in_delivery).alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.bool_or(is_in_delivery).alias("touched"),
    )
