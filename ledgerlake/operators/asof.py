"""As-of join: match each row to the latest observation for its key at or before its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import column, all_not_null
from ledgerlake.operators.joins import union_by_name
from ledgerlake.operators.ordered import OrderedGroups, last_before


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    left_time_col: str,
    right_time_col: str,
    tie_break: str,
) -> DataFrame:
    """Left join each row of ``left_df`` to the latest ``right_df`` row for its key at or before its timestamp.

    Timestamp ties are resolved by the highest ``tie_break`` (an integer column). Null keys and
    timestamps never match. The inputs are unioned into one timeline per key and the right-side values
    are forward-filled, which avoids a many-to-many join and spreads hot keys across tasks.
    """
    value_cols = [name for name in right_df.columns if name not in (key, tie_break)]
    right_events_df = right_df.where(all_not_null(key, right_time_col)).select(
        column(key).alias("key"),
        column(right_time_col).alias("time"),
        F.lit(False).alias("asks"),
        column(tie_break).alias("tie_break"),
        F.struct(*map(column, value_cols)).alias("observation"),
    )
    left_events_df = left_df.select(
        column(key).alias("key"),
        column(left_time_col).alias("time"),
        F.lit(True).alias("asks"),
        # A unique ID lets rows with the same key and timestamp be split across partitions.
        F.monotonically_increasing_id().alias("tie_break"),
        F.struct("*").alias("row"),
    )
    timeline = OrderedGroups.of(
        union_by_name([right_events_df, left_events_df]),
        ["key"],
        ["time", "asks", "tie_break"],
    )
    filled_df = timeline.scan(latest=last_before(F.col("observation"))).rows
    return filled_df.where("asks").select("row.*", "latest.*")
