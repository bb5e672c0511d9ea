"""Multi-table joins and unions, and a skew-resistant lookup join."""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.sources import files
from ledgerlake.sources.parquet import replace_table
from ledgerlake.sources.scratch import new_scratch_path

# Number of most frequent keys to salt. Any key outside the top 1000 holds less than 0.1% of the rows.
HOT_KEYS = 1000
MAX_SALTS = 4096
NARROW_ROWS_PER_TASK = 1_000_000


def join_features(
    dfs: Sequence[DataFrame], key: str = "user_id", how: str = "inner"
) -> DataFrame:
    """Join DataFrames that have one row per ``key``, from left to right. Null keys never match."""
    return reduce(lambda acc, df: acc.join(df, key, how), dfs)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with one row per key, joined to skewed data by broadcast or salting based on its size."""

    rows: DataFrame
    is_small: bool

    @classmethod
    def of(cls, df: DataFrame) -> "LookupTable":
        """Materialize ``df`` and compare its size with the session's broadcast threshold."""
        spark = df.sparkSession
        path = new_scratch_path(spark, "lookup")
        materialized_df = replace_table(df, path)
        threshold = get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
        return cls(materialized_df, files.get_total_bytes(spark, path) <= threshold)

    def named(self, *columns: str) -> "LookupTable":
        """Return a copy with the columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*columns))

    def join_to(self, df: DataFrame, key: str, how: str = "inner") -> DataFrame:
        """Join ``df`` to this table on ``key``; ``how`` is inner, left, left_semi or left_anti.

        A small lookup table is broadcast. Otherwise, one pass over ``df`` finds the hot keys. Their rows
        are salted across tasks, and the matching lookup rows are replicated for each salt.
        """
        if self.is_small:
            return df.join(F.broadcast(self.rows), key, how)

        num_salts = min(get_shuffle_partitions(df.sparkSession) * 4, MAX_SALTS)
        key_counts_df = (
            df.groupBy(F.xxhash64(key).alias("hash"))
            .count()
            .where(F.col("count") > num_salts)
        )
        is_hot_key = F.xxhash64(key).isin(
            [
                row.hash
                for row in key_counts_df.orderBy(F.desc("count"), "hash").take(HOT_KEYS)
            ]
        )
        # Salting by input partition also spreads identical rows, and a retried task gets the same salt.
        salted_df = df.withColumn(
            "_salt", F.when(is_hot_key, F.spark_partition_id() % num_salts).otherwise(0)
        )
        salt_values = F.explode(
            F.sequence(F.lit(0), F.when(is_hot_key, num_salts - 1).otherwise(0))
        )
        return salted_df.join(
            self.rows.withColumn("_salt", salt_values), [key, "_salt"], how
        ).drop("_salt")


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to ``lookup_df``, which has one row per key; see ``LookupTable``."""
    return LookupTable.of(lookup_df).join_to(df, key, how)


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate a task count for ``row_count`` narrow rows that limits output files but uses every core."""
    return max(
        spark.sparkContext.defaultParallelism, 2, row_count // NARROW_ROWS_PER_TASK
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, conf_key: str) -> int:
    """Return a Spark size setting in bytes."""
    conf_value = spark.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
