"""Dry-run a PostgreSQL load without a server, using the same dialect as Spark's JDBC writer."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.names import column

# Maps the JDBC dialect's type names to their common names, where they differ.
_TYPE_NAMES = {
    "FLOAT4": "real",
    "FLOAT8": "double precision",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


class TargetColumn(NamedTuple):
    """A column definition in the target PostgreSQL table."""

    quoted_name: str
    definition: str


def get_target_columns(df: DataFrame) -> list[TargetColumn]:
    """Return the column definitions of the table that loading ``df`` would create."""
    jvm_sql = df.sparkSession._jvm.org.apache.spark.sql
    dialect = jvm_sql.jdbc.JdbcDialects.get("jdbc:postgresql:")
    get_jdbc_type = jvm_sql.execution.datasources.jdbc.JdbcUtils.getJdbcType
    return [
        TargetColumn(
            dialect.quoteIdentifier(field.name()),
            get_jdbc_type(field.dataType(), dialect).databaseTypeDefinition(),
        )
        for field in df._jdf.schema().fields()
    ]


def build_create_table_sql(df: DataFrame, table: str) -> str:
    """Build the CREATE TABLE statement for ``table`` from the schema of ``df``."""
    columns = ",\n".join(
        f"    {name} {definition}" for name, definition in get_target_columns(df)
    )
    return f"CREATE TABLE {table} (\n{columns}\n);\n"


def get_preload_stats(df: DataFrame) -> DataFrame:
    """Count nulls and strings containing U+0000 (which PostgreSQL rejects) per target column, in a single scan."""
    column_stats = []
    for position, (name, target) in enumerate(
        zip(df.columns, get_target_columns(df)), start=1
    ):
        is_rejected = (
            column(name).contains("\0") if target.definition == "TEXT" else F.lit(False)
        )
        stats = F.struct(
            F.lit(position).alias("position"),
            F.lit(target.quoted_name).alias("quoted_name"),
            F.lit(_TYPE_NAMES.get(target.definition, target.definition.lower())).alias(
                "postgres_type"
            ),
            F.count("*").alias("row_count"),
            F.count_if(column(name).isNull()).alias("null_rows"),
            F.count_if(is_rejected).alias("refused_rows"),
        )
        column_stats.append(stats)
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))
