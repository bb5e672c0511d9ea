"""Schema inference, column name collision checks and schema drift detection for embedded documents.

Each function takes a DataFrame whose variant column ``document_col`` holds the decoded documents.
"""

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.names import flat_name, json_pointer, all_not_null
from ledgerlake.operators.inference import document_shapes, shape_leaves, widened_type
from ledgerlake.operators.leaves import kind_of
from ledgerlake.sources.scratch import store


def infer_flat_schema(df: DataFrame, document_col: str) -> DataFrame:
    """Return the ``inferred_type`` and document count for each flattened ``name`` with a non-null leaf."""
    leaves_df = shape_leaves(document_shapes(df, document_col)).where(
        F.col("type") != "null"
    )
    # Two paths in one document can flatten to the same name; count the document only once.
    per_shape_df = leaves_df.groupBy(
        "shape", flat_name(document_col, F.col("path")).alias("name")
    ).agg(
        widened_type(F.col("type")).alias("type"), F.max("documents").alias("documents")
    )
    return per_shape_df.groupBy("name").agg(
        widened_type(F.col("type")).alias("inferred_type"),
        F.sum("documents").alias("documents"),
    )


def find_name_collisions(df: DataFrame, document_col: str) -> DataFrame:
    """Return each ``path`` whose ``flat_name`` collides with that of another path, ignoring ASCII case."""
    lowercase_name = F.translate(
        flat_name(document_col, F.col("path")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return (
        shape_leaves(document_shapes(df, document_col))
        .groupBy("path")
        .agg(F.sum("documents").alias("documents"))
        .select(
            json_pointer(F.col("path")).alias("path"),
            lowercase_name.alias("flat_name"),
            "documents",
        )
        .withColumn("paths", F.count("*").over(Window.partitionBy("flat_name")))
        .where(F.col("paths") > 1)
        .drop("paths")
    )


def detect_schema_drift(df: DataFrame, document_col: str) -> DataFrame:
    """Return the (``name``, ``kind``) pairs that ``appeared`` or ``vanished``, per ``source`` and ``month``.

    Each month is compared with the source's most recent prior month that has documents. ``documents`` is
    the number of documents containing the pair, in whichever of the two months has it.
    """
    period_keys = ["source", "month"]
    shapes_df = store(
        document_shapes(df.where(all_not_null("month")), document_col, by=period_keys),
        "shapes",
    )
    field_cols = [
        flat_name(document_col, F.col("path")).alias("name"),
        kind_of(F.col("type")).alias("kind"),
    ]
    field_counts_df = (
        shape_leaves(shapes_df)
        .where(F.col("type") != "null")
        .select(*period_keys, "shape", "documents", *field_cols)
        .distinct()
        .groupBy(*period_keys, "name", "kind")
        .agg(F.sum("documents").alias("documents"))
    )
    next_month = F.lead("month").over(Window.partitionBy("source").orderBy("month"))
    months_df = (
        shapes_df.select(*period_keys).distinct().withColumn("next_month", next_month)
    )

    # Emit each pair as 'appeared' in its month and 'vanished' in the next; both in one month means no change.
    candidate_changes = F.expr(
        "stack(2, month, 'appeared', next_month, 'vanished') as (month, change)"
    )
    return (
        field_counts_df.join(months_df, period_keys)
        .select("source", candidate_changes, "name", "kind", "documents")
        .where(all_not_null("month"))
        .groupBy(*period_keys, "name", "kind")
        .agg(
            F.count("*").alias("claims"),
            F.max("change").alias("change"),
            F.max("documents").alias("documents"),
        )
        .where(F.col("claims") == 1)
        .drop("claims")
    )
