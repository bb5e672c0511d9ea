"""Split an export into deliveries by export date."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.cells import as_day


def is_exported_before(export_date: Column, cutoff: date) -> Column:
    """Return whether a row was exported before ``cutoff``; false if its export date is missing or invalid."""
    return F.coalesce(export_date < F.lit(cutoff), F.lit(False))


def split_deliveries(raw_df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Split rows into disjoint export date ranges at ``cutoffs``. Rows without a valid date go in the last range."""
    export_date = F.coalesce(as_day(F.col("export_date")), F.lit(cutoffs[-1]))
    start_filters = [F.lit(True), *(export_date >= F.lit(cutoff) for cutoff in cutoffs)]
    end_filters = [*(export_date < F.lit(cutoff) for cutoff in cutoffs), F.lit(True)]
    return [raw_df.where(start & end) for start, end in zip(start_filters, end_filters)]
