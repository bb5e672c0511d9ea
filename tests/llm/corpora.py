"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score restored n_words kept spans ids offsets decoded fingerprint row_key rank start count host path rule "
    "verdict n_hit item_ids part turns leader _salt".split()
)


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate a string of random words, some containing non-ASCII letters."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=num_words)
    return " ".join(
        "".join("taéiknosuß"[int(digit)] for digit in str(word_id + 10))
        for word_id in word_ids
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, ties, duplicates and unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (None, generate_text(1, 60)),
        (None, None),
        (4, generate_text(2, 60)),
        (4, generate_text(2, 60)),
        (5, generate_text(3, 60)),
        (5, generate_text(4, 60)),
        (6, generate_text(2, 60)),
        (-7, "x"),
        (8, generate_text(5, 130_000)),
        (9, "z" * 30_000),
        (10, "ÀB\0c\x85d\xa0e\u2003f 🙂 汉字 İı <|endoftext|> it's  \n\n 12.5%"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with operator columns, plus one with a dot in its name."""
    return df.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def read_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples, without using Spark."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
