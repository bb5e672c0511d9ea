"""From raw documents to token ids: drop toxic texts, near duplicates, repeated passages and benchmark leaks.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents``, ``labels`` and ``benchmark``.
All stages but the last preserve their input columns, including extra ones, and update ``n_chars`` when they remove
text. Texts of any length are processed without truncation, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import ByteBpe, encode_texts
from ledgerlake.llm.decontamination import decontaminate
from ledgerlake.llm.passage_dedup import remove_repeated_passages
from ledgerlake.llm.queries import RANKS_FILE, TOXICITY_THRESHOLD, toxicity_model
from ledgerlake.llm.simhash import SimHash, drop_near_duplicates
from ledgerlake.llm.tasks import freeing_shuffles
from ledgerlake.llm.toxicity import drop_toxic
from ledgerlake.llm.vocabulary import vocabulary_path
from ledgerlake.session import build_session
from ledgerlake.sources.parquet import repartition_if_small
from ledgerlake.sources.scratch import materialize_result


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model trained on ``sf_dir``. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id per group (nulls last). Null and blank texts form one group."""
    return drop_near_duplicates(docs, SimHash(shingle_words=3, max_distance=2))


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of passages of at least 100 bytes and drop documents left blank. Null texts are kept."""
    return remove_repeated_passages(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Null and empty texts are kept."""
    return decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row losslessly and return ``doc_id``, ``ids`` and ``n_tokens``. A null text has no ids."""
    encoded_df = encode_texts(docs, ByteBpe.load(vocabulary_path(RANKS_FILE)))
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens")
    )


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_passages),
    ("byte_level_bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``.

    Each stage's result is materialized in the shared scratch folder; its other tables and shuffle files are then freed.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize_result(
                spark, partial(stage, spark, repartition_if_small(docs), sf_dir), name
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new Parquet table for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
