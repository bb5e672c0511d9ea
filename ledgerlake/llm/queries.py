"""Queries that run each operator on a full table with production settings, replacing large outputs with digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.bpe import ByteBpe, round_trip_texts
from ledgerlake.llm.chat import format_chats
from ledgerlake.llm.decontamination import find_contamination
from ledgerlake.llm.html_text import extract_main_text
from ledgerlake.llm.passage_dedup import find_repeated_passages
from ledgerlake.llm.repetition import measure_repetition
from ledgerlake.llm.simhash import find_near_duplicate_groups
from ledgerlake.llm.tasks import to_utf8_bytes
from ledgerlake.llm.token_files import read_token_files, write_token_files
from ledgerlake.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from ledgerlake.llm.url_filter import Rule, classify_urls, find_seeds_by_keyword
from ledgerlake.llm.vocabulary import vocabulary_path
from ledgerlake.sources.parquet import repartition_if_small
from ledgerlake.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.3
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
# Hostname keywords that indicate advertising, gambling, pornography or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``documents`` and the 75% training split of ``labels``."""
    train_labels_df = spark.read.parquet(f"{data_dir}/labels.parquet").where(
        ~_is_held_out()
    )
    return train_toxicity_model(
        _read_table(spark, data_dir, "documents"), train_labels_df
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = score_toxicity(
        _read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, with ``kept`` false if it is too short or too repetitive."""
    metrics_df = measure_repetition(_read_table(spark, data_dir, "documents"))
    word_count = F.col("n_words")
    repeated_word_count = F.col("dup_8gram_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * repeated_word_count > MAX_REPEAT_PERCENT * word_count
    )
    return metrics_df.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines"),
        repeated_word_count.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & ~F.col("too_repetitive")).alias("kept"),
        *("dup_line_chars", "dup_5gram_chars", "dup_10gram_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by its matching rule, falling back to host reputation."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    return classify_urls(
        pages_df, URL_RULES, find_seeds_by_keyword(pages_df, BLOCKED_HOST_WORDS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(_read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matched benchmark items."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(
        _read_table(spark, data_dir, "documents"), benchmark_df
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bytes passage deduplication removes from each document, and a digest of the remainder."""
    num_bytes = F.length(to_utf8_bytes("text")).cast("bigint")
    return find_repeated_passages(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to a scratch directory, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_files(docs, vocabulary_path(TOKENIZER_FILE, tokenizer_dir), output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    bpe = ByteBpe.load(vocabulary_path(RANKS_FILE, tokenizer_dir))
    return round_trip_texts(_read_table(spark, data_dir, "documents"), bpe).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it as ChatML."""
    return format_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_if_small(spark.read.parquet(f"{data_dir}/{table_name}.parquet"))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
