"""Named queries that run the corpus operators on a data directory with their production settings."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from millwright.llm.documents import text_or_empty, split_words
from millwright.llm.encoders import tokenizer_path
from millwright.llm.line_dedup import dedup_lines
from millwright.llm.mixing import plan_mix, cyclic_weights
from millwright.llm.packing import tokenize_into_pieces, pack_pieces
from millwright.llm.quality import evaluate_quality
from millwright.llm.similarity import find_similarity_groups
from millwright.llm.substring_dedup import dedup_substrings
from millwright.llm.token_counts import count_tokens
from millwright.llm.web_archive import archive_pages, restore_pages
from millwright.sources.scratch import scratch_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sql_statement(name: str) -> str:
    """Load the named query's DuckDB equivalent, a single statement over views of the input tables."""
    return (files("millwright.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the label-derived thresholds for its language."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    return evaluated.select("doc_id", *metric_cols, "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by the group's smallest id."""
    return find_similarity_groups(read_table(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata."""
    folder = scratch_folder(spark)
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    restored = restore_pages(spark, folder, with_html=False)
    return restored.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir), tokenizer_path(PACKING_TOKENIZER)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_mix(read_table(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("repeats")).alias("taken"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds a 512-token context window."""
    counted = count_tokens(
        read_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and a digest of its remaining words."""
    deduped = dedup_substrings(read_table(spark, data_dir)).select(
        "doc_id", "n_removed", split_words().alias("kept")
    )
    n_words = (size("kept") + col("n_removed")).alias("n_words")
    return deduped.select(
        "doc_id", n_words, "n_removed", _kept_sha256(array_join("kept", " "))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and a digest of its remaining text."""
    deduped = dedup_lines(read_table(spark, data_dir))
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", _kept_sha256(text_or_empty())
    )


def _kept_sha256(text: Column) -> Column:
    return sha2(text, 256).alias("kept_sha256")
