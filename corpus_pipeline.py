"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the document schema; see the
operator docstrings for edge-case handling. `n_chars` is recomputed whenever a stage modifies the text.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from millwright.llm.encoders import tokenizer_path
from millwright.llm.line_dedup import dedup_lines
from millwright.llm.mixing import apply_mix, plan_mix, cyclic_weights
from millwright.llm.packing import tokenize_into_pieces, pack_pieces
from millwright.llm.quality import filter_by_quality
from millwright.llm.queries import PACKING_TOKENIZER, SOURCE_WEIGHTS, read_table
from millwright.llm.similarity import drop_near_duplicates
from millwright.sources.scratch import run_with_scratch_cleanup

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the thresholds validated against the labels."""
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels")).select(
        *DOCUMENT_COLUMNS
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each in its first document. Documents with no lines left are kept with empty text."""
    return (
        dedup_lines(docs)
        .withColumn("n_chars", length("text").cast("bigint"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting one row each time a document is selected."""
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS))).select(
        *DOCUMENT_COLUMNS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token IDs, their checksum and its position in a training sequence."""
    return pack_pieces(
        tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    ).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_with_scratch_cleanup(partial(stage, spark, docs, sf_dir))
    return docs
