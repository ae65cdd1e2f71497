"""Multi-pattern substring search using equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    substring,
)

from millwright.operators.joins import lookup_join
from millwright.operators.partitions import spread

ANCHOR_LENGTH = 12
CHUNK_LENGTH = 256


def find_phrases(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Find every exact occurrence of each non-empty `phrase` at any position in each `text`.

    The result has the remaining columns of both inputs and `next_character`, which is empty at the end of the text.

    Each text position is first joined on its next few characters to the distinct (prefix, length) pairs of the
    phrases, and the resulting candidates are joined on the full phrase. The cost is therefore linear in the text size,
    regardless of how many phrases there are or how many share a prefix. Frequent prefixes and phrases are salted.
    """
    min_length, max_length = phrases.agg(
        F.min(length("phrase")), F.max(length("phrase"))
    ).first()
    anchor_length = min(min_length or 1, ANCHOR_LENGTH)
    lookahead = (max_length or 1) + 1
    other_cols = [name for name in texts.columns if name != "text"]

    # Indexing into a UTF-8 string scans from the start, so split long texts into overlapping chunks first.
    chunk_pattern = rf"(?s)(?=(.{{1,{CHUNK_LENGTH + lookahead}}})).{{1,{CHUNK_LENGTH}}}"
    chunks = texts.select(
        *other_cols,
        explode(regexp_extract_all("text", lit(chunk_pattern))).alias("_chunk"),
    )
    last_start = least(length("_chunk") - (min_length or 1) + 1, lit(CHUNK_LENGTH))
    positions = (
        chunks.filter(last_start >= 1)
        .transform(spread, *other_cols, "_chunk")
        .withColumn("_start", explode(sequence(lit(1), last_start)))
        .withColumn("_origin", F.hash(*other_cols, "_start"))
        .select(
            *other_cols,
            "_origin",
            substring("_chunk", col("_start"), lookahead).alias("_rest"),
        )
        .withColumn("_anchor", substring("_rest", 1, anchor_length))
    )
    prefixes = phrases.select(
        substring("phrase", 1, anchor_length).alias("_anchor"),
        length("phrase").alias("_length"),
    ).distinct()
    candidates = (
        lookup_join(positions, prefixes, "_anchor", spread_by="_origin")
        .filter(col("_length") <= length("_rest"))
        .select(
            *other_cols,
            "_origin",
            substring("_rest", 1, col("_length")).alias("phrase"),
            substring("_rest", col("_length") + 1, 1).alias("next_character"),
        )
    )
    return lookup_join(candidates, phrases, "phrase", spread_by="_origin").drop(
        "_origin"
    )
