"""Text handling, word splitting and row keys shared by all corpus operators.

A corpus is a DataFrame with `doc_id` and `text` columns. Operators pass other columns through unchanged, unless an
output column has the same name and overwrites them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    split,
    struct,
    xxhash64,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<id: bigint, hash: bigint>"
MAX_DOC_ID = 2**63 - 1


def text_or_empty(text: str | Column = "text") -> Column:
    return coalesce(text, lit(""))


def split_words(text: str | Column = "text") -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: str | Column = "text") -> Column:
    """Split text on line feeds. Null or empty text yields one empty line."""
    return split(text_or_empty(text), "\n")


def row_key(*extra_columns: str) -> Column:
    """Build a non-null `key` that sorts by `doc_id` (nulls last) and distinguishes different texts with the same id.

    Duplicate rows share a key. The key depends only on the row, so it is deterministic across task retries.
    """
    doc_id = col("doc_id").cast("bigint")
    key = struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, "text", *extra_columns).alias("hash"),
    )
    return key.alias("key")


def join_on_row_key(
    docs: DataFrame, results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join `results`, which must have at most one row per `row_key(*extra_columns)`. Unmatched rows get nulls."""
    result_columns = [name for name in results.columns if name != "key"]
    packed = docs.select(row_key(*extra_columns), pack_row())
    return unpack_row(
        packed.join(results, "key", "left"),
        {name: col(name) for name in result_columns},
    )


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row(packed: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Restore the columns packed by `pack_row` and append `new_columns`, which replace any with the same name."""
    passthrough_columns = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return packed.select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        *(value.alias(name) for name, value in new_columns.items())
    )
