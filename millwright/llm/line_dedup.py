"""Cross-document line deduplication, for removing boilerplate such as menus, notices and licences."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    get,
    length,
    lit,
    lower,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    translate,
    unhex,
    when,
)

from millwright.functions.arrays import let
from millwright.llm.documents import WHITESPACE, join_on_row_key, split_lines, row_key
from millwright.llm.line_index import LineIndex
from millwright.operators.partitions import shuffle_partitions
from millwright.sources.scratch import (
    materialize,
    run_with_scratch_cleanup,
    scratch_folder,
)

MIN_LENGTH = 10


def dedup_lines(
    docs: DataFrame, min_length: int = MIN_LENGTH, batches: int = 4
) -> DataFrame:
    """Keep each line only in the lowest `doc_id` that contains it. Adds `n_lines`, `n_dropped` and `dropped_lines`.

    Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than
    `min_length` are always kept, as are duplicates within the owning document. The corpus is loaded into a new
    `LineIndex` in batches of ascending ids; the number of `batches` does not affect the result.

    Null or empty text counts as one empty line and is left unchanged, and long texts are never truncated. Rows that
    share an id are one document, so duplicate rows get the same result. Rows with a null id are one document that
    sorts last. Other columns pass through, and empty input gives empty output.
    """
    spark = docs.sparkSession

    def find_duplicates() -> DataFrame:
        hashed_lines = materialize(_hash_lines(docs, min_length))
        index = LineIndex(spark, scratch_folder(spark), shuffle_partitions(spark))
        runs = [
            index.add(batch_id, batch)
            for batch_id, batch in enumerate(
                _split_into_ordered_batches(hashed_lines, batches)
            )
        ]
        return _find_duplicate_lines(hashed_lines, reduce(DataFrame.union, runs))

    return _drop_lines(docs, run_with_scratch_cleanup(find_duplicates))


def dedup_batch(
    docs: DataFrame, batch_id: int, index: LineIndex, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Deduplicate one `foreachBatch` micro-batch like `dedup_lines`, also dropping lines seen in earlier batches."""
    hashed_lines = materialize(_hash_lines(docs, min_length))
    return _drop_lines(
        docs, _find_duplicate_lines(hashed_lines, index.add(batch_id, hashed_lines))
    )


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    numbered_lines = docs.select(
        row_key(), "doc_id", split_lines().alias("lines")
    ).select("key", "doc_id", posexplode("lines").alias("line_number", "line"))
    line = col("line")
    # `translate` is slow, so use `lower` for ASCII-only lines, where the two are equivalent.
    is_ascii = octet_length(line) == length(line)
    lowercased = when(is_ascii, lower(line)).otherwise(
        translate(line, ascii_uppercase, ascii_lowercase)
    )
    return (
        numbered_lines.withColumn("line", btrim(line, lit(WHITESPACE)))
        .filter(length(line) >= min_length)
        .select(
            "key", "doc_id", "line_number", unhex(md5(lowercased)).alias("line_hash")
        )
    )


def _split_into_ordered_batches(
    hashed_lines: DataFrame, batches: int
) -> list[DataFrame]:
    fractions = [i / batches for i in range(1, batches + 1)]
    quantiles = (
        hashed_lines.agg(percentile_approx("key.id", fractions)).first()[0] or []
    )
    boundaries = sorted(set(quantiles[:-1]))
    after_boundary = [
        lit(True),
        *(col("key.id") > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        hashed_lines.filter(after_start & ~after_end)
        for after_start, after_end in zip(after_boundary, after_boundary[1:])
    ]


def _find_duplicate_lines(hashed_lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return the line numbers to drop per row. Including `doc_id` in the join key avoids skew from frequent lines."""
    owned_lines = owners.select(col("line_hash").alias("owned_hash"), "owner")
    is_owner = (col("line_hash") == col("owned_hash")) & col("doc_id").eqNullSafe(
        col("owner")
    )
    duplicates = hashed_lines.join(owned_lines, is_owner, "left_anti")
    return duplicates.groupBy("key").agg(
        sort_array(collect_set("line_number")).alias("dropped_lines")
    )


def _drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    dropped = coalesce("dropped_lines", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")

    return join_on_row_key(docs, duplicates).withColumns(
        {
            "text": when(size(dropped) > 0, let(split_lines(), rebuild_text)).otherwise(
                col("text")
            ),
            "dropped_lines": dropped,
            "n_lines": size(split_lines()).cast("bigint"),
            "n_dropped": size(dropped).cast("bigint"),
        }
    )
