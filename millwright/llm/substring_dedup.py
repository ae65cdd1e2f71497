"""Remove long passages that occur earlier in the corpus, using prefix-partitioned suffix trees.

Suffixes with a common word prefix form a subtree that can be built independently. Each prefix is extended until its
suffixes fit in memory, so frequent prefixes grow longer than rare ones (Mansour et al., 2011). The deep internal nodes
of each subtree correspond to repeats. Subtrees compare the actual words, so text is never removed based on a hash
match alone.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    get,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from millwright.functions.arrays import let
from millwright.llm.documents import KEY_TYPE, WORD_PATTERN, join_on_row_key
from millwright.llm.suffix_tree import longest_earlier_matches
from millwright.llm.suffixes import extract_candidate_suffixes
from millwright.operators.joins import lookup_join
from millwright.operators.partitions import shuffle_partitions, spread
from millwright.sources.scratch import materialize, run_with_scratch_cleanup

DEFAULT_WINDOW_WIDTH = 20
SUBTREE_BYTES = 16 << 20
# Memory overhead per leaf, excluding its text.
LEAF_BYTES = 200


def find_repeated_passages(
    docs: DataFrame,
    width: int = DEFAULT_WINDOW_WIDTH,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Find the maximal spans covered by `width`-word windows that also occur at an earlier position in the corpus.

    Each span has its document's `key` and zero-based word offsets `start` (inclusive) and `end` (exclusive).
    """

    def compute_passages() -> DataFrame:
        suffixes = materialize(extract_candidate_suffixes(docs, width))
        leaves = materialize(_first_occurrences(suffixes))
        subtrees, overflow_leaves = _partition_leaves(leaves, width, subtree_bytes)
        match_dfs = [
            _later_occurrences(suffixes, leaves),
            _tree_matches(subtrees, width),
        ]
        if overflow_leaves is not None:
            windows = _split_into_windows(overflow_leaves, width)
            match_dfs.append(_later_occurrences(windows, _first_occurrences(windows)))
        return _merge_intervals(reduce(DataFrame.unionByName, match_dfs))

    return run_with_scratch_cleanup(compute_passages)


def dedup_substrings(
    docs: DataFrame,
    width: int = DEFAULT_WINDOW_WIDTH,
    subtree_bytes: int = SUBTREE_BYTES,
) -> DataFrame:
    """Remove repeated passages from `text`, adding their spans as `removed` and their word count as `n_removed`.

    Passages come from `find_repeated_passages` on the unmodified input. Occurrences are ordered by `doc_id`, then by
    position in the text. Retained words keep their leading whitespace. Null, empty and short texts are unchanged, and
    long texts are processed in full. Null ids sort last, different texts with the same id are ordered by hash, and
    duplicate rows are treated as one document with the same result. Other columns pass through, and empty input
    produces empty output.
    """
    span_struct = struct("start", "end")
    spans_by_doc = (
        find_repeated_passages(docs, width, subtree_bytes)
        .groupBy("key")
        .agg(sort_array(collect_list(span_struct)).alias("removed"))
    )
    removed = coalesce("removed", array().cast("array<struct<start: int, end: int>>"))

    def remove_spans(spaced_words: Column) -> Column:
        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], size(spaced_words))
        retained_ranges = zip_with(
            starts, ends, lambda start, end: when(start < end, sequence(start, end - 1))
        )
        return array_join(
            transform(
                flatten(array_compact(retained_ranges)), lambda i: get(spaced_words, i)
            ),
            "",
        )

    words_with_whitespace = regexp_extract_all(
        "text", lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    return join_on_row_key(docs, spans_by_doc).withColumns(
        {
            "text": when(
                size(removed) > 0, let(words_with_whitespace, remove_spans)
            ).otherwise(col("text")),
            "removed": removed,
            "n_removed": aggregate(
                removed,
                lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
        }
    )


def _first_occurrences(suffixes: DataFrame) -> DataFrame:
    """Deduplicate suffixes, keeping the first occurrence. Map-side aggregation avoids skew from frequent suffixes."""
    return (
        suffixes.groupBy("suffix")
        .agg(F.min(struct("key", "start")).alias("first"))
        .select("first.*", "suffix")
    )


def _later_occurrences(suffixes: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    return suffixes.select("key", "start", "length").join(
        first_occurrences.select("key", "start"), ["key", "start"], "left_anti"
    )


def _partition_leaves(
    leaves: DataFrame, width: int, subtree_bytes: int
) -> tuple[DataFrame, DataFrame | None]:
    """Partition leaves by prefix so that each `group` holds a few complete subtrees.

    Return the grouped leaves and the overflow leaves, whose subtrees are too large even with a `width`-word prefix.
    The second value is None if there is no overflow.
    """
    estimated_bytes = F.sum(octet_length("suffix") + LEAF_BYTES).alias("bytes")
    total_bytes = leaves.agg(estimated_bytes).first()[0] or 0
    n_groups = max(
        2 * total_bytes // subtree_bytes, shuffle_partitions(leaves.sparkSession)
    )

    subtree_dfs, remaining, depth = [], leaves, 0
    while remaining is not None and depth < width:
        depth = min(2 * depth + 1, width)
        prefixed = remaining.withColumn(
            "prefix", xxhash64(substring_index("suffix", " ", depth))
        )
        oversized_prefixes = materialize(
            prefixed.groupBy("prefix")
            .agg(estimated_bytes)
            .filter(col("bytes") > subtree_bytes)
        )
        if oversized_prefixes.isEmpty():
            subtree_dfs.append(prefixed)
            remaining = None
        else:
            with_sizes = lookup_join(
                prefixed, oversized_prefixes, "prefix", "suffix", "left"
            )
            subtree_dfs.append(with_sizes.filter(col("bytes").isNull()).drop("bytes"))
            remaining = materialize(
                with_sizes.filter(col("bytes").isNotNull()).select(leaves.columns)
            )
    return (
        reduce(DataFrame.unionByName, subtree_dfs).withColumn(
            "group", pmod("prefix", lit(n_groups))
        ),
        remaining,
    )


def _tree_matches(subtrees: DataFrame, width: int) -> DataFrame:
    def find_matches(group: pa.Table) -> pa.Table:
        in_corpus_order = group.sort_by(
            [(name, "ascending") for name in (".key.id", ".key.hash", "start")]
        )
        suffixes = in_corpus_order["suffix"].cast(pa.large_binary()).to_pylist()
        match_lengths = pa.array(longest_earlier_matches(suffixes, width), pa.int32())
        return in_corpus_order.select(["key", "start"]).append_column(
            "length", match_lengths
        )

    groups = spread(subtrees.drop("prefix"), "group").groupBy("group")
    return groups.applyInArrow(
        find_matches, f"key {KEY_TYPE}, start int, length int"
    ).filter("length > 0")


def _split_into_windows(leaves: DataFrame, width: int) -> DataFrame:
    """Explode the leaves of oversized subtrees into `width`-word sliding windows, which can be matched by equality."""
    with_words = leaves.select("key", "start", split("suffix", " ").alias("words"))
    return with_words.withColumn(
        "shift", explode(sequence(lit(0), size("words") - width))
    ).select(
        "key",
        (col("start") + col("shift")).alias("start"),
        lit(width).alias("length"),
        array_join(F.slice("words", col("shift") + 1, width), " ").alias("suffix"),
    )


def _merge_intervals(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("end", col("start") + col("length"))
        .withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("stretch", count_if("is_apart").over(doc_window))
        .groupBy("key", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("stretch")
    )
