"""Document quality filters with cutoffs calibrated to bound the false rejection rate.

Two base rules always apply. The cutoffs of the other rules form a grid of levels, from lenient to strict. The grid is
fixed before any label is seen, so all labelled documents serve as a holdout set. For each stratum and level, an exact
binomial test checks that the false rejection rate is within the limit. A Bonferroni correction makes the guarantee
hold simultaneously for all levels that pass, so any of them may be selected ("Learn then Test", Angelopoulos
et al., 2021).
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    count_if,
    create_map,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from millwright.functions.arrays import let
from millwright.llm import binomial
from millwright.llm.documents import (
    WORD_PATTERN,
    join_on_row_key,
    split_lines,
    row_key,
    text_or_empty,
    split_words,
)
from millwright.operators.joins import lookup_join
from millwright.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL_PATTERN = "[#*$%&|<>]"


class Rule(NamedTuple):
    """A SQL score over the signals and its cutoff range (both ends positive). Scores above the cutoff are rejected."""

    name: str
    score: str
    lenient: float
    strict: float


RULES = (
    Rule("symbols_per_word", "try_divide(n_symbols, n_words)", 2.0, 0.02),
    Rule("capital_share", "try_divide(n_capitals, word_chars)", 0.9, 0.06),
    Rule("duplicate_line_share", "try_divide(n_dup_lines, n_word_lines)", 0.9, 0.3),
    Rule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.5, 0.25),
    Rule("characters_per_word", "try_divide(word_chars, n_words)", 20.0, 7.0),
    Rule("words_per_character", "try_divide(n_words, word_chars)", 0.7, 0.25),
)


class RiskControl(NamedTuple):
    """Calibration settings: at this `confidence`, no stratum exceeds the `false_rejection` rate after base rules."""

    false_rejection: float = 0.05
    confidence: float = 0.95
    levels: int = 16
    rules: Sequence[Rule] = RULES


def compute_quality_signals(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return each row's `key`, `doc_id`, `stratum`, the counts used by the rules, and `base_failed`."""
    text = text_or_empty()
    split_docs = docs.select(
        row_key(),
        "doc_id",
        to_json(array(stratum_col)).alias("stratum"),
        split_words().alias("words"),
        F.filter(split_lines(), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
        regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_word_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    n_words = col("n_words")
    fails_base_rules = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    signals = split_docs.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    return signals.drop("words", "lines").withColumn("base_failed", fails_base_rules)


def calibrate_cutoffs(
    signals: DataFrame, labels: DataFrame, control: RiskControl = RiskControl()
) -> DataFrame:
    """Select the valid `level` per stratum that best separates bad from good documents; ties go to the most lenient.

    Also returns its `cutoffs`, the holdout counts and `false_rejection_bound`. A stratum is omitted unless some level
    passes the binomial test and rejects bad documents at a higher rate than good ones. `labels` has `doc_id` and
    `quality` (1 for good, 0 for bad). Labels with nulls are ignored, and a document with both labels counts as good.
    """
    deduped_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
    )
    candidates = signals.filter(~col("base_failed")).select(
        "key", "doc_id", "stratum", _first_rejecting_level(control)
    )
    is_good = col("quality") == 1
    label_counts = materialize(
        candidates.distinct()
        .join(deduped_labels, "doc_id")
        .groupBy("stratum", "level")
        .agg(count_if(is_good).alias("good"), count_if(~is_good).alias("bad"))
    )
    num_tests = control.levels * max(
        label_counts.select("stratum").distinct().count(), 1
    )
    alpha = lit((1 - control.confidence) / num_tests)

    # Rejections are cumulative across levels. Levels that reject no additional holdout documents have no row.
    stratum_window = Window.partitionBy("stratum")
    level_stats = label_counts.select(
        "stratum",
        "level",
        *(F.sum(label).over(stratum_window).alias(label) for label in ("good", "bad")),
        *(
            F.sum(label)
            .over(stratum_window.orderBy("level"))
            .alias(f"{label}_rejected")
            for label in ("good", "bad")
        ),
    )
    good_rejected = col("good_rejected")
    good_total = col("good")
    youden_index = try_divide("bad_rejected", "bad") - try_divide(
        good_rejected, good_total
    )
    is_valid = (
        binomial.binomial_cdf(good_rejected, good_total, lit(control.false_rejection))
        <= alpha
    )
    cutoffs = [
        part
        for rule in control.rules
        for part in (lit(rule.name), get(_cutoffs(rule, control), "level"))
    ]
    return (
        level_stats.filter(
            (col("level") < control.levels) & (youden_index > 0) & is_valid
        )
        .withColumn(
            "place",
            row_number().over(stratum_window.orderBy(youden_index.desc(), "level")),
        )
        .filter("place = 1")
        .drop("place")
        .withColumn("cutoffs", create_map(*cutoffs))
        .withColumn(
            "false_rejection_bound",
            binomial.clopper_pearson_upper_bound(good_rejected, good_total, alpha),
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the output of `compute_quality_signals` with a `kept` flag. Texts are read once and not shuffled.

    Null or empty text has no words and fails the base rules. Null is a separate stratum, and strata with no selected
    level use only the base rules. Rows with a null id are evaluated normally. Duplicate rows are each flagged but
    count once in the holdout set. A score equal to its cutoff passes. Other columns are not read.
    """
    signals = materialize(compute_quality_signals(docs, stratum_col))
    chosen_levels = materialize(
        calibrate_cutoffs(signals, labels, control).select(
            "stratum", col("level").alias("chosen_level")
        )
    )
    passes_cutoffs = col("chosen_level").isNull() | (
        _first_rejecting_level(control) > col("chosen_level")
    )
    return lookup_join(signals, chosen_levels, "stratum", "key", "left").withColumn(
        "kept", ~col("base_failed") & passes_cutoffs
    )


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    control: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with `n_words` added."""
    accepted = (
        evaluate_quality(docs, labels, stratum_col, control)
        .filter("kept")
        .select("key", "n_words")
        .distinct()
    )
    return join_on_row_key(docs, accepted).filter(col("n_words").isNotNull())


def _cutoffs(rule: Rule, control: RiskControl) -> Column:
    ratio = (rule.strict / rule.lenient) ** (1 / max(control.levels - 1, 1))
    return expr(
        f"array({', '.join(f'{rule.lenient * ratio**level}D' for level in range(control.levels))})"
    )


def _first_rejecting_level(control: RiskControl) -> Column:
    """Return the most lenient level at which any rule rejects the row, or the number of levels if none does."""

    def count_levels_passed(rule: Rule) -> Column:
        score = coalesce(expr(rule.score), lit(0.0))
        return size(F.filter(_cutoffs(rule, control), lambda cutoff: score <= cutoff))

    return array_min(
        array(lit(control.levels), *map(count_levels_passed, control.rules))
    ).alias("level")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length `REPEAT_WINDOW`.

    A hash set checks for duplicates first. Only then are the n-grams sorted by hash to locate them, in O(n log n) time.
    """

    def hash_ngram(first_word: Column, start: Column) -> Column:
        return xxhash64(
            first_word,
            *(get(words, start + offset) for offset in range(1, REPEAT_WINDOW)),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == get(sorted_ngrams, i - 1)["hash"]) | (
                ngram["hash"] == get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda ngram_hash, start: struct(
                ngram_hash.alias("hash"), start.alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    first_words = F.slice(words, 1, greatest(size(words) - REPEAT_WINDOW + 1, lit(0)))
    return let(transform(first_words, hash_ngram), count_from_hashes)
