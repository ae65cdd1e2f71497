import random
from collections import Counter
from fractions import Fraction
from math import comb

import pytest
from pyspark.sql.functions import avg, col, lit

from millwright.llm import binomial
from millwright.llm.quality import (
    RiskControl,
    Rule,
    calibrate_cutoffs,
    evaluate_quality,
    filter_by_quality,
    compute_quality_signals,
)
from millwright.llm.queries import quality_verdicts, read_table
from tests.building import collect_column, make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents,
    edge_case_rows,
    random_words,
    run_statement,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def expected_quality_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_text_with_symbols(rng: random.Random, num_symbols: int) -> str:
    return " ".join(
        word + "#" * (i < num_symbols) for i, word in enumerate(random_words(rng, 100))
    )


def test_counts_match_brute_force_on_edge_case_and_repetitive_rows(spark):
    rng = random.Random(2)
    fragments = ["a", "b", "ab", "#", "é<", " ", " ", "\n", "\t"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id * 4))) for doc_id in range(80)
    ]
    labels = make_df(spark, [(None, 1), (1, None)], LABELS_SCHEMA)
    result = evaluate_quality(
        with_conflicting_columns(make_documents(spark, rows)), labels
    )
    actual = collect_by_doc_id(
        result,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    )
    assert result.count() == len(rows)
    for doc_id, text, *_ in rows:
        counts = expected_quality_counts(text)
        assert actual[doc_id] == (
            *counts,
            counts[0] >= 50 and 2 * counts[4] <= counts[0],
        )


def test_binomial_cdf_and_upper_bound_match_exact_values(spark):
    cases = [(0, 1), (0, 59), (3, 200), (40, 1000), (900, 20_000), (7, 7)]
    hits, trials = col("hits"), col("trials")
    results = make_df(spark, cases, "hits bigint, trials bigint").select(
        hits,
        trials,
        binomial.binomial_cdf(hits, trials, lit(0.05)),
        binomial.clopper_pearson_upper_bound(hits, trials, lit(0.01)),
    )

    def exact_cdf(successes: int, n: int, p: Fraction) -> float:
        success_weight = p.numerator
        failure_weight = p.denominator - p.numerator
        return (
            sum(
                comb(n, k) * success_weight**k * failure_weight ** (n - k)
                for k in range(successes + 1)
            )
            / p.denominator**n
        )

    for successes, n, cdf, bound in results.collect():
        assert cdf == pytest.approx(exact_cdf(successes, n, Fraction(1, 20)), rel=1e-8)
        if successes == n:
            assert bound == 1
        elif n <= 1000:
            assert (
                exact_cdf(successes, n, Fraction(bound))
                <= 0.01
                < exact_cdf(successes, n, Fraction(bound) - Fraction(1, 2**20))
            )


def test_cutoffs_satisfy_false_rejection_bound_per_stratum(spark):
    """In "code", 20% of good documents have as many symbols as the borderline bad ones. "rare" has too few labels."""
    rng = random.Random(3)
    specs_by_lang = {
        "prose": [(0, 1)] * 300 + [(10, 0)] * 20 + [(90, 0)] * 20,
        "code": [(0, 1)] * 240 + [(10, 1)] * 60 + [(10, 0)] * 20 + [(90, 0)] * 20,
        "rare": [(0, 1)] * 70 + [(90, 0)] * 20,
        None: [(0, 1)] * 300 + [(90, 0)] * 20,
    }
    cases = list(
        enumerate(
            (lang, *spec) for lang, specs in specs_by_lang.items() for spec in specs
        )
    )
    docs = make_documents(
        spark,
        [
            (doc_id, make_text_with_symbols(rng, num_symbols), lang)
            for doc_id, (lang, num_symbols, _) in cases
        ],
    )
    labels = make_df(
        spark, [(doc_id, quality) for doc_id, (_, _, quality) in cases], LABELS_SCHEMA
    )

    passed_by_id = collect_by_doc_id(evaluate_quality(docs, labels), "kept")
    assert {case[:2] for doc_id, case in cases if not passed_by_id[doc_id]} == {
        ("prose", 10),
        ("prose", 90),
        ("code", 90),
        (None, 90),
    }
    assert (
        max(
            collect_column(
                calibrate_cutoffs(compute_quality_signals(docs), labels),
                "false_rejection_bound",
            )
        )
        <= 0.05
    )

    # 70 good labels suffice for a single hypothesis test; they fall short only under the multiple-testing correction.
    single_test_config = RiskControl(
        levels=1, rules=[Rule("symbols", "n_symbols", 50, 50)]
    )
    (calibration,) = calibrate_cutoffs(
        compute_quality_signals(docs.filter("lang = 'rare'")),
        labels,
        single_test_config,
    ).collect()
    assert (
        calibration.cutoffs,
        calibration.good_rejected,
        calibration.bad_rejected,
    ) == ({"symbols": 50}, 0, 20)


def test_filter_preserves_input_columns(spark):
    labels = make_df(spark, [], LABELS_SCHEMA)
    filtered = filter_by_quality(
        with_conflicting_columns(make_documents(spark, edge_case_rows())), labels
    )
    assert collect_column(filtered, "doc_id") == [None, 9003, 9005, 9005] and set(
        collect_column(filtered, "key")
    ) == {"own"}
    assert filter_by_quality(make_documents(spark, []), labels).isEmpty()


def test_query_matches_reference_sql_and_retains_good_documents(spark, medium_dir):
    result = quality_verdicts(spark, medium_dir)
    assert_same_rows(result.drop("kept"), run_statement("quality_counts", medium_dir))
    labelled = result.filter("NOT base_failed").join(
        read_table(spark, medium_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.6
