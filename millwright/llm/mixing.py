"""Weighted mixing of data sources, with a per-source epoch cap to limit repetition in training."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from millwright.functions.rules import first_match
from millwright.llm.documents import join_on_row_key, row_key, split_words
from millwright.operators.joins import lookup_join
from millwright.operators.ranking import running_counts
from millwright.sources.scratch import materialize, run_with_scratch_cleanup

# Adds `weight` to a DataFrame of `source`, `source_size` and `place` (1-based rank in code point order, nulls last).
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name."""
    rules = [
        (col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", first_match(rules, float(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sorted sources."""
    weight_array = lit([float(weight) for weight in weights])
    return lambda sources: sources.withColumn(
        "weight", get(weight_array, ((col("place") - 1) % len(weights)).cast("int"))
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate `budget` by `weight` into a `target` column, capping each source at `max_epochs * source_size`.

    Sources above their cap are clamped and the excess is redistributed until none exceeds its cap. Each iteration is
    one aggregation, so sources are never collected. Budget beyond all caps is unallocated, and a weight of 0 gets 0.
    """
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    budget_per_weight, prev_num_clamped = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (cap <= budget_per_weight * weight)
        num_clamped, clamped_budget, unclamped_weight = sources.agg(
            count_if(is_clamped),
            F.sum(when(is_clamped, cap)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if num_clamped <= prev_num_clamped or not unclamped_weight:
            return sources.withColumn("target", least(budget_per_weight * weight, cap))
        budget_per_weight = (budget - (clamped_budget or 0)) / unclamped_weight
        prev_num_clamped = num_clamped


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    total_epochs: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute each row's repeat count. Returns `doc_id`, `source`, `size`, `source_size`, `target` and `repeats`.

    Sizes are word counts, and the budget is `total_epochs` times the corpus size. Each row is repeated once per full
    epoch in its source's target. To fill the remainder, rows are sampled in seeded order while their midpoint still
    fits, so a source misses its target by at most half of its longest document.

    Null is a separate source, and null or empty text has size 0. Sources with no words are not sampled. Rows with a
    null id are sampled normally. Duplicate rows all count and are sampled together, as if they were one long document.
    The result depends only on the rows and the seed. Other columns are not read, and empty input gives empty output.
    """

    def build_plan() -> DataFrame:
        doc_sizes = docs.select(
            row_key("source"),
            "doc_id",
            "source",
            size(split_words()).cast("bigint").alias("size"),
        )
        distinct_docs = materialize(
            doc_sizes.groupBy(doc_sizes.columns)
            .count()
            .withColumn("name", to_json(array("source")))
        )
        group_size = col("size") * col("count")
        source_order = col("source").asc_nulls_last()

        source_sizes = distinct_docs.groupBy("name", "source").agg(
            F.sum(group_size).alias("source_size")
        )
        sources, corpus_totals = running_counts(
            source_sizes,
            [source_order],
            {"place": lit(1), "source_end": col("source_size")},
        )
        targets = water_fill(
            materialize(weighting(sources)),
            total_epochs * corpus_totals["source_end"],
            max_epochs,
        )

        # Use one global, range-partitioned running sum so that a large source does not cause skew.
        cumulative_sizes, _ = running_counts(
            distinct_docs,
            [source_order, xxhash64("key", lit(seed)), col("key")],
            {"end": group_size},
        )
        midpoint = (
            col("end") - (col("source_end") - col("source_size")) - group_size / 2
        )
        full_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        in_partial_epoch = midpoint < col("target") - full_epochs * col("source_size")
        return (
            lookup_join(cumulative_sizes, targets.drop("source"), "name", "key")
            .withColumn(
                "repeats", (full_epochs + in_partial_epoch.cast("int")).cast("int")
            )
            .withColumn("occurrence", explode(sequence(lit(1), "count")))
            .select(
                "key", "doc_id", "source", "size", "source_size", "target", "repeats"
            )
        )

    return run_with_scratch_cleanup(build_plan)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs` according to `plan`, numbering the copies in a 0-based `epoch` column."""
    repeat_counts = (
        plan.filter("repeats > 0")
        .select("key", col("repeats").alias("epoch"))
        .distinct()
    )
    return join_on_row_key(docs, repeat_counts, "source").withColumn(
        "epoch", explode(sequence(lit(0), col("epoch") - 1))
    )
