"""Exact binomial probabilities and confidence bounds as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    exp,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    struct,
    when,
)

BISECTION_STEPS = 30


def binomial_cdf(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial probability P(X <= `successes`), for a `rate` strictly between 0 and 1.

    All terms are summed in log space to avoid underflow.
    """

    def make_state(log_term: Column, log_total: Column) -> Column:
        return struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc["term"] + log((trials - k + 1) / k * rate / (1 - rate))
        return make_state(
            log_term,
            greatest(acc["total"], log_term)
            + log1p(exp(-F.abs(acc["total"] - log_term))),
        )

    log_prob_zero = trials * log1p(-rate)
    counts = F.slice(sequence(lit(0), successes), 2, successes.cast("int"))
    return aggregate(
        counts,
        make_state(log_prob_zero, log_prob_zero),
        add_term,
        lambda acc: exp(acc["total"]),
    )


def clopper_pearson_upper_bound(
    successes: Column, trials: Column, alpha: Column
) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at confidence level `1 - alpha`, or 1 if there are no trials."""

    def tighten_bound(bound: Column, step: Column) -> Column:
        candidate = bound - F.pow(lit(0.5), step)
        return when(
            binomial_cdf(successes, trials, candidate) <= alpha, candidate
        ).otherwise(bound)

    return aggregate(sequence(lit(1), lit(BISECTION_STEPS)), lit(1.0), tighten_bound)
