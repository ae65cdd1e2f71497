"""Roll up measures over a parent-child hierarchy of any depth, which may contain cycles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from millwright.functions.numbers import zero_if_null
from millwright.operators.joins import lookup_join
from millwright.sources.scratch import materialize


def subtree_totals(
    nodes: DataFrame, id_col: str, parent_col: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node's `root_id`, `depth` and the sum of each measure over the node and its descendants.

    A node whose parent is null or unknown is a root. `root_id` and `depth` are null if the ancestor chain reaches a
    cycle. Totals for a node on a cycle cover the entire cycle and all of its descendants.

    Uses pointer jumping: each iteration doubles the distance covered, so depth d takes about log2(d) iterations with
    one row per node, and the transitive closure is never built. The joins are salted because entire subtrees end up
    pointing to the same ancestor.
    """
    nodes = materialize(nodes)
    parent_lookup = nodes.select(
        col(id_col).alias(parent_col), col(id_col).alias("jump")
    )
    has_parent = col("jump").isNotNull()
    state = initial_state = lookup_join(
        nodes, parent_lookup, parent_col, spread_by=id_col, how="left"
    ).select(
        col(id_col).alias("id"),
        "jump",
        when(~has_parent, col(id_col)).alias("root_id"),
        has_parent.cast("int").alias("depth"),
        col(id_col).alias("lowest_seen"),
        lit(True).alias("saw_lower"),
        *measures,
    )
    prev_num_targets = None
    while True:
        state = materialize(_pointer_doubling_step(state, measures))
        num_targets, num_changed = (
            state.filter(has_parent)
            .agg(count_distinct("jump"), count_if("saw_lower"))
            .first()
        )
        # Once the set of jump targets stops shrinking, it contains exactly the nodes on cycles.
        if num_targets == 0 or (num_targets == prev_num_targets and not num_changed):
            break
        prev_num_targets = num_targets

    if num_targets:
        state = _recompute_cycle_totals(state, initial_state, measures)
    depth = when(col("root_id").isNotNull(), col("depth"))
    return state.select(
        col("id").alias(id_col), "root_id", depth.alias("depth"), *measures
    )


def _pointer_doubling_step(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Double the jump distance from n to 2n.

    At distance n, `jump` is the ancestor n levels up, and the measures cover nodes fewer than n levels down.
    """
    ancestors = state.select(
        col("id").alias("jump"),
        struct("jump", "root_id", "depth", "lowest_seen").alias("ahead"),
    )
    descendant_totals = state.groupBy(col("jump").alias("id")).agg(
        _sum_measures(measures).alias("below")
    )
    return (
        lookup_join(state, ancestors, "jump", spread_by="id", how="left")
        .join(descendant_totals, "id", "left")
        .select(
            "id",
            col("ahead.jump").alias("jump"),
            coalesce("root_id", "ahead.root_id").alias("root_id"),
            (col("depth") + zero_if_null("ahead.depth")).alias("depth"),
            least("lowest_seen", "ahead.lowest_seen").alias("lowest_seen"),
            (col("ahead.lowest_seen") < col("lowest_seen")).alias("saw_lower"),
            *(
                (col(name) + zero_if_null(col("below")[name])).alias(name)
                for name in measures
            ),
        )
    )


def _recompute_cycle_totals(
    state: DataFrame, initial_state: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute totals for nodes on cycles, which pointer jumping overcounts. Each cycle is keyed by its lowest ID."""
    cycle_nodes = state.select("id", col("lowest_seen").alias("loop")).join(
        state.select(col("jump").alias("id")).distinct(), "id"
    )
    contributions = state.select("id", "jump").join(
        initial_state.select("id", *measures), "id"
    )
    cycle_totals = (
        contributions.groupBy(col("jump").alias("id"))
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(cycle_nodes, "id")
        .groupBy("loop")
        .agg(_sum_measures(measures).alias("whole"))
    )
    return state.join(cycle_nodes.join(cycle_totals, "loop"), "id", "left").withColumns(
        {name: coalesce(col("whole")[name], name) for name in measures}
    )


def _sum_measures(measures: Sequence[str]) -> Column:
    return struct(*(F.sum(name).alias(name) for name in measures))
