"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Each document is represented by its set of distinct `width`-word shingles after ASCII lowercasing; a shorter text is a
single shingle. Two documents match when their Jaccard similarity is at least `threshold`. There is no sampling or
capping: filters only prune pairs that cannot match. Identical sets are deduplicated before comparison.

Null or blank text has an empty set and matches nothing, and long texts are never truncated. The threshold is
inclusive. Null ids sort last, and duplicate rows get the same result. Other columns are not read, and empty input
produces empty output.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from millwright.llm.components import find_connected_components
from millwright.llm.documents import MAX_DOC_ID, row_key, unpack_row, pack_row
from millwright.llm.shingles import build_shingle_sets
from millwright.llm.tiles import (
    join_on_tile,
    select_center_probes,
    similar_in_tiles,
    tile_members,
    with_signatures,
)
from millwright.operators.joins import lookup_join
from millwright.sources.scratch import materialize, run_with_scratch_cleanup

SHINGLE_WIDTH = 5
SIMILARITY_THRESHOLD = 0.75
# Factor by which the number of probes per tile grows on each pass.
PROBE_GROWTH = 128


def find_similarity_groups(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component."""
    return (
        run_with_scratch_cleanup(
            lambda: _assign_groups(docs, width, _to_fraction(threshold))
        )
        .withColumn("occurrence", explode(sequence(lit(1), "repeats")))
        .select(
            _doc_id("key", "doc_id"), "n_shingles", _doc_id("first", "component_id")
        )
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, preserving all columns."""
    representatives = run_with_scratch_cleanup(
        lambda: _assign_groups(docs, width, _to_fraction(threshold))
        .filter("key = first")
        .select("key")
    )
    return unpack_row(
        docs.select(row_key(), pack_row())
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi"),
        {},
    )


def similar_pairs(
    docs: DataFrame, width: int = SHINGLE_WIDTH, threshold: float = SIMILARITY_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets and a mapping from documents to sets.

    Each pair has `representative` <= `other` and their `jaccard` similarity. The second DataFrame maps each `doc_id`
    to its `representative`, the smallest id with the same set. A group of n near duplicates produces O(n^2) pairs, so
    use `find_similarity_groups` unless every pair is needed.
    """
    exact_threshold = _to_fraction(threshold)
    doc_sets = materialize(build_shingle_sets(docs, width, exact_threshold))
    sets = _distinct_shingle_sets(doc_sets)
    all_pairs_cols = {
        "component": col("set_id"),
        "is_probe": lit(True),
        "n_probes": col("n_members"),
    }
    edges = similar_in_tiles(
        materialize(tile_members(sets, exact_threshold)).withColumns(all_pairs_cols),
        sets,
        exact_threshold,
    )

    representatives = sets.select("set_id", "first")
    keyed_edges = edges.join(representatives, "set_id").join(
        representatives.toDF("other_id", "second"), "other_id"
    )
    ordered_pairs = keyed_edges.withColumns(
        {"low": least("first", "second"), "high": greatest("first", "second")}
    )
    doc_mapping = _with_first_key(doc_sets, sets.select("digest", "first"))
    return (
        ordered_pairs.select(
            _doc_id("low", "representative"), _doc_id("high", "other"), "jaccard"
        ),
        doc_mapping.select(
            _doc_id("key", "doc_id"), _doc_id("first", "representative")
        ),
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _doc_id(key_col: str, alias: str) -> Column:
    return nullif(col(key_col)["id"], lit(MAX_DOC_ID)).alias(alias)


def _distinct_shingle_sets(doc_sets: DataFrame) -> DataFrame:
    """Deduplicate the sets that could have a match, adding a `set_id` and the smallest document key as `first`."""
    return materialize(
        doc_sets.filter(col("shared").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("key").alias("first"),
            *(first(name).alias(name) for name in ("n_shingles", "shared", "prefix")),
        )
        .transform(with_signatures)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _assign_groups(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per `key` with `repeats`, `n_shingles` and its group's smallest key as `first`."""
    doc_sets = materialize(build_shingle_sets(docs, width, threshold))
    sets = _distinct_shingle_sets(doc_sets)
    labeled_sets = sets.select("set_id", "digest", "first").join(
        _find_components(sets, threshold), "set_id"
    )
    representatives = labeled_sets.drop("first").join(
        labeled_sets.groupBy("component").agg(F.min("first").alias("first")),
        "component",
    )
    return _with_first_key(
        doc_sets, materialize(representatives.select("digest", "first"))
    )


def _with_first_key(doc_sets: DataFrame, representatives: DataFrame) -> DataFrame:
    """Add each document's representative key as `first`, defaulting to its own key if unmatched.

    The join is salted because heavily duplicated sets cause skew.
    """
    documents = doc_sets.select("key", "repeats", "n_shingles", "digest")
    return lookup_join(documents, representatives, "digest", "key", "left").withColumn(
        "first", coalesce("first", "key")
    )


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Find the connected `component` of each `set_id`, skipping comparisons between sets that are already connected.

    The first pass compares only each tile's center (its most typical member) with the other members, which connects
    a group of near duplicates in linear time. After that, every new edge has an endpoint outside the tile's largest
    component. Each later pass uses a larger sample of those outliers as probes. A tile is complete when it has no
    outliers or all of them have been used as probes.
    """
    members = materialize(tile_members(sets, threshold))
    components = sets.select("set_id", col("set_id").alias("component"))

    def merge_components(members_with_probes: DataFrame) -> DataFrame:
        edges = similar_in_tiles(members_with_probes, sets, threshold)
        component_edges = edges.join(components.toDF("set_id", "node"), "set_id")
        component_edges = component_edges.join(
            components.toDF("other_id", "other"), "other_id"
        )
        roots = find_connected_components(component_edges).toDF("component", "root")
        merged = components.join(roots, "component", "left")
        return materialize(
            merged.select("set_id", coalesce("root", "component").alias("component"))
        )

    components = merge_components(select_center_probes(members))

    probe_budget = PROBE_GROWTH
    while True:
        labeled_members = members.join(components, "set_id")
        component_sizes = labeled_members.groupBy(
            "tile", "n_members", "component"
        ).count()
        n_outliers = (F.sum("count") - F.max("count")).alias("n_strays")
        largest_component = max_by("component", struct("count", "component")).alias(
            "main"
        )
        pending_tiles = materialize(
            component_sizes.groupBy("tile", "n_members")
            .agg(largest_component, n_outliers)
            .filter("n_strays > 0")
        )
        max_outliers = pending_tiles.agg(F.max("n_strays")).first()[0] or 0
        if max_outliers:
            is_sampled = (
                pmod(xxhash64("set_id", lit(probe_budget)), col("n_strays"))
                < probe_budget
            )
            probe_cols = {
                "is_probe": (col("component") != col("main")) & is_sampled,
                "n_probes": least("n_strays", lit(probe_budget)),
            }
            components = merge_components(
                join_on_tile(labeled_members, pending_tiles).withColumns(probe_cols)
            )
        if max_outliers <= probe_budget:
            return components
        over_budget_tiles = pending_tiles.filter(col("n_strays") > probe_budget).select(
            "tile", "n_members"
        )
        members = materialize(join_on_tile(members, over_budget_tiles))
        probe_budget *= PROBE_GROWTH
