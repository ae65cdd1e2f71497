"""Array and map expressions with no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

# Up to this map size, a linear scan per key is faster than hashing.
SMALL_MAP_THRESHOLD = 64


def values_for_keys(mapping: str | Column, keys: str | Column) -> Column:
    """Return the map's values for an array of distinct keys, in the same order, with null for missing keys.

    Spark does a linear scan for each map lookup, whereas `map_zip_with` matches the keys of two maps by hashing.
    """
    key_positions = map_from_arrays(keys, transform(keys, lambda _, position: position))
    zipped = map_zip_with(
        key_positions,
        mapping,
        lambda _, position, value: struct(
            position.isNull(), position, value.alias("value")
        ),
    )
    hash_lookup = F.slice(sort_array(map_values(zipped))["value"], 1, array_size(keys))
    linear_lookup = transform(keys, lambda key: try_element_at(mapping, key))
    return when(size(mapping).between(0, SMALL_MAP_THRESHOLD), linear_lookup).otherwise(
        hash_lookup
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark otherwise re-evaluates it on each use in array functions."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
