"""Null-safe column expressions. The library always represents missing values as null."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    isnan,
    lit,
    try_divide,
    when,
)

# Relative humidity, in percent, above which a forecast counts as humid.
HUMID_ABOVE = 90.0


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return when(F.abs(value) < float("inf"), value.cast("double"))


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether the value is strictly above the threshold. Excludes NaN, which Spark orders above every number."""
    return (value > threshold) & ~isnan(value)


def is_humid(humidity_col: str = "humidity") -> Column:
    """Check whether the humidity column is strictly above 90 percent."""
    return exceeds(col(humidity_col), HUMID_ABOVE)


def first_field(array: Column | str, field_name: str) -> Column:
    """Return a field of the array's first element, or null if the array is null or empty."""
    return get(array, 0)[field_name]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string, avoiding the per-element JVM calls made by ``lit``."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def floor_index(sorted_values: Sequence[int], value: Column) -> Column:
    """Binary search an ascending sequence for the index of the last element <= ``value``, or -1 if there is none."""
    sorted_array = array_literal(sorted_values, "long")
    steps = array_literal(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "int",
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(-1), advance)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [expr.alias(name) for name, expr in columns.items()]


def partial_mean(value: Column, name: str) -> list[Column]:
    """Return partial sum and count aggregates that ``merged_mean`` can roll up to coarser groups."""
    return [F.sum(value).alias(f"{name}_sum"), count(value).alias(f"{name}_count")]


def merged_mean(name: str) -> Column:
    """Merge ``partial_mean`` aggregates into an overall mean, or null if there are no values."""
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
