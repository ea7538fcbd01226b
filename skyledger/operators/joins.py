"""Joins that handle skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.storage.scratch import checkpoint_reliably

# Broadcast up to this many keys (tens of megabytes); larger key sets use a shuffle join.
_BROADCAST_KEYS = 500_000


def join_null_safe(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key ``aggregates`` onto ``df``, treating null join keys as equal.

    Aggregating and joining back replaces a window over the key, which would send all rows of a hot key to one
    task. Spark broadcasts the aggregates if they are small, and otherwise splits the skewed partitions of
    ``df``. That skew join optimisation requires both sides to come directly from a shuffle, which holds for
    the null-safe condition but not for a plain equi-join against an aggregate.
    """
    key_aliases = {key: f"_{key}_twin" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(aggregates.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match ``keys`` and rows that do not. Broadcast small key sets to avoid a shuffle."""
    lookup = broadcast(keys) if key_count <= _BROADCAST_KEYS else keys
    return join_null_safe(df, lookup, keys.columns, "left_semi"), join_null_safe(
        df, lookup, keys.columns, "left_anti"
    )


def deduplicate_new_rows(
    df: DataFrame, keys: Sequence[str], taken: DataFrame | None = None
) -> DataFrame:
    """Return one row per key not in ``taken``. Intended for wide rows: only those with a duplicate key are shuffled."""
    all_keys = df.select(*keys, lit(False).alias("_taken"))
    if taken is not None:
        all_keys = all_keys.unionByName(taken.select(*keys, lit(True).alias("_taken")))
    key_counts = all_keys.groupBy(*keys).agg(
        count("*").alias("_rows"), F.max("_taken").alias("_taken")
    )
    duplicate_keys = checkpoint_reliably(key_counts.where(col("_rows") > 1))
    n_duplicate_keys, n_new_duplicate_keys = duplicate_keys.agg(
        count("*"), count_if(~col("_taken"))
    ).first()
    _, unique_rows = split_by_keys(df, duplicate_keys.select(*keys), n_duplicate_keys)
    if not n_new_duplicate_keys:
        return unique_rows
    duplicate_rows, _ = split_by_keys(
        df, duplicate_keys.where(~col("_taken")).select(*keys), n_new_duplicate_keys
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates(list(keys)))


def salted_cogroup(
    probes: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    rows_per_bucket: int,
) -> DataFrame:
    """Call ``func`` with up to roughly ``rows_per_bucket`` probe rows and all the ``lookup`` rows for their key.

    A key with more probe rows is salted into buckets, and its lookup rows are replicated to each one. The caller
    must keep the lookup side small per key and ensure that the probe rows are distinct.
    """

    def process_bucket(bucket_probes: pa.Table, bucket_lookup: pa.Table) -> pa.Table:
        if not bucket_probes.num_rows:
            return to_arrow_schema(schema).empty_table()
        return func(bucket_probes.drop_columns("_lane"), bucket_lookup)

    bucket_counts = probes.groupBy(*keys).agg(
        ceil(count("*") / rows_per_bucket).alias("_lanes")
    )
    salt = pmod(xxhash64(*probes.columns), col("_lanes"))
    all_salts = explode(sequence(lit(0), col("_lanes") - 1))
    probes = (
        join_null_safe(probes, bucket_counts, keys)
        .withColumn("_lane", salt)
        .drop("_lanes")
    )
    lookup = (
        join_null_safe(lookup, bucket_counts, keys)
        .withColumn("_lane", all_salts)
        .drop("_lanes")
    )
    # Assign new attribute IDs to avoid ambiguous columns, since both sides often derive from the same DataFrame.
    lookup = lookup.toDF(*lookup.columns)
    return (
        probes.groupBy(*keys, "_lane")
        .cogroup(lookup.groupBy(*keys, "_lane"))
        .applyInArrow(process_bucket, schema)
    )
