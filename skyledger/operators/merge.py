"""Upsert implemented with DataFrame operations, for table formats that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, lit, when, xxhash64

from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import join_null_safe
from skyledger.operators.ranking import top_k_per_group
from skyledger.schemas import FORECAST_KEY

VERSION_COLUMN = "load_timestamp"

ACTION_COLUMN = "merge_action"
KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_per_key(df: DataFrame, keys: Sequence[str] = FORECAST_KEY) -> DataFrame:
    """Return the most recently loaded row for each key, dropping rows with a null in any key column.

    Ties are broken by the remaining columns in order, descending with nulls last. All columns are compared,
    so the result does not depend on input row order.
    """
    return _first_in_merge_order(df.filter(all_not_null(*keys)), keys, keys)


def deduplicate_keeping_null_keys(
    df: DataFrame, keys: Sequence[str] = FORECAST_KEY
) -> DataFrame:
    """Return the rows a load would keep: the latest per key, plus distinct rows with a null in any key column."""
    null_key_row_hash = when(~all_not_null(*keys), xxhash64(*df.columns))
    return _first_in_merge_order(df, keys, [*keys, null_key_row_hash])


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = FORECAST_KEY,
    keep_newer: bool = False,
) -> DataFrame:
    """Merge the latest ``batch`` row per key into ``stored``, recording each row's action in ``ACTION_COLUMN``.

    Every matched stored row is updated by column name, including with nulls. Columns missing from the batch
    are preserved. With ``keep_newer``, stored rows loaded later than the incoming row are left unchanged.
    Rows with new keys are inserted, and nothing is deleted.

    Uses a left join and an anti join instead of a full outer join, which Spark cannot split when the
    stored keys are skewed.
    """
    common_columns = [column for column in stored.columns if column in batch.columns]
    incoming = get_latest_per_key(batch.select(common_columns), keys)
    aliases = {
        column: f"_new_{column}" for column in common_columns if column not in keys
    }

    updates = incoming.withColumnsRenamed(aliases).withColumn("_matched", lit(True))
    should_update = (
        f"{aliases[VERSION_COLUMN]} >= {VERSION_COLUMN}" if keep_newer else "_matched"
    )
    merged = join_null_safe(stored, updates, keys, "left").selectExpr(
        *[
            (
                f"if({should_update}, `{aliases[column]}`, `{column}`) AS `{column}`"
                if column in aliases
                else f"`{column}`"
            )
            for column in stored.columns
        ],
        f"if({should_update}, '{UPDATED}', '{KEPT}') AS {ACTION_COLUMN}",
    )
    inserted = incoming.join(stored.select(*keys).distinct(), list(keys), "left_anti")
    return merged.unionByName(
        inserted.withColumn(ACTION_COLUMN, lit(INSERTED)), allowMissingColumns=True
    )


def _first_in_merge_order(
    df: DataFrame, keys: Sequence[str], partition_by: Sequence[Column | str]
) -> DataFrame:
    tie_breakers = [
        column for column in df.columns if column not in (*keys, VERSION_COLUMN)
    ]
    order = [desc_nulls_last(column) for column in (VERSION_COLUMN, *tie_breakers)]
    return top_k_per_group(df, partition_by, order, 1, "_rank").drop("_rank")
