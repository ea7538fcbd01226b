"""Schema drift detection over the JSON paths and types in provider payloads.

The jobs parse documents with a fixed schema, so a new field or a changed type would otherwise go unnoticed.
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.joins import deduplicate_new_rows
from skyledger.schemas import LONG, STRING, TIMESTAMP, struct_of

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}

_PATH_COUNTS_SCHEMA = struct_of(
    fetched_at=TIMESTAMP,
    json_path=STRING,
    json_type=STRING,
    occurrences=LONG,
    payloads=LONG,
)


def payload_schema_drift(payloads: DataFrame) -> DataFrame:
    """Count each JSON path and type per fetch, flagging those not seen in an earlier fetch.

    A static query plan cannot handle arbitrary nesting, so tasks traverse the documents in Python. Each
    batch is pre-aggregated within its task to avoid emitting one row per value.
    """
    documents = deduplicate_new_rows(
        payloads.select("payload_id", "fetched_at", "body"), ["payload_id"]
    )
    path_counts = (
        documents.mapInArrow(_count_paths_in_batches, _PATH_COUNTS_SCHEMA)
        .groupBy("fetched_at", "json_path", "json_type")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("payloads").alias("payloads"),
        )
    )
    first_seen = F.min("fetched_at").over(Window.partitionBy("json_path", "json_type"))
    return path_counts.withColumn("is_new", col("fetched_at") == first_seen)


def _count_paths_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_PATH_COUNTS_SCHEMA)
    for batch in batches:
        per_document_counts = defaultdict(list)
        for fetched_at, body in zip(
            batch["fetched_at"].cast(pa.int64()).to_pylist(), batch["body"]
        ):
            for (path, value_type), count in _count_json_values(body.as_py()).items():
                per_document_counts[fetched_at, path, value_type].append(count)
        # A JSON escape can leave an unpaired surrogate in a key, which cannot be encoded as UTF-8.
        rows = [
            (
                fetched_at,
                path.encode(errors="replace"),
                _JSON_TYPES[value_type],
                sum(counts),
                len(counts),
            )
            for (fetched_at, path, value_type), counts in per_document_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )


def _count_json_values(body: str | None) -> dict[tuple[str, type], int]:
    """Count non-root values by path and type. Return an empty dict unless the body is a single JSON object."""
    try:
        root = json.loads(body or "", parse_int=float)
    except (ValueError, RecursionError):
        return {}
    counts = defaultdict(int)
    # Process all values at a path together, so Python overhead is mostly per path rather than per value.
    stack = (
        [(key, [value]) for key, value in root.items()]
        if isinstance(root, dict)
        else []
    )
    while stack:
        path, values = stack.pop()
        value_types = set(map(type, values))
        for value_type in value_types:
            matches = (
                values
                if len(value_types) == 1
                else [value for value in values if type(value) is value_type]
            )
            counts[path, value_type] += len(matches)
            if value_type is list:
                stack.append((f"{path}[]", list(chain.from_iterable(matches))))
            elif value_type is dict:
                for key in set().union(*matches):
                    stack.append(
                        (
                            f"{path}.{key}",
                            [value[key] for value in matches if key in value],
                        )
                    )
    return counts
