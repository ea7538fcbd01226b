"""Landing zone for raw provider response bodies, stored unchanged until they are parsed.

Files are JSON Lines, with one line per document and the body stored as a string. This preserves multiline and
malformed bodies, and produces a few splittable files instead of one small file per city.
"""

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import StructType

from skyledger.functions.times import timestamp_literal, to_micros
from skyledger.schemas import LONG, PAYLOAD_SCHEMA, STRING, empty_dataframe, struct_of
from skyledger.storage.files import (
    exists,
    make_folder,
    mark,
    list_marked_folders,
    glob_paths,
    qualify_path,
    write_line,
)

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_LANDED = "_LANDED"
_PART = "_PART"
_COMPLETE = "_COMPLETE"

# Each completed fetch has a one-line manifest in ``manifests`` that points to its raw records or documents folder.
MANIFEST_SCHEMA = struct_of(run_id=LONG, folder=STRING, records=LONG, documents=STRING)


def land_payloads(payloads: DataFrame, folder: str) -> None:
    """Write the payloads as JSON files to a new subfolder, then mark that delivery as complete."""
    _write_delivery(payloads, folder, _LANDED)


def land_part(payloads: DataFrame, folder: str) -> None:
    """Write one part like ``land_payloads``, but leave it uncommitted until ``mark_complete`` marks the folder."""
    _write_delivery(payloads, folder, _PART)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the completion marker indicating that all parts in the folder have landed."""
    mark(spark, folder, _COMPLETE)


def write_manifest(
    spark: SparkSession, landing_root: str, fetched_at: datetime, folder: str
) -> None:
    """Write the manifest for a completed document fetch, unless it already exists."""
    run_id = to_micros(fetched_at)
    manifest_folder = f"{landing_root}/manifests"
    if not exists(spark, f"{manifest_folder}/fetch-{run_id}.json"):
        manifest_json = json.dumps(
            {"run_id": run_id, "documents": qualify_path(spark, folder)}
        )
        write_line(spark, manifest_folder, f"fetch-{run_id}.json", manifest_json)


def manifest_stream(spark: SparkSession, landing_root: str) -> DataFrame:
    """Stream the manifests of completed fetches. The stream can start before the first manifest exists."""
    make_folder(spark, f"{landing_root}/manifests")
    return (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("mode", "FAILFAST")
        .json(f"{landing_root}/manifests")
    )


def is_landed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a completed delivery."""
    return bool(_list_deliveries(spark, folder))


def read_landed(
    spark: SparkSession, folder: str, schema: StructType = PAYLOAD_SCHEMA
) -> DataFrame:
    """Read the completed deliveries in a folder, or in all folders matching a glob pattern.

    Malformed bodies are returned as data, but a malformed line indicates a corrupt file and fails the job.
    """
    deliveries = _list_deliveries(spark, folder)
    if not deliveries:
        raise FileNotFoundError(f"Nothing has landed in {folder}")
    return _read_deliveries(spark, deliveries, schema)


def read_parts(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the parts that have landed so far, or return an empty DataFrame if there are none."""
    parts = list_marked_folders(spark, folder, _PART)
    return (
        _read_deliveries(spark, parts, schema)
        if parts
        else empty_dataframe(spark, schema)
    )


def read_documents(spark: SparkSession, folder: str, fetched_at: datetime) -> DataFrame:
    """Read raw documents saved by other tools, one per file, as the payloads of a single fetch."""
    return spark.read.text(folder, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("payload_id"),
        timestamp_literal(fetched_at).alias("fetched_at"),
        col("_metadata.file_modification_time").alias("landed_at"),
        lit(None).cast("long").alias("requested_id"),
        col("value").alias("body"),
    )


def _write_delivery(payloads: DataFrame, folder: str, marker: str) -> None:
    delivery_path = f"{folder}/{uuid.uuid4().hex}"
    payloads.write.options(**_JSON_OPTIONS).json(delivery_path)
    mark(payloads.sparkSession, delivery_path, marker)


def _list_deliveries(spark: SparkSession, folder: str) -> list[str]:
    completed_folders = [
        marker.removesuffix(f"/{_COMPLETE}")
        for marker in glob_paths(spark, f"{folder}/{_COMPLETE}")
    ]
    parts = [
        part
        for fetch_folder in completed_folders
        for part in list_marked_folders(spark, fetch_folder, _PART)
    ]
    return list_marked_folders(spark, folder, _LANDED) + parts


def _read_deliveries(
    spark: SparkSession, deliveries: list[str], schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_JSON_OPTIONS)
        .json(deliveries)
    )
