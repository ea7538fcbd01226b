"""Read and write a corpus as a single stream of token ids in compressed files (see ``pfor`` for the format).

A token folder contains the files under ``data`` and a Parquet ``manifest`` that lists them in stream order. Each task
attempt writes to unique file names, and Spark commits manifest rows only for successful attempts. Orphaned files from
a lost executor are therefore never read, and a folder without a manifest is incomplete.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, substring

from skyledger.llm import pfor
from skyledger.llm.offsets import with_exclusive_prefix_sum
from skyledger.llm.text import lengths_to_offsets, select_id_and_text, slice_batches
from skyledger.llm.tokens import (
    ENCODING_SLICE_BYTES,
    to_binary_array,
    get_encoder,
    broadcast_tokenizer,
)
from skyledger.storage.files import make_folder, qualify_path

_MANIFEST_SCHEMA = (
    "part int, number int, file string, n_documents long, n_tokens long, n_bytes long"
)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_path: str, eos_id: int
) -> None:
    """Tokenize documents in ascending ``doc_id`` order into a new token folder, appending ``eos_id`` to each.

    ``tokenizer_path`` points to a ``tokenizers`` definition. Null ids sort first, and ties on id are broken by text.
    An empty text is encoded as just ``eos_id``. Raises an error if the folder already has a manifest.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    data_uri = qualify_path(spark, f"{folder}/data")
    make_folder(spark, data_uri)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(data_uri)
        attempt_id = uuid.uuid4().hex
        for file_index, batch in enumerate(
            slice_batches(batches, ENCODING_SLICE_BYTES)
        ):
            ids, offsets = get_encoder(tokenizer_broadcast).encode(
                batch["text"], eos_id
            )
            documents = np.zeros(batch.num_rows, pfor.DOCUMENT_DTYPE)
            documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
            documents["has_id"] = (
                batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
            )
            documents["n_ids"] = np.diff(offsets)
            content = pfor.encode(documents, ids)
            name = f"tokens-{batch['part'][0].as_py():06d}-{file_index:04d}-{attempt_id}.pfor"
            with filesystem.open_output_stream(f"{path}/{name}") as file:
                file.write(content)
            entry = {
                "file": [name],
                "n_documents": [batch.num_rows],
                "n_tokens": [len(ids)],
                "n_bytes": [len(content)],
            }
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "number": pa.array([file_index], pa.int32()),
                    **entry,
                }
            )

    # Including a text prefix in the partition key lets a heavily skewed id spread across several tasks.
    partitioned_df = select_id_and_text(docs).repartitionByRange(
        "doc_id", substring("text", 1, 32)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    manifest = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
        write_files, _MANIFEST_SCHEMA
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its name, its document, token and byte counts, and its ``start`` stream offset."""
    manifest = (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{folder}/manifest")
        .withColumn("_stream", lit(0))
    )
    return with_exclusive_prefix_sum(
        manifest, col("n_tokens"), "start", "_stream", "part", ["number"]
    ).drop("_stream")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian uint32 token ids.
    """
    data_uri = qualify_path(spark, f"{folder}/data")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(data_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(f"{path}/{entry['file']}") as file:
                    reader = pfor.Reader(file)
                    ids = reader.read(0, reader.n_ids)
                offsets = lengths_to_offsets(reader.documents["n_ids"])
                doc_ids = pa.array(
                    reader.documents["doc_id"].copy(), mask=~reader.documents["has_id"]
                )
                spans = {
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        **spans,
                        "ids": to_binary_array(ids, offsets, "<u4"),
                    }
                )

    manifest = read_manifest(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = manifest.repartitionById(n_partitions, col("part")).select(
        "file", "start"
    )
    return partitioned_df.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a fully qualified Hadoop URI."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
