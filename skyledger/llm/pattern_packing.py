"""Pack tokenised documents into as few fixed-size training sequences as possible, without unnecessary splits.

Texts are tokenised once. The packing plan is computed from the histogram of piece lengths alone (see
``length_patterns``). Each piece is then assigned a position based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
)

from skyledger.llm.length_patterns import Layout, plan_layouts
from skyledger.llm.offsets import with_exclusive_prefix_sum
from skyledger.llm.text import select_id_and_text, slice_batches, segment_positions
from skyledger.llm.tokens import (
    ENCODING_SLICE_BYTES,
    to_binary_array,
    get_encoder,
    broadcast_tokenizer,
)
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet

CAPACITY = 2048


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    id_dtype: str = "<u2",
) -> DataFrame:
    """Pack each document, terminated by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full-size pieces plus a remainder. Returns one row per
    piece: ``doc_id``, the ``piece`` index and ``start`` offset within the document, ``length``, ``ids`` (binary, with
    NumPy dtype ``id_dtype``), ``sequence_id`` and the ``offset`` within that sequence. Sequences are numbered from 0
    and have no gaps.

    An empty text produces a one-token piece. Duplicate rows are packed separately. A token id that overflows
    ``id_dtype`` raises an error. ``tokenizer_path`` points to a ``tokenizers`` definition.
    """
    spark = docs.sparkSession
    pieces = materialise_to_parquet(
        _tokenize_and_split(docs, tokenizer_path, end_id, capacity, id_dtype),
        new_scratch_path(spark, "pieces"),
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    slots = _build_layout_slots(spark, plan_layouts(histogram))

    ranked = with_exclusive_prefix_sum(
        pieces, lit(1), "_rank", "length", "_task", ["_number"]
    )
    rank_in_slot = col("_rank") - col("first_rank")
    return (
        ranked.join(broadcast(slots), "length")
        .filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
        .select(
            *("doc_id", "piece", "start", "length", "ids"),
            (col("first_sequence") + rank_in_slot % col("sequences")).alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + floor(rank_in_slot / col("sequences")) * col("length")
            ).alias("offset"),
        )
    )


def assemble(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the output of ``pack`` into one row per sequence: ``sequence_id``, ``n_tokens``, unpadded ``ids``,
    and the ordered ``doc_ids``, ``starts`` and ``lengths`` of its pieces, for attention masks and provenance.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        *(
            col(f"pieces.{field}").alias(f"{field}s")
            for field in ("doc_id", "start", "length")
        ),
    )


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_dtype: str
) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            ids, doc_offsets = get_encoder(tokenizer_broadcast).encode(
                batch["text"], end_id
            )
            if ids.max() > np.iinfo(id_dtype).max:
                raise ValueError(
                    f"The token id {ids.max()} does not fit the type {id_dtype}"
                )
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            row_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece_indices = segment_positions(piece_counts)
            piece_offsets = np.append(
                doc_offsets[row_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets, id_dtype),
                }
            )

    pieces = select_id_and_text(docs).mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )
    # Record the source partition so that pieces of a common length can be ranked in per-partition chunks.
    return pieces.withColumns(
        {"_task": spark_partition_id(), "_number": monotonically_increasing_id()}
    )


def _build_layout_slots(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Build a lookup table with one row per run in each layout, giving the range of piece ranks assigned to it.

    Each layout exhausts a length or a pattern, so the number of layouts is a small multiple of the capacity.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for layout in layouts:
        offset = 0
        for length, pieces_per_sequence in layout.runs:
            rows.append(
                (
                    length,
                    next_rank[length],
                    pieces_per_sequence * layout.count,
                    first_sequence,
                    layout.count,
                    offset,
                )
            )
            next_rank[length] += pieces_per_sequence * layout.count
            offset += pieces_per_sequence * length
        first_sequence += layout.count
    column_names = [
        "length",
        "first_rank",
        "pieces",
        "first_sequence",
        "sequences",
        "first_offset",
    ]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(column_names)).T),
            column_names,
        )
    )
