"""Helpers for running streaming jobs and replaying archived rows through them."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.functions.times import from_micros, timestamp_literal
from skyledger.schemas import TIMESTAMP, struct_of
from skyledger.storage.scratch import temporary_folder


class StreamJob(Protocol):
    """A job that incrementally updates a persisted result from micro-batches."""

    # The fields that the job reads. Input files may contain additional fields.
    input_schema: StructType

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. The last batch may be redelivered after a restart."""

    def result(self) -> DataFrame:
        """Return the current persisted result."""


def start(
    job: StreamJob, stream: DataFrame, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start the job with a trigger ``interval`` such as ``"3 hours"``, or run once over available data if omitted."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(job.absorb).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def watch(
    spark: SparkSession,
    job: StreamJob,
    input_dir: str,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the job on a stream of the Parquet files arriving in ``input_dir``."""
    return start(
        job,
        spark.readStream.schema(job.input_schema).parquet(input_dir),
        checkpoint_dir,
        interval,
    )


def replay(
    spark: SparkSession, job: StreamJob, archive_path: str, arrival_col: str
) -> DataFrame:
    """Stream a Parquet archive through the job in ``arrival_col`` order and return the job's result.

    The stream is stopped halfway and resumed from its checkpoint to simulate a production restart.
    """
    schema = job.input_schema
    if arrival_col not in schema.names:
        schema = struct_of(schema, **{arrival_col: TIMESTAMP})
    with temporary_folder(spark) as temp_dir:
        for batch in split_at_median(
            spark.read.schema(schema).parquet(archive_path), arrival_col
        ):
            batch.write.parquet(f"{temp_dir}/inbox", mode="append")
            watch(
                spark, job, f"{temp_dir}/inbox", f"{temp_dir}/progress"
            ).awaitTermination()
    return job.result()


def split_at_median(df: DataFrame, timestamp_col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those at or before the approximate median of a non-null timestamp column and those after it."""
    (median,) = df.select(
        percentile_approx(unix_micros(timestamp_col), 0.5, 100)
    ).first()
    in_first_half = col(timestamp_col) <= timestamp_literal(from_micros(median or 0))
    return df.filter(in_first_half), df.filter(~in_first_half)
