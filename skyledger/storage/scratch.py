"""Working space in the shared folder that ``spark.checkpoint.dir`` names.

Everything kept here outlives an executor, so a job that loses one carries on.
"""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skyledger.storage.files import hadoop_path

log = logging.getLogger(__name__)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root for output that must persist after the call."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str | None = None) -> Iterator[str]:
    """Yield a unique directory path. The directory is deleted on success and kept for debugging on error."""
    temp_dir = f"{parent or get_scratch_root(spark)}/work-{uuid.uuid4().hex}"
    yield temp_dir
    fs, jvm_path = hadoop_path(spark, temp_dir)
    fs.delete(jvm_path, True)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly compute ``df`` and truncate its lineage with a reliable checkpoint."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``df`` to a new Parquet directory and read it back to enable pruning and data skipping."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)
