"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the snapshot directory. Every stage except the last
preserves its input columns. Handling of nulls, duplicate rows and empty input follows the underlying operator in
``skyledger.llm``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from skyledger.llm import (
    jaccard_join,
    pattern_packing,
    rule_ledger,
    secret_owners,
    source_mix,
)
from skyledger.llm.queries import PACKING_END_ID, MIX_CONFIG, TOKENIZER
from skyledger.llm.tokens import get_tokenizer_path
from skyledger.session import configure
from skyledger.sources.snapshot import read_table
from skyledger.storage.scratch import new_scratch_path, materialise_to_parquet


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including those with null or empty text."""
    configure(spark)
    return rule_ledger.filter_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    configure(spark)
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``, if present, to the redacted text length. No rows are dropped."""
    configure(spark)
    redacted_df = secret_owners.redact(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target and shuffle the documents. Upsampled copies keep their id."""
    configure(spark)
    return source_mix.mix(docs, MIX_CONFIG)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, into sequences of at most 2,048 tokens that list their documents."""
    configure(spark)
    return pattern_packing.assemble(
        pattern_packing.pack(docs, get_tokenizer_path(TOKENIZER), PACKING_END_ID)
    )


STAGES = [
    ("quality_rules", apply_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents, materialising each output as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialise_to_parquet(
            stage(spark, docs, sf_dir), f"{scratch_dir}/{name}"
        )
    return docs
