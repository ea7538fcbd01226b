"""Parse, validate and explode JSON payloads into raw records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    posexplode,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from skyledger.functions.strict_json import parse_json_object
from skyledger.schemas import (
    DOCUMENT_SCHEMA,
    DOUBLE,
    LONG,
    PAYLOAD_SCHEMA,
    STRING,
    struct_of,
)

VALID = "ok"

_CITY_SCHEMA = DOCUMENT_SCHEMA["city"].dataType
# Only the fields needed to validate a document and count its records, at half the cost of a full parse.
MINIMAL_DOCUMENT_SCHEMA = struct_of(
    city=_CITY_SCHEMA, list=ArrayType(struct_of(dt=LONG))
)
# Only the fields needed to determine which records pass cleaning.
TEMPERATURE_DOCUMENT_SCHEMA = struct_of(
    city=_CITY_SCHEMA, list=ArrayType(struct_of(dt=LONG, main=struct_of(temp=DOUBLE)))
)

REJECTED_PAYLOAD_SCHEMA = struct_of(PAYLOAD_SCHEMA, verdict=STRING)


def parse_payloads(
    payloads_df: DataFrame, schema: StructType = DOCUMENT_SCHEMA
) -> DataFrame:
    """Parse each body and add ``city``, ``list`` and ``verdict`` columns. Invalid bodies never fail the job.

    The verdict is the first match among ``malformed`` (not a single complete JSON object), ``no_list``,
    ``no_city`` and ``bad_city`` (no integer id or no string name), otherwise ``ok``. ``body`` is set to null
    for ``ok`` payloads to reduce the data volume downstream.
    """
    # Wrap the parse in a generator so it runs once per document. With a plain column, the optimizer would
    # repeat the parse in every pushed-down filter.
    document = explode(array(parse_json_object("body", schema))).alias("_document")
    parsed_df = payloads_df.select("*", document)
    city = col("_document.city")
    entries = col("_document.list")
    verdict = (
        when(col("_document").isNull(), "malformed")
        .when(entries.isNull(), "no_list")
        .when(city.isNull(), "no_city")
        .when(city["id"].isNull() | city["name"].isNull(), "bad_city")
        .otherwise(VALID)
    )
    return (
        parsed_df.withColumns({"city": city, "list": entries, "verdict": verdict})
        .withColumn("body", when(col("verdict") != VALID, col("body")))
        .drop("_document")
    )


def split_valid(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split payloads into valid and rejected DataFrames. Rejected rows retain their body and verdict."""
    is_valid = col("verdict") == VALID
    return parsed_df.filter(is_valid).drop("body", "verdict"), parsed_df.filter(
        ~is_valid
    ).drop("city", "list")


def explode_payloads(valid_df: DataFrame) -> DataFrame:
    """Explode ``list`` into raw records with a ``list_index``. Duplicates are kept and share a ``record_id``.

    The city is read from the body because the provider may return the parent city for a requested district.
    """
    passthrough_cols = [
        column for column in valid_df.columns if column not in ("city", "list")
    ]
    city_cols = [col("city.id").alias("city_id"), col("city.name").alias("city_name")]
    exploded_df = valid_df.select(
        *passthrough_cols, *city_cols, posexplode("list").alias("list_index", "entry")
    )
    record_id = xxhash64("payload_id", "list_index").alias("record_id")
    return exploded_df.select(
        record_id, *passthrough_cols, "list_index", "city_id", "city_name", "entry.*"
    )


def payload_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return one row per payload with its copy count, verdict and, if valid, a summary of its contents."""
    is_valid = col("verdict") == VALID
    verdicts_df = parsed_df.select(
        "payload_id",
        "verdict",
        when(is_valid, col("city.id")).alias("city_id"),
        when(is_valid, size("list")).alias("record_count"),
        when(is_valid, col("city.id") != col("requested_id")).alias("redirected"),
    )
    counts_df = verdicts_df.groupBy(verdicts_df.columns).agg(count("*").alias("copies"))
    return counts_df.select("payload_id", "copies", *verdicts_df.columns[1:])


def record_counts(valid_df: DataFrame) -> DataFrame:
    """Count records per fetch and city. Rows with a null ``city_id`` hold the total for each fetch."""
    sizes_df = valid_df.select(
        "fetched_at", col("city.id").alias("city_id"), size("list").alias("records")
    )
    grouping_sets = [("fetched_at", "city_id"), ("fetched_at",)]
    return sizes_df.groupingSets(grouping_sets, "fetched_at", "city_id").agg(
        F.sum("records").alias("records")
    )
