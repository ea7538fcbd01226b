"""City identity checks: reconcile provider cities with the city list and detect ambiguous names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from skyledger.functions.text import normalize_name
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import join_null_safe
from skyledger.sources.payloads import MINIMAL_DOCUMENT_SCHEMA, parse_payloads


def city_directory(payloads: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per city in the payloads, with its latest name, left-joined to the city list."""
    documents = parse_payloads(payloads, MINIMAL_DOCUMENT_SCHEMA).filter(
        all_not_null("city.id", "city.name")
    )
    provider_cities = documents.groupBy(col("city.id").alias("city_id")).agg(
        F.max(struct("fetched_at", "payload_id", "city.name"))["name"].alias(
            "city_name"
        ),
        count_distinct("city.name").alias("spellings"),
        count_distinct("requested_id").alias("requested_places"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    listed_cities = cities.select(
        "city_id", lit(True).alias("listed"), col("city_name").alias("listed_name")
    )
    return provider_cities.join(listed_cities.distinct(), "city_id", "left").fillna(
        {"listed": False}
    )


def city_name_collisions(records: DataFrame) -> DataFrame:
    """Find names with multiple city IDs or spellings after normalizing case and accents.

    Grouping by raw name merges cities that share a name and splits cities with multiple spellings.
    """
    name_counts = (
        records.filter(all_not_null("city_id", "city_name"))
        .groupBy("city_name", "city_id")
        .agg(count_distinct("record_id").alias("records"))
    )
    normalized_names = (
        name_counts.select("city_name")
        .distinct()
        .withColumn("folded_name", normalize_name("city_name"))
    )
    name_counts = join_null_safe(name_counts, normalized_names, ["city_name"])
    grouped_counts = name_counts.groupingSets(
        [("folded_name", "city_name"), ("folded_name", "city_id")],
        "folded_name",
        "city_name",
        "city_id",
    ).agg(F.sum("records").alias("records"))
    is_spelling = all_not_null("city_name")
    name_stats = grouped_counts.groupBy("folded_name").agg(
        count("city_id").alias("city_ids"),
        count("city_name").alias("spellings"),
        F.min(when(is_spelling, struct(-col("records"), "city_name")))[
            "city_name"
        ].alias("usual_spelling"),
        F.sum(when(is_spelling, col("records"))).alias("records"),
    )
    return name_stats.filter((col("city_ids") > 1) | (col("spellings") > 1))
