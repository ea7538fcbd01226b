"""The list of cities to fetch."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# Cities to fetch when no list is given, mapped to their provider IDs.
DEFAULT_CITIES = {
    "Sao Paulo": 3448439,
    "Rio de Janeiro": 3451190,
    "Salvador": 3450554,
    "Curitiba": 3464975,
    "Porto Alegre": 3452925,
}


def read_cities(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read a city list with a ``city_id`` column from Parquet or CSV with a header; default to ``DEFAULT_CITIES``."""
    if path is None:
        columns = {
            "city_id": list(DEFAULT_CITIES.values()),
            "city_name": list(DEFAULT_CITIES),
        }
        return spark.createDataFrame(pa.table(columns))
    cities = (
        spark.read.csv(path, header=True)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return cities.withColumn("city_id", col("city_id").cast("long"))
