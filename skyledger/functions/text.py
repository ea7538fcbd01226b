"""Normalisation of the provider's free-text fields."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim


def normalize_condition(condition: Column | str) -> Column:
    """Trim and lowercase a weather condition."""
    return lower(trim(condition))


def normalize_name(name: Column | str) -> Column:
    """Strip accents from a name, then lowercase and trim it.

    Spark has no Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names to limit the cost.
    """
    return pandas_udf(_normalize_name_series, "string")(name)


def _normalize_name_series(names: pd.Series) -> pd.Series:
    return names.map(_normalize_string, na_action="ignore")


def _normalize_string(name: str) -> str:
    base_chars = (
        c
        for c in unicodedata.normalize("NFD", name)
        if not unicodedata.category(c).startswith("M")
    )
    return "".join(base_chars).lower().strip(" ")
