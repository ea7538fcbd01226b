"""Classify the weather condition from the numeric measures, to impute it where the provider omitted it."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, rint, when

from skyledger.functions.text import normalize_condition
from skyledger.quality.plausibility import VALID_RANGES
from skyledger.sources.records import MEASURES, flatten_records
from skyledger.storage.scratch import checkpoint_reliably

# The measures used as features, each mapped to the bin width used to discretise it.
FEATURE_STEPS = {"main.temp": 1.0, "main.humidity": 2.0, "wind.speed": 3.0, "pop": 0.01}

# Sentinel for a missing or out-of-range measure. It is below every valid value, so a tree split can isolate it.
_UNKNOWN = -1.0


def build_condition_examples(records: DataFrame) -> DataFrame:
    """Return deduplicated records with their ``given_label`` (null if absent) and binned features."""
    pop = col("pop")
    flattened = flatten_records(records).withColumn(
        "pop", when(pop > 1, pop / 100).otherwise(pop)
    )
    features = []
    for path, bin_width in FEATURE_STEPS.items():
        value = col(MEASURES[path])
        binned = when(value.between(*VALID_RANGES[path]), rint(value / bin_width))
        features.append(binned.otherwise(_UNKNOWN).alias(MEASURES[path]))
    label = normalize_condition("weather_main").alias("given_label")
    return flattened.select("record_id", "fetched_at", label, *features).distinct()


def fit_condition_model(
    examples: DataFrame, max_depth: int = 7
) -> PipelineModel | None:
    """Fit a decision tree on the labelled rows from ``build_condition_examples``; return ``None`` if there are none.

    Identical examples are first aggregated into one weighted row. Every record and label still contributes, but
    training iterates over a table whose size is bounded by the feature bins and the provider's list of conditions.
    """
    features = [MEASURES[path] for path in FEATURE_STEPS]
    weighted = checkpoint_reliably(
        examples.dropna(subset=["given_label"])
        .groupBy("given_label", *features)
        .count()
    )
    labels = sorted(
        label for (label,) in weighted.select("given_label").distinct().collect()
    )
    if not labels:
        return None
    label_indexer = StringIndexerModel.from_labels(labels, "given_label", "label")
    stages = [
        VectorAssembler(inputCols=features, outputCol="features"),
        DecisionTreeClassifier(
            maxDepth=max_depth, maxBins=128, weightCol="count", seed=0
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_label", labels=labels
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(weighted))


def predict_conditions(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return ``record_id``, ``given_label`` and ``predicted_label``, which is null only if ``model`` is ``None``."""
    if model is None:
        predictions = examples.withColumn("predicted_label", lit(None).cast("string"))
    else:
        predictions = model.transform(examples)
    return predictions.select("record_id", "given_label", "predicted_label")
