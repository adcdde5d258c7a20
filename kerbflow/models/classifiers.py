"""Classifiers to impute or validate labels: weather condition from sensor readings, incident type from text."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbflow.feeds import EMERGENCY, WEATHER
from kerbflow.functions.domains import REPORT_TYPES, WEATHER_CONDITIONS, plausible
from kerbflow.functions.expressions import all_not_null
from kerbflow.models import TRAINING_CUTOFF
from kerbflow.sources.tables import read_history
from kerbflow.storage.scratch import materialize

_SENSOR_COLUMNS = [
    "temperature",
    "precipitation",
    "wind_speed",
    "humidity",
    "air_quality_index",
]
# Sentinel below every valid measurement, so the decision tree can split missing values into their own branch.
_MISSING_VALUE = -1.0
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def classify_weather(
    weather: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the weather records outside the training set with their `label` and `predicted` condition."""
    feature_exprs = {
        f"{name}_input": F.coalesce(plausible(name), F.lit(_MISSING_VALUE))
        for name in _SENSOR_COLUMNS
    }
    stages = [
        VectorAssembler(inputCols=list(feature_exprs), outputCol="features"),
        DecisionTreeClassifier(
            labelCol="label_index",
            maxDepth=6,
            maxBins=128,
            minInstancesPerNode=10,
            seed=0,
        ),
    ]
    labelled = _with_label(
        weather.withColumns(feature_exprs), "weather_condition", WEATHER_CONDITIONS
    )
    return _train_and_predict(labelled, stages, WEATHER_CONDITIONS, cutoff).drop(
        *feature_exprs
    )


def classify_reports(
    reports: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the first report of each incident outside the training set with its `label` and `predicted` type."""
    first_report = F.min(
        F.struct("timestamp", "description", F.isnull("type").alias("untyped"), "type")
    )
    incidents = (
        reports.filter(all_not_null("incident_id", "timestamp", "description"))
        .groupBy("incident_id")
        .agg(first_report.alias("report"))
        .select("incident_id", "report.timestamp", "report.description", "report.type")
        .withColumn(
            "words",
            F.array_distinct(
                F.regexp_extract_all(F.lower("description"), F.lit(_WORD_PATTERN), 0)
            ),
        )
    )
    stages = [
        HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 16),
        # Most hash buckets are empty, so the default smoothing of 1 would outweigh the observed term counts.
        NaiveBayes(labelCol="label_index", smoothing=0.01),
    ]
    labelled = materialize(
        _with_label(incidents, "type", REPORT_TYPES), "incident-texts"
    )
    return _train_and_predict(labelled, stages, REPORT_TYPES, cutoff).drop("words")


def _with_label(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    return df.withColumn("label", F.when(F.col(column).isin(*labels), F.col(column)))


def _train_and_predict(
    df: DataFrame,
    stages: list[Transformer | Estimator],
    labels: Sequence[str],
    cutoff: datetime,
) -> DataFrame:
    is_training = (F.isnotnull("label") & (F.col("timestamp") < cutoff)).eqNullSafe(
        True
    )
    train_df = df.filter(is_training)
    inference_df = df.filter(~is_training)
    classes = sorted(row.label for row in train_df.select("label").distinct().collect())
    if len(classes) < 2:
        return inference_df.withColumn("predicted", F.lit((classes or labels)[0]))

    index = (F.array_position(F.lit(classes), F.col("label")) - 1).cast("double")
    indexed = train_df.select(
        "*",
        index.alias(
            "label_index", metadata={"ml_attr": {"type": "nominal", "vals": classes}}
        ),
    )
    scored = Pipeline(stages=stages).fit(indexed).transform(inference_df)
    return scored.select(
        *df.columns, F.lit(classes)[F.col("prediction").cast("int")].alias("predicted")
    )


def infer_weather_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the weather condition from numeric sensor readings, to impute or validate the reported value."""
    return classify_weather(read_history(spark, data_dir, WEATHER)).select(
        "id", "timestamp", "label", "predicted"
    )


def classify_incident_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each incident's type from its free-text description, to route reports with a missing type."""
    return classify_reports(read_history(spark, data_dir, EMERGENCY)).select(
        "incident_id", "label", "predicted"
    )
