"""Logistic regression pipeline shared by the scoring models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_lake.operators.frames import union_all
from ledger_lake.sources.scratch import Scratch

_HASHED_FEATURES = 1024
_REGULARISATION = 0.01
_MAX_ITERATIONS = 30


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], num_classes: int = 2
) -> PipelineModel:
    """Fit a classifier on the class index ``label``, using ``weight`` as an optional sample weight.

    String features are hashed as categoricals and need no vocabulary; null features are ignored.
    One all-null example is added per class so that fitting succeeds with few or no labels.
    """
    spark = examples.sparkSession
    prior = spark.range(num_classes, numPartitions=1).select(F.col("id").alias("label"))
    weight = F.coalesce(*(["weight"] if "weight" in examples.columns else []), F.lit(1))
    train_df = union_all([examples, prior]).select(
        *feature_cols, "label", weight.alias("weight")
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="weight", regParam=_REGULARISATION, maxIter=_MAX_ITERATIONS
        ),
    ]
    with Scratch(spark) as scratch:
        model = Pipeline(stages=stages).fit(scratch.keep(train_df))
    # Drop the training summary: it references the session and would be serialised into every
    # scoring task, and Spark 4.1 cannot serialise a session that has used observed metrics.
    model.stages[-1]._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def predict_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probabilities``, an array with one entry per class, to a DataFrame of features."""
    scored = model.transform(df)
    return scored.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )
