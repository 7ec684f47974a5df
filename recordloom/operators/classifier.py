"""Train, save and evaluate a binary classifier on a feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.sinks.filesystem import require_path_absent
from recordloom.sinks.ledger import write_report
from recordloom.workspace import checkpoint, checkpoint_measured

_NEUTRAL_SCORE = 0.5


def train_and_score(
    df: DataFrame, feature_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Train on ``for_training`` rows with a non-null boolean ``label``, and ``score`` the rest.

    Features may be numeric, categorical or boolean, and may be null. Feature hashing avoids an
    unbounded vocabulary and handles unseen categories. Saves the model to ``<output_dir>/model``
    and its metrics on the labelled holdout rows to ``<output_dir>/report.json``.
    """
    require_path_absent(df.sparkSession, output_dir)
    is_training = F.col("for_training").eqNullSafe(True) & F.isnotnull("label")
    df, counts = checkpoint_measured(
        df,
        **_label_counts("training", is_training),
        **_label_counts("held_out", ~is_training),
    )
    df = df.withColumn("_label", F.col("label").cast("double"))

    has_both_classes = counts["n_training_yes"] and counts["n_training_no"]
    model = (
        _fit(df.filter(is_training), feature_cols)
        if has_both_classes
        else PipelineModel([])
    )
    model.save(f"{output_dir}/model")

    # Use the saved model: the fitted one holds a training summary and cannot be sent to executors.
    scored = score_with_saved_model(df.filter(~is_training), output_dir)
    metrics = {**counts, "area_under_roc": None}
    if counts["n_held_out_yes"] and counts["n_held_out_no"]:
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="score", labelCol="_label"
        )
        metrics["area_under_roc"] = evaluator.evaluate(
            scored.filter("label IS NOT NULL")
        )
    write_report(df.sparkSession, output_dir, metrics)
    return scored.drop("_label")


def score_with_saved_model(df: DataFrame, folder: str) -> DataFrame:
    """Add a ``score`` column using the model that :func:`train_and_score` saved in ``folder``."""
    model = PipelineModel.load(f"{folder}/model")
    # The pipeline has no stages if a class was missing from training, so use a neutral score.
    score = (
        vector_to_array(F.col("probability"))[1]
        if model.stages
        else F.lit(_NEUTRAL_SCORE)
    )
    return model.transform(df).select(*df.columns, score.alias("score"))


def _fit(df: DataFrame, feature_cols: Sequence[str]) -> PipelineModel:
    """Fit on distinct examples weighted by count, so each solver iteration reads fewer rows."""
    weighted = checkpoint(
        df.groupBy(*feature_cols, "_label").agg(F.count("*").alias("_weight"))
    )
    hasher = FeatureHasher(
        numFeatures=1 << 12, inputCols=feature_cols, outputCol="features"
    )
    classifier = LogisticRegression(
        labelCol="_label", weightCol="_weight", regParam=0.01, tol=1e-4
    )
    return Pipeline(stages=[hasher, classifier]).fit(weighted)


def _label_counts(split_name: str, in_split: Column) -> dict[str, Column]:
    return {
        f"n_{split_name}_yes": F.count_if(in_split & F.col("label")),
        f"n_{split_name}_no": F.count_if(in_split & ~F.col("label")),
    }
