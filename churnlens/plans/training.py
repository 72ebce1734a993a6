"""Stage three: profile and split the feature table, fit both models on the
train side, score the test side and report test metrics.

The feature table is materialised once (a reliable checkpoint in the shared
checkpoint folder), so the split, the fitted statistics and every MLlib
iteration read stored rows instead of recomputing the feature plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import metrics, models, prepare, profile
from churnlens.operators.prepare import KEY, LABEL
from churnlens.session import store_table


@dataclass
class Trained:
    prep: prepare.FittedPrep
    prep_model: PipelineModel
    logistic: object
    forest: object
    split: DataFrame
    predictions: DataFrame

    @property
    def feature_names(self) -> list[str]:
        return self.prep.feature_names


def model_frame(features: DataFrame, keys: Sequence[str] = (KEY,)) -> tuple[DataFrame, prepare.InputRoles]:
    """Keys, integer label and the model inputs (booleans as numbers)."""
    profile.require_label(features)
    roles = prepare.model_inputs(features)
    cols = [*keys, F.col(LABEL).cast("int").alias(LABEL), *roles.numeric, *roles.categorical]
    return prepare.booleans_as_double(features.select(*cols)), roles


def materialize(df: DataFrame, name: str = "model-frame") -> DataFrame:
    """Store the rows in the shared checkpoint folder and read them back."""
    return store_table(df, name)


@dataclass
class TrainingData:
    """Both sides of the split as feature vectors, prepared by what the train side shows."""

    prep: prepare.FittedPrep
    prep_model: PipelineModel
    split: DataFrame
    train: DataFrame
    test: DataFrame


def prepare_training(features: DataFrame, seed: int = 42, test_share: float = 0.25) -> TrainingData:
    frame, roles = model_frame(features)
    return prepare_sides(materialize(prepare.stratified_split(frame, LABEL, KEY, test_share, seed)), roles)


def prepare_sides(split: DataFrame, roles: prepare.InputRoles, keys: Sequence[str] = (KEY,)) -> TrainingData:
    """Vectors of the stored rows of ``split``, whose column ``split`` says 'train' or 'test'."""
    train = split.where(F.col("split") == "train")
    prep = prepare.fit_prep(train, roles)
    prep_model = prepare.prep_model(prep)
    weighted = prepare.balanced_weights(train)
    train_x = materialize(prep_model.transform(weighted).select(*keys, LABEL, models.WEIGHT,
                                                                 prepare.FEATURES))
    return TrainingData(prep, prep_model, split, train_x,
                        prep_model.transform(split.where(F.col("split") == "test")))


def fit_models(features: DataFrame, forest: models.ForestParams = models.ForestParams(),
               seed: int = 42, test_share: float = 0.25) -> Trained:
    data = prepare_training(features, seed, test_share)
    logistic = models.fit_logistic(data.train)
    forest_model = models.fit_forest(data.train, forest)
    scored = forest_model.transform(logistic.transform(data.test))
    predictions = (scored
                   .select(KEY, F.col(LABEL).alias("y_true"),
                           models.vector_to_array("lr_probability")[1].alias("p_churn_logreg"),
                           models.vector_to_array("rf_probability")[1].alias("p_churn_rf"))
                   .withColumn("y_pred_logreg_0_5", (F.col("p_churn_logreg") >= 0.5).cast("int"))
                   .withColumn("y_pred_rf_0_5", (F.col("p_churn_rf") >= 0.5).cast("int"))
                   .select(KEY, "y_true", "p_churn_logreg", "y_pred_logreg_0_5", "p_churn_rf",
                           "y_pred_rf_0_5"))
    # scored once: every metric report scans the predictions several times, and
    # each scan would otherwise ship and run both models again
    return Trained(data.prep, data.prep_model, logistic, forest_model, data.split,
                   materialize(predictions, "test-predictions"))


def long_scores(predictions: DataFrame) -> DataFrame:
    """Test predictions as (model, label, score) rows for the metric operators."""
    return predictions.select(KEY, F.col("y_true").alias("outcome"), F.inline(F.array(
        F.struct(F.lit("logistic_regression").alias("model"), F.col("p_churn_logreg").alias("p_churn")),
        F.struct(F.lit("random_forest").alias("model"), F.col("p_churn_rf").alias("p_churn")))))


def test_metrics(predictions: DataFrame) -> DataFrame:
    """One row per model: AUC, accuracy, cells and class-report values at 0.5."""
    scores = long_scores(predictions)
    groups = ["model"]
    cells = metrics.confusion_counts(scores, 0.5, groups)
    m = metrics.report_columns(F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"))
    auc = metrics.roc_auc(scores, groups).select("model", "roc_auc")
    return (cells.join(auc, "model")
            .select("model", "roc_auc", ((F.col("tn") + F.col("tp")) / F.col("rows")).alias("accuracy"),
                    *[F.col(k).cast("long").alias(k) for k in ("tn", "fp", "fn", "tp")],
                    m["p1"].alias("precision_1"), m["r1"].alias("recall_1"), m["f1"].alias("f1_1"),
                    m["macro_f1"].alias("macro_f1"), m["weighted_f1"].alias("weighted_f1"),
                    (F.col("tn") + F.col("fp")).cast("long").alias("support_0"),
                    (F.col("fn") + F.col("tp")).cast("long").alias("support_1")))


def write_metrics_json(predictions: DataFrame, path: str) -> DataFrame:
    """One nested JSON record per model (AUC, accuracy, matrix, class report
    at 0.5), written by the executors; returns the records as read back."""
    return metrics.write_metrics_json(
        metrics.metrics_report(long_scores(predictions), 0.5, ["model"]), path)


def save_models(trained: Trained, base: str) -> dict[str, str]:
    """Save each model with its preprocessing, replacing earlier saves."""
    paths = {"logistic_regression": f"{base.rstrip('/')}/logistic_regression",
             "random_forest": f"{base.rstrip('/')}/random_forest"}
    models.scoring_pipeline(trained.prep_model, trained.logistic).write().overwrite().save(
        paths["logistic_regression"])
    models.scoring_pipeline(trained.prep_model, trained.forest).write().overwrite().save(
        paths["random_forest"])
    return paths


def score_saved(spark: SparkSession, paths: dict[str, str], features: DataFrame) -> DataFrame:
    """Load saved pipelines and batch-score every feature row (account, model, p_churn)."""
    frame, _ = model_frame(features)
    parts = []
    for name, path in paths.items():
        pipe = PipelineModel.load(path)
        parts.append(models.score_with(pipe, frame).select(KEY, F.lit(name).alias("model"), "p_churn"))
    return parts[0].unionByName(parts[1])


def train_stage(spark: SparkSession, features: DataFrame, out: str,
                forest: models.ForestParams = models.ForestParams()) -> DataFrame:
    """Stage three with its outputs: metrics JSON, test predictions, saved
    models and importances under ``out``. Returns the test metrics."""
    base = out.rstrip("/")
    profile.label_profile(features).write.mode("overwrite").json(f"{base}/label_profile")
    profile.top_missing_columns(features).write.mode("overwrite").json(f"{base}/top_missing")
    trained = fit_models(features, forest)
    test = test_metrics(trained.predictions)
    write_metrics_json(trained.predictions, f"{base}/model_metrics")
    trained.predictions.write.mode("overwrite").parquet(f"{base}/test_predictions")
    save_models(trained, f"{base}/models")
    (models.forest_importance(spark, trained.forest, trained.feature_names)
     .write.mode("overwrite").parquet(f"{base}/feature_importance"))
    return test
