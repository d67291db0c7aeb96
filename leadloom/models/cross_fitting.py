"""Out-of-fold predictions: every row is scored by a model that was not trained on that row's label."""

import itertools
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.scratch import new_scratch_path
from leadloom.session import map_concurrently

log = logging.getLogger(__name__)

NUM_FOLDS = 3
MIN_EXAMPLES = 10
# Fits normally converge within a few dozen iterations. Spark also requires a limit, and `fit` warns if it is reached.
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: dict[str, float | None]


def report_predictions(
    name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> Predictions:
    """Log the held-out metrics and return them with the predictions."""
    log.info("Held-out quality of %s: %s", name, metrics)
    return Predictions(predictions, metrics)


def build_logistic_regression(penalty: float) -> Estimator:
    """Build an L2-regularized logistic regression estimator that runs until convergence."""
    return LogisticRegression(
        family="binomial", regParam=penalty, maxIter=MAX_ITERATIONS, tol=1e-4
    )


def linear(penalty: float) -> Estimator:
    """Build a ridge regression estimator that solves the normal equations in one pass over the data."""
    return LinearRegression(solver="normal", regParam=penalty, standardization=False)


def fit(estimator: Estimator, df: DataFrame) -> Model:
    """Fit a copy of `estimator`, logging a warning if it reaches the iteration limit."""
    model = estimator.copy().fit(df)
    num_iterations = (
        model.summary.numIter
        if isinstance(model, KMeansModel)
        else model.summary.totalIterations
    )
    if num_iterations >= model.getMaxIter():
        log.warning(
            "%s did not converge in %d passes", type(estimator).__name__, num_iterations
        )
    return model


def with_features(
    df: DataFrame, numeric_cols: list[Column], *vector_cols: str
) -> DataFrame:
    """Assemble `numeric_cols`, with nulls replaced by 0, and `vector_cols` into a `features` vector column."""
    temp_cols = {
        f"_feature_{index}": F.coalesce(column.cast("double"), F.lit(0.0))
        for index, column in enumerate(numeric_cols)
    }
    assembler = VectorAssembler(
        inputCols=[*temp_cols, *vector_cols], outputCol="features"
    )
    return assembler.transform(df.withColumns(temp_cols)).drop(*temp_cols, *vector_cols)


def with_prediction(model: Model, df: DataFrame) -> DataFrame:
    """Add an `estimate` column: the probability of label 1 for a classifier, or the prediction for a regressor."""
    scored = model.transform(df)
    estimate = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else F.col("prediction")
    )
    return scored.select(*df.columns, estimate.alias("estimate"))


def has_enough_labels(examples: DataFrame, *, classes: bool) -> bool:
    """Return whether there are at least `MIN_EXAMPLES` labelled rows, per binary class if `classes` is set."""
    label = F.col("label")
    label_count = (
        F.least(F.count_if(label == 0), F.count_if(label == 1))
        if classes
        else F.count(label)
    )
    return examples.agg(label_count).first()[0] >= MIN_EXAMPLES


def with_null_prediction(examples: DataFrame) -> DataFrame:
    """Add a null `estimate` column, as a fallback when there is not enough training data."""
    return examples.withColumn("estimate", F.lit(None).cast("double"))


def cross_fit(examples: DataFrame, key: str, estimator: Estimator) -> DataFrame:
    """Add an out-of-fold `estimate` to a pinned DataFrame with `features` and `label` (null if unlabelled).

    Rows are assigned to folds by hashing their unique `key`, and each fold is scored by a model trained on the others.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    # A small dataset can hash entirely into one fold, leaving no training data. Try seeds until it spans several.
    fold_candidates = (
        F.pmod(F.xxhash64(key, F.lit(seed)), NUM_FOLDS) for seed in itertools.count()
    )
    fold = next(
        fold
        for fold in fold_candidates
        if labelled.agg(F.min(fold) < F.max(fold)).first()[0]
    )

    def score_fold(held_out_fold: int) -> DataFrame:
        model = fit(estimator, labelled.filter(fold != held_out_fold))
        return with_prediction(
            _strip_training_summary(examples.sparkSession, model),
            examples.filter(fold == held_out_fold),
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(examples.sparkSession, score_fold, range(NUM_FOLDS)),
    )


def _strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Save and reload a logistic regression model to drop its training summary.

    The summary references the SparkSession, which cannot always be serialized to executors.
    """
    if not isinstance(model, LogisticRegressionModel):
        return model
    model_path = new_scratch_path(spark, "model")
    model.save(model_path)
    return LogisticRegressionModel.load(model_path)
