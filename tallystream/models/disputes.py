"""Predict the probability that a transaction is disputed, using logistic regression on its features."""

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.values import is_finite, log_amount
from tallystream.jobs.timing import timed
from tallystream.operators.reuse import cached
from tallystream.plans.features import AMOUNT, CATEGORY, TIME, features_as_of
from tallystream.schemas import CATEGORIES, REVIEWS_SCHEMA, TRANSACTIONS_SCHEMA
from tallystream.sources.folders import require_no_path_overlap
from tallystream.sources.tables import read_table, overwrite_table

log = logging.getLogger(__name__)

# L2 penalty on unscaled features. Standardizing them would let a rare flag outweigh the amounts in a small sample.
_REGULARIZATION_STRENGTH = 10


@timed
def train_dispute_model(
    spark: SparkSession, reviews: str, history: str, output: str, train_before: datetime
) -> DataFrame:
    """Train on the labelled reviews before ``train_before``, and score every review with the saved model.

    Features are point-in-time: each review uses only its user's transactions up to the review time. Later labels
    are used only for evaluation. Writes ``output/model``, ``output/scores`` and ``output/quality``.
    """
    require_no_path_overlap(spark, output, reviews, history)
    is_before_cutoff = F.col(TIME) < F.lit(train_before.isoformat()).cast(
        "timestamp_ntz"
    )
    features_df = features_as_of(
        read_table(spark, reviews, REVIEWS_SCHEMA),
        read_table(spark, history, TRANSACTIONS_SCHEMA),
    )
    is_training = (F.col("disputed").isNotNull() & is_before_cutoff).eqNullSafe(True)
    with cached(features_df.withColumn("is_training", is_training)) as dataset_df:
        fit(dataset_df.filter("is_training")).write().overwrite().save(
            f"{output}/model"
        )
        predictions_df = score(PipelineModel.load(f"{output}/model"), dataset_df)
        scores_df = overwrite_table(
            predictions_df.select(
                "review_id", "disputed", "is_training", "rolling_avg_amount", "score"
            ),
            f"{output}/scores",
        )
    metrics_df = overwrite_table(
        quality(scores_df.filter("disputed IS NOT NULL AND NOT is_training")),
        f"{output}/quality",
    )
    log.info("dispute model on held-out reviews: %s", metrics_df.first().asDict())
    return scores_df


def fit(train_df: DataFrame, max_steps: int = 50) -> PipelineModel:
    """Fit a model that predicts ``disputed``. If either class is missing, it always predicts the smoothed base rate."""
    total_count, disputed_count = train_df.agg(
        F.count("*"), F.count_if("disputed")
    ).first()
    if disputed_count in (0, total_count):
        stage = SQLTransformer(
            statement=f"SELECT *, {(disputed_count + 1) / (total_count + 2)!r}D AS score FROM __THIS__"
        )
    else:
        stage = LogisticRegression(
            regParam=_REGULARIZATION_STRENGTH / total_count,
            standardization=False,
            maxIter=max_steps,
            tol=1e-4,
        )
    examples_df = train_df.select(
        _inputs().alias("features"), F.col("disputed").cast("double").alias("label")
    )
    model = Pipeline(stages=[stage]).fit(examples_df)
    if (
        isinstance(stage, LogisticRegression)
        and model.stages[0].summary.totalIterations >= max_steps
    ):
        log.warning(
            "the dispute model had not converged after %d steps; its scores may be poor",
            max_steps,
        )
    return model


def score(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Add a ``score`` column with the dispute probability. It is never null, regardless of the inputs."""
    predictions_df = model.transform(features_df.withColumn("features", _inputs()))
    probability = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in predictions_df.columns
        else F.col("score")
    )
    return predictions_df.select(*features_df.columns, probability.alias("score"))


def quality(holdout_df: DataFrame) -> DataFrame:
    """Return one row with the label counts and ROC AUC of scored reviews. AUC is null unless both classes occur."""
    counts_df = holdout_df.agg(
        F.count("*").alias("reviews"), F.count_if("disputed").alias("disputed")
    )
    review_count, disputed_count = counts_df.first()
    auc = None
    if 0 < disputed_count < review_count:
        labelled_df = holdout_df.select(
            "score", F.col("disputed").cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            labelled_df
        )
    return counts_df.withColumn("area_under_roc", F.lit(auc).cast("double"))


def _inputs() -> Column:
    """Build the feature vector.

    It holds the log rolling mean, the log amount's difference from it, the positive part of that difference,
    and indicators for nulls and categories.
    """
    amount, mean = (
        F.when(is_finite(F.col(name)), log_amount(F.greatest(name, F.lit(0.0))))
        for name in (AMOUNT, "rolling_avg_amount")
    )
    amount_features = (mean, amount - mean, F.greatest(amount - mean, F.lit(0.0)))
    indicators = (
        amount.isNull(),
        mean.isNull(),
        *(F.col(CATEGORY) == code for code in CATEGORIES),
    )
    return array_to_vector(
        F.array(
            *(
                F.zeroifnull(value.cast("double"))
                for value in (*amount_features, *indicators)
            )
        )
    )
