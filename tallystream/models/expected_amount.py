"""Model of a user's expected spend per category, on the log scale.

The model is additive: a global mean plus a category effect plus a user effect. Users with little
history are shrunk towards the global mean, based on the estimated between-user variance
(empirical Bayes). It has one parameter per user, so it is stored as tables and applied with joins.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.values import is_finite, log_amount
from tallystream.jobs.timing import timed
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import cached
from tallystream.plans.features import AMOUNT, CATEGORY, USER
from tallystream.schemas import TRANSACTIONS_SCHEMA
from tallystream.sources.folders import require_no_path_overlap
from tallystream.sources.tables import read_table, overwrite_table

log = logging.getLogger(__name__)

# Pseudo-count of zero-effect rows added to each category, which shrinks the effects of rare codes.
_CATEGORY_PRIOR_ROWS = 20
_TABLE_SCHEMAS = {
    "overall": "mean_log double",
    "categories": f"{CATEGORY} string, category_effect double",
    "users": f"{USER} long, user_mean double, user_effect double",
}


@dataclass(frozen=True)
class AmountModel:
    """The model's parameter tables. ``users`` also holds ``user_mean``, the baseline used for evaluation."""

    overall: DataFrame
    categories: DataFrame
    users: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AmountModel":
        """Load a model saved by ``fit``."""
        return cls(
            **{
                name: spark.read.schema(schema).parquet(f"{path}/{name}")
                for name, schema in _TABLE_SCHEMAS.items()
            }
        )

    def predict(self, transactions: DataFrame) -> DataFrame:
        """Add ``predicted_log`` and ``baseline_log``. Unseen users and categories get an effect of zero."""
        global_mean = F.lit(self.overall.first().mean_log)
        joined = lookup_join(
            lookup_join(transactions, self.categories, [CATEGORY]), self.users, [USER]
        )
        prediction_cols = {
            "predicted_log": global_mean
            + F.zeroifnull("category_effect")
            + F.zeroifnull("user_effect"),
            "baseline_log": F.coalesce("user_mean", global_mean),
        }
        return joined.withColumns(prediction_cols).drop(
            "category_effect", "user_effect", "user_mean"
        )


@timed
def predict_amounts(
    spark: SparkSession, history: str, source: str, output: str
) -> DataFrame:
    """Train on ``history`` only, then score the transactions in ``source`` with the saved model.

    Writes ``output/model``, ``output/predictions`` and ``output/quality``, which compares the model's
    RMSE with that of the per-user mean baseline.
    """
    require_no_path_overlap(spark, output, history, source)
    fit(read_table(spark, history, TRANSACTIONS_SCHEMA), f"{output}/model")
    model = AmountModel.load(spark, f"{output}/model")
    actual = F.col("log_transaction")
    transactions = read_table(spark, source, TRANSACTIONS_SCHEMA).withColumn(
        "log_transaction", log_amount(AMOUNT)
    )
    predictions = overwrite_table(model.predict(transactions), f"{output}/predictions")
    metrics = predictions.filter(is_finite(actual)).agg(
        F.count("*").alias("scored_rows"),
        F.sqrt(F.avg((F.col("predicted_log") - actual) ** 2)).alias("model_rmse"),
        F.sqrt(F.avg((F.col("baseline_log") - actual) ** 2)).alias("baseline_rmse"),
    )
    log.info(
        "expected amounts: %s",
        overwrite_table(metrics, f"{output}/quality").first().asDict(),
    )
    return predictions.drop("baseline_log")


def fit(history: DataFrame, path: str) -> None:
    """Fit the model in one pass over ``history`` and save it to ``path``."""
    value = F.col("value")
    row_count = F.sum("rows")
    value_sum = F.sum("total")
    user_category_stats = (
        history.select(USER, CATEGORY, log_amount(AMOUNT).alias("value"))
        .filter(is_finite(value))
        .groupBy(USER, CATEGORY)
        .agg(
            F.count("*").alias("rows"),
            F.sum(value).alias("total"),
            F.var_pop(value).alias("variance"),
        )
    )
    with cached(user_category_stats) as stats:
        pooled_variance = F.try_divide(
            F.sum(F.col("rows") * F.col("variance")), row_count - F.count("*")
        )
        global_stats = stats.agg(
            F.zeroifnull(value_sum / row_count).alias("mean_log"),
            F.zeroifnull(pooled_variance).alias("noise"),
        )
        mean_log, noise_variance = overwrite_table(
            global_stats, f"{path}/overall"
        ).first()

        # Estimate category effects within each user, so that high-volume users don't confound them.
        user_residual_sum = F.sum(F.col("total") - F.col("rows") * F.col("user_mean"))
        category_effects = (
            stats.join(
                stats.groupBy(USER).agg((value_sum / row_count).alias("user_mean")),
                USER,
            )
            .groupBy(CATEGORY)
            .agg(
                (user_residual_sum / (row_count + _CATEGORY_PRIOR_ROWS)).alias(
                    "category_effect"
                )
            )
        )
        categories = overwrite_table(category_effects, f"{path}/categories")

        category_adjusted_sum = F.sum(
            F.col("total") - F.col("rows") * F.col("category_effect")
        )
        user_stats = (
            lookup_join(stats.filter(F.col(USER).isNotNull()), categories, [CATEGORY])
            .groupBy(USER)
            .agg(
                (value_sum / row_count).alias("user_mean"),
                (category_adjusted_sum / row_count - mean_log).alias("seen"),
                (noise_variance / row_count).alias("doubt"),
            )
        )
        between_user_variance = user_stats.agg(
            F.greatest(F.avg(F.col("seen") ** 2 - F.col("doubt")), F.lit(0.0))
        ).scalar()
        reliability = F.coalesce(
            F.try_divide("spread", F.col("spread") + F.col("doubt")), F.lit(1.0)
        )
        shrunk_effect = (reliability * F.col("seen")).alias("user_effect")
        user_effects = user_stats.withColumn("spread", between_user_variance).select(
            USER, "user_mean", shrunk_effect
        )
        overwrite_table(user_effects, f"{path}/users")
