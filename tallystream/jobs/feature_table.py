"""A persisted feature table that merges deliveries incrementally.

A late-arriving transaction changes the running mean of its user's rows at or after its timestamp. A merge
therefore sorts and writes only the new rows and those *restated* rows. The user's earlier rows are aggregated
into a single total, and other users are unaffected. Rows superseded by a later batch are filtered out on read,
and the batches are periodically compacted into one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import cached, materialize
from tallystream.plans.features import (
    FEATURES,
    TIME,
    USER,
    add_features,
    add_incremental_features,
    user_totals,
)
from tallystream.sources.commits import COMMIT_COLUMN, BatchTable

_TIME_NULLS_FIRST = f"coalesce({TIME}, TIMESTAMP_NTZ '-9999-01-01 00:00:00')"


class FeatureTable:
    """Transactions and their features, always equivalent to a full rebuild over all merged batches."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._batches = BatchTable(spark, path, partition_by=["restated"])

    def merge(self, batches: Mapping[str, DataFrame]) -> None:
        """Commit labelled transaction batches one at a time, in order, skipping any already committed."""
        for label, batch in batches.items():
            if not self._batches.exists():
                self._batches.append(label, _mark_not_restated(add_features(batch)))
            elif label not in self._batches:
                self._merge_one(label, batch)
                self._batches.compact(lambda: _mark_not_restated(self.read()))

    def read(self) -> DataFrame:
        """Return one row per transaction with its current features."""
        all_versions = self._batches.read_with_commit()
        earlier_commits = F.expr(
            f"sequence({self._batches.oldest_commit}L, {COMMIT_COLUMN} - 1)"
        )
        outdated_cutoffs = (
            all_versions.filter("restated")
            .groupBy(USER, COMMIT_COLUMN)
            .agg(F.expr(f"min({_TIME_NULLS_FIRST}) AS _outdated_from"))
            .withColumn(COMMIT_COLUMN, F.explode(earlier_commits))
            .groupBy(USER, COMMIT_COLUMN)
            .agg(F.min("_outdated_from").alias("_outdated_from"))
        )
        return (
            lookup_join(
                all_versions,
                materialize(outdated_cutoffs, "outdated"),
                [USER, COMMIT_COLUMN],
            )
            .filter(f"_outdated_from IS NULL OR {_TIME_NULLS_FIRST} < _outdated_from")
            .drop(COMMIT_COLUMN, "restated", "_outdated_from")
        )

    def _merge_one(self, label: str, batch: DataFrame) -> None:
        """Merge one batch, using a single table scan for both the rows to restate and the prior totals.

        Computing the running means scans the input up to four times, so the batch and the totals are cached.
        """
        existing = (
            self._batches.read().filter("NOT restated").drop("restated", *FEATURES)
        )
        min_time = F.expr(f"min({_TIME_NULLS_FIRST}) AS _earliest")
        with (
            cached(batch),
            cached(batch.groupBy(USER).agg(min_time)) as earliest_by_user,
        ):
            is_affected = F.expr(f"{_TIME_NULLS_FIRST} >= _earliest")
            user_history = lookup_join(
                existing, earliest_by_user, [USER], "inner"
            ).withColumn("restated", is_affected)
            with (
                cached(user_history.drop("_earliest")) as cached_history,
                cached(
                    user_totals(cached_history.filter("NOT restated"))
                ) as prior_totals,
            ):
                new_and_restated = _mark_not_restated(batch).unionByName(
                    cached_history.filter("restated")
                )
                features = add_incremental_features(new_and_restated, prior_totals)
                self._batches.append(
                    label, features.select(*batch.columns, *FEATURES, "restated")
                )


def _mark_not_restated(df: DataFrame) -> DataFrame:
    return df.withColumn("restated", F.lit(False))
