"""Document quality scoring with hierarchical empirical Bayes.

A logistic classifier computes each text's *evidence*: the log likelihood ratio of good versus low quality. The
*prior* that this evidence updates comes from other documents on the same site. A host's rate of good documents is
shrunk towards the corpus rate, and a path's rate towards its host's. The amount of shrinkage is estimated from the
variance between hosts and between paths, so a site with three pages has little weight and one with a million a lot.

Texts are read once. Everything else is a grouped aggregation over a narrow table, so a huge host causes no skew.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm import text_statistics
from tallystream.llm.frames import (
    map_texts,
    quoted_col,
    materialize_mapped_texts,
    text_or_empty,
)
from tallystream.llm.gru import sigmoid
from tallystream.llm.labelled import sample_labelled_rows
from tallystream.operators.lookup import lookup_join
from tallystream.operators.reuse import materialize

# Bounds on prior strength, as a pseudo-count of documents. At the maximum, a site's own counts are negligible.
_LEAST_STRENGTH, _MOST_STRENGTH = 2.0, 1e12
# Clip priors away from 0 and 1 so that strong text evidence can always override them.
_PRIOR_EPSILON = 0.01


@dataclass(frozen=True)
class TextClassifier:
    """A linear model over ``text_statistics`` features, with the fraction of good documents in its training set."""

    weights: list[float]
    intercept: float
    good_share: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.5
    ) -> "TextClassifier":
        """Fit an L2-regularized logistic regression by Newton's method. Without both classes, evidence is always 0."""
        positive_rate = float(labels.sum() + 1) / (len(labels) + 2)
        if len(set(labels)) < 2:
            return cls(
                [0.0] * text_statistics.NUM_FEATURES,
                float(np.log(positive_rate / (1 - positive_rate))),
                positive_rate,
            )
        mean = features.mean(0)
        scale = np.maximum(features.std(0), 0.01)
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        penalty = np.diag([ridge] * text_statistics.NUM_FEATURES + [1e-3])
        coefficients = np.zeros(len(penalty))
        for _ in range(200):
            probabilities = sigmoid(design @ coefficients)
            hessian = (
                design.T * (probabilities * (1 - probabilities)) @ design + penalty
            )
            step = np.linalg.solve(
                hessian, design.T @ (labels - probabilities) - penalty @ coefficients
            )
            coefficients += step / max(1, np.abs(step).max())
            if np.abs(step).max() < 1e-8:
                weights = coefficients[:-1] / scale
                return cls(
                    weights.tolist(),
                    float(coefficients[-1] - weights @ mean),
                    positive_rate,
                )
        raise RuntimeError("the quality classifier did not converge")

    def evidence(self, features: Column) -> Column:
        """Return the log likelihood ratio: the classifier's log odds minus the training set's prior log odds."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.intercept)) - _log_odds(F.lit(self.good_share))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lowercased host and top-level directory for ``score_quality``, or nulls if it is malformed."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return F.lower(host), F.regexp_extract(path, "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_sample_rows: int = 20_000,
) -> DataFrame:
    """Return ``key``, ``evidence``, ``host_prior``, ``path_prior``, ``score`` and ``kept`` for each input row.

    ``score`` is the probability that the document is good; documents scoring at least 0.5 are kept. The classifier is
    trained on at most ``max_sample_rows`` of the ``labels``, while the priors use all documents. Null texts and texts
    without words always score 0. If there are no labels, only those are rejected.

    Long texts are not truncated. A null host or path is treated as a regular site, and null keys are passed through.
    Duplicate rows each count towards their site and get the same score. Empty input produces empty output.
    """
    site_docs = docs.select(quoted_col(key), host, path, text_or_empty(text)).toDF(
        "id", "host", "path", "text"
    )
    featurized = map_texts(
        site_docs,
        lambda texts: [text_statistics.extract_text_features(texts).tolist()],
        "statistics array<double>",
    )
    featurized = materialize_mapped_texts(featurized, "text-statistics")

    sample = (
        sample_labelled_rows(
            featurized, "statistics", labels, key, label, max_sample_rows
        )
        .toArrow()
        .sort_by("draw")
    )
    features = np.array(sample["statistics"].to_pylist()).reshape(
        -1, text_statistics.NUM_FEATURES
    )
    classifier = TextClassifier.fit(features, np.array(sample["label"].to_pylist()))

    has_words = F.col("statistics")[text_statistics.SHORTNESS_INDEX] > 0
    evidence = F.when(has_words, classifier.evidence(F.col("statistics")))
    with_priors = with_site_priors(
        featurized.select("id", "host", "path", evidence.alias("evidence")),
        classifier.good_share,
    )
    score = F.coalesce(_posterior(F.col("path_prior")), F.lit(0.0))
    scored = with_priors.select(
        F.col("id").alias(key),
        "evidence",
        "host_prior",
        "path_prior",
        score.alias("score"),
    )
    return scored.withColumn("kept", F.col("score") >= 0.5)


def with_site_priors(df: DataFrame, positive_rate: float) -> DataFrame:
    """Add ``host_prior`` and ``path_prior`` to rows of ``host``, ``path`` and ``evidence``; null evidence is ignored.

    Each document contributes its posterior under the flat prior ``positive_rate`` as a soft count. Both new columns
    are beta posterior means. To avoid double counting, the host prior excludes the row's path, and the path prior
    excludes the row itself.
    """
    posteriors = df.withColumn("own", _posterior(F.lit(positive_rate)))
    path_aggs = [
        F.count("own").alias("docs"),
        F.sum("own").alias("good"),
        F.sum(F.col("own") ** 2).alias("squares"),
    ]
    path_stats = materialize(
        posteriors.groupBy("host", "path").agg(*path_aggs), "paths"
    )
    host_aggs = [F.sum(name).alias(name) for name in ("docs", "good", "squares")]
    host_stats = materialize(path_stats.groupBy("host").agg(*host_aggs), "hosts")
    global_mean = F.lit(
        host_stats.selectExpr(
            "(zeroifnull(sum(good)) + 1) / (zeroifnull(sum(docs)) + 2)"
        ).first()[0]
    )

    host_strength = _estimate_prior_strength(host_stats, global_mean)
    with_host_stats = lookup_join(
        path_stats,
        host_stats.selectExpr("host", "docs AS host_docs", "good AS host_good"),
        ["host"],
    )
    other_path_counts = F.col("host_good") - F.col("good"), F.col("host_docs") - F.col(
        "docs"
    )
    sites = materialize(
        with_host_stats.withColumn(
            "host_prior",
            _smoothed_prior(*other_path_counts, global_mean, host_strength),
        ),
        "sites",
    )

    path_strength = _estimate_prior_strength(sites, F.col("host_prior"))
    other_doc_counts = F.col("good") - F.zeroifnull("own"), F.col("docs") - F.col(
        "own"
    ).isNotNull().cast("int")
    path_prior = _smoothed_prior(*other_doc_counts, F.col("host_prior"), path_strength)
    joined = lookup_join(
        posteriors,
        sites.select("host", "path", "docs", "good", "host_prior"),
        ["host", "path"],
    )
    return joined.withColumn("path_prior", path_prior).drop("own", "docs", "good")


def _estimate_prior_strength(group_stats: DataFrame, prior_mean: Column) -> float:
    """Estimate the beta prior's strength, as a pseudo-count of documents, by the method of moments.

    Under a prior of strength s, two documents in the same group have correlation 1 / (s + 1).
    """
    doc_count = F.col("docs")
    good_count = F.col("good")
    squared_deviations = (
        F.col("squares") - 2 * prior_mean * good_count + doc_count * prior_mean**2
    )
    cross_products = (good_count - doc_count * prior_mean) ** 2 - squared_deviations
    scaled_variance = prior_mean * (1 - prior_mean) * (doc_count - 1)
    correlation = (
        group_stats.agg(
            F.try_divide(F.sum(cross_products / doc_count), F.sum(scaled_variance))
        ).first()[0]
        or 0
    )
    return max(1 / max(correlation, 1 / _MOST_STRENGTH) - 1, _LEAST_STRENGTH)


def _smoothed_prior(
    good_count: Column, doc_count: Column, prior_mean: Column, strength: float
) -> Column:
    mean = (good_count + strength * prior_mean) / (doc_count + strength)
    return F.least(F.greatest(mean, F.lit(_PRIOR_EPSILON)), F.lit(1 - _PRIOR_EPSILON))


def _posterior(prior: Column) -> Column:
    return 1 / (1 + F.exp(-F.col("evidence") - _log_odds(prior)))


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
