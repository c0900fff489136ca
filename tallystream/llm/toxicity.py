"""Toxicity scoring with a bidirectional recurrent network applied to every window of every text.

The model (see ``window_model``) is trained with NumPy on a bounded sample of labelled documents, which also bounds
its size. Scoring is one pass over the corpus without a shuffle, and a retried task simply rescores its rows.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.frames import select_id_and_text, map_texts
from tallystream.llm.labelled import sample_labelled_rows
from tallystream.llm.window_model import Hyperparameters, WindowModel


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_sample_rows: int = 4000,
    max_sample_bytes: int = 16 * 2**20,
    settings: Hyperparameters = Hyperparameters(),
) -> WindowModel:
    """Train a toxicity model on full labelled texts, sampled by key hash up to the row or byte limit.

    ``labels`` has the ``key`` and ``label`` columns. Null keys, null labels and conflicting labels are ignored, and
    duplicate rows count once. With no toxic examples, the model classifies every text as non-toxic.
    """
    sample_df = sample_labelled_rows(
        select_id_and_text(docs, key, text), "text", labels, key, label, max_sample_rows
    )
    size = F.octet_length("text")
    cumulative_df = sample_df.filter(size <= max_sample_bytes).withColumn(
        "total", F.sum(size).over(Window.orderBy("draw", "id"))
    )
    train_df = cumulative_df.filter(F.col("total") <= max_sample_bytes).select(
        F.col("text").cast("binary"), "label", "draw"
    )
    train_table = train_df.toArrow().sort_by("draw")
    return WindowModel.fit(
        train_table["text"].to_pylist(),
        np.array(train_table["label"].to_pylist()),
        settings,
    )


def score_toxicity(
    docs: DataFrame, model: WindowModel, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Score each input row, returning ``key``, ``score`` (0 to 1), ``n_windows`` and ``worst_word``.

    ``worst_word`` is the word offset of the highest-scoring window, where a manual review should start.

    Scores depend only on the text, so duplicate rows score the same and null keys pass through. A text that is null
    or has no words scores 0. Long texts are scored in full, in batches of a few hundred windows. Empty input returns
    an empty DataFrame.
    """
    scored_df = map_texts(
        select_id_and_text(docs, key, text),
        model.score,
        "score double, n_windows long, worst_word long",
    )
    return scored_df.withColumnRenamed("id", key)
