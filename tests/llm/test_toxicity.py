import random

import numpy as np
import pytest

from tallystream.llm import gru
from tallystream.llm.labelled import sample_labelled_rows
from tallystream.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import documents, generate_prose, words
from tests.support import assert_same_rows, make_df, collect_rows

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words that stand in for real insults.
INSULTS = ("grobnak", "snivelwort", "plonkard")


def example(number):
    rng = random.Random(number)
    tokens = words(random.Random(-number).randint(10, 200), number)
    for _ in range(2 * (number % 6 == 0)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return number, " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((doc_id, int(doc_id % 6 == 0)) for doc_id in range(400)),
        (400, None),
        (None, 1),
        (401, 0),
    ]
    return train_toxicity(
        documents(spark, [*map(example, range(401)), (401, None)]),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = gru.forward_with_vjp(weights, inputs, mask)[1](d_outputs)
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        for idx in np.ndindex(values.shape):
            values[idx] += 1e-6
            perturbed_loss = gru.predict(weights, inputs, mask) @ d_outputs
            values[idx] -= 1e-6
            numerical_gradient = (
                perturbed_loss - gru.predict(weights, inputs, mask) @ d_outputs
            ) / 1e-6
            assert numerical_gradient == pytest.approx(gradient[idx], abs=1e-4)
    assert not d_inputs[~mask].any()


def test_classifies_held_out_texts(spark, model):
    scored_rows = score_toxicity(
        documents(spark, list(map(example, range(1000, 1300)))), model
    ).collect()
    assert sum((row.score >= 0.5) != (row.doc_id % 6 == 0) for row in scored_rows) <= 2


def test_detects_insults_at_any_position_and_in_unseen_word_forms(model):
    clean_tokens = words(100, "clean")
    texts = [
        " ".join(
            [*clean_tokens[:position], "GROBNAK!", *clean_tokens[position:]]
        ).encode()
        for position in range(101)
    ]
    scores, _, top_window_starts = model.score(texts)
    assert scores.min() > 0.5
    assert all(
        start <= position < start + 32
        for position, start in enumerate(top_window_starts)
    )
    unseen_form_score, unrelated_score = model.score(
        [b"ba snivelworts do", b"ba quickthorns do"]
    )[0]
    assert unseen_form_score > 10 * unrelated_score


def test_scores_edge_case_rows(spark, model):
    long_text = generate_prose(100_000, "long")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, long_text + " plonkard"),
        *[(6, "grobnak")] * 2,
        (None, "ba"),
    ]
    scored_df = score_toxicity(documents(spark, rows), model)
    assert_same_rows(
        scored_df.selectExpr("doc_id", "score = 0", "score >= 0.5", "n_windows"),
        [
            (1, True, False, 0),
            (2, True, False, 0),
            (3, True, False, 0),
            (4, False, False, 4167),
            (5, False, True, 4167),
        ]
        + [(6, False, True, 1), (6, False, True, 1), (None, False, False, 1)],
    )


def test_predicts_non_toxic_without_labels(spark):
    untrained_model = train_toxicity(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained_model.score([b"grobnak", b""])[0].max() < 0.01
    assert untrained_model.score([b""])[0].tolist() == [0]
    assert collect_rows(score_toxicity(documents(spark, []), untrained_model)) == []


def test_sample_is_bounded_deterministic_and_excludes_conflicting_or_invalid_labels(
    spark,
):
    input_df = spark.range(100).selectExpr("id % 50 AS id", "id AS value")
    labels_df = make_df(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(2, 500)), (0, 0), (0, 1), (1, 7)],
        LABELS_SCHEMA,
    )
    full_sample, limited_sample, repartitioned_sample = (
        sorted(
            collect_rows(
                sample_labelled_rows(
                    df, "value", labels_df, "doc_id", "toxic", max_rows
                ).select("id", "value", "label")
            )
        )
        for df, max_rows in (
            (input_df, 100),
            (input_df, 10),
            (input_df.repartition(3), 10),
        )
    )
    assert full_sample == [(doc_id, doc_id, doc_id % 2) for doc_id in range(2, 50)]
    assert len(limited_sample) == 10
    assert limited_sample == repartitioned_sample
