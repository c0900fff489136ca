"""A text classifier that runs a recurrent network over sliding windows of words.

Each word is represented by its word embedding concatenated with its max-pooled character n-gram embeddings,
which cover out-of-vocabulary forms. A text's score is the maximum over its windows, so a single positive
passage is not diluted in a long text.

Labels apply to whole texts. Training therefore alternates between selecting each text's highest-scoring window and
fitting the model to those windows. Every window of a negative text is also a negative example.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tallystream.llm import gru
from tallystream.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    distinct,
    enumerate_runs,
    run_starts,
    shingle_hashes,
    split_words,
)

_WINDOW_BATCH_SIZE = 384
_WORD_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class Hyperparameters:
    """Model architecture and training settings."""

    window: int = 32
    stride: int = 24
    gram_bytes: int = 7
    embedding: int = 8
    hidden: int = 16
    min_texts: int = 3
    rounds: int = 3
    steps_per_round: int = 100
    batch: int = 96
    learning_rate: float = 0.01
    embedding_rate: float = 0.1
    word_dropout: float = 0.05
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window:
            raise ValueError(
                f"the stride must be between 1 and the window, got {self.stride} and {self.window}"
            )


@dataclass(frozen=True)
class _Reading:
    """Texts encoded as sliding windows of word IDs, with one ID per distinct word.

    ``kinds`` maps each word occurrence to its ID, and ``examples`` maps each ID to one of its occurrences.
    ``windows`` has shape (windows, steps), with -1 for padding. ``owners`` and ``offsets`` hold each window's
    text index and its word offset within that text.
    """

    words: TokenizedTexts
    kinds: np.ndarray
    examples: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], settings: Hyperparameters) -> "_Reading":
        words = split_words(texts, ALPHANUMERIC)
        hashes, word_ids = np.unique(words.hashes, return_inverse=True)
        word_ids = word_ids.astype(np.int32)
        occurrences = np.empty(len(hashes), np.int64)
        occurrences[word_ids] = np.arange(len(word_ids))

        # The last window is aligned to the end of the text, so only texts shorter than a window need padding.
        last_offsets = np.maximum(words.counts - settings.window, 0)
        text_indices, window_indices = enumerate_runs(
            np.where(words.counts > 0, -(-last_offsets // settings.stride) + 1, 0)
        )
        offsets = np.minimum(
            window_indices * settings.stride, last_offsets[text_indices]
        )
        all_windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(word_ids, (0, settings.window)), settings.window
        )
        windows = all_windows[words.bounds[text_indices] + offsets]
        windows[np.arange(settings.window) >= words.counts[text_indices, None]] = -1
        return cls(words, word_ids, occurrences, windows, text_indices, offsets)

    def tokens(
        self, word_ids: np.ndarray | slice, gram_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the given words' hashes, the hash of the n-gram ending at each of their bytes, and their lengths."""
        occurrences = self.examples[word_ids]
        starts = self.words.starts[occurrences]
        lengths = self.words.ends[occurrences] - self.words.starts[occurrences]
        word_indices, byte_offsets = enumerate_runs(lengths)
        ends = starts[word_indices] + byte_offsets + 1
        ngram_hashes = self.words.hash_spans(
            np.maximum(ends - gram_bytes, starts[word_indices]), ends
        )
        return self.words.hashes[occurrences], ~ngram_hashes, lengths

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window for each text that has windows."""
        return np.lexsort((-scores, self.owners))[
            np.flatnonzero(np.diff(self.owners, prepend=-1))
        ]


@dataclass(frozen=True)
class WindowModel:
    """A trained model. ``vocabulary`` holds sorted word and n-gram hashes; unknown tokens share the last embedding."""

    settings: Hyperparameters
    vocabulary: np.ndarray
    vectors: np.ndarray
    network: gru.Weights

    def score(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's score, its window count, and the word offset of its highest-scoring window."""
        encoded = _Reading.of(texts, self.settings)
        logits = self._logits(encoded)
        top_windows = encoded.highest(logits)
        scores = np.zeros(len(texts))
        top_offsets = np.zeros(len(texts), np.int64)
        scores[encoded.owners[top_windows]] = gru.sigmoid(
            logits[top_windows].astype(np.float64)
        )
        top_offsets[encoded.owners[top_windows]] = encoded.offsets[top_windows]
        return scores, np.bincount(encoded.owners, minlength=len(texts)), top_offsets

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: np.ndarray,
        settings: Hyperparameters = Hyperparameters(),
    ) -> "WindowModel":
        """Train on whole texts with labels of 0 or 1. Training is deterministic.

        Texts without words provide no training windows. Unless both classes remain, every text with words gets the
        same score: near 1 if there are only positives, and near 0 otherwise.
        """
        rng = np.random.default_rng(settings.seed)
        texts, labels = _drop_near_duplicates(texts, labels)
        encoded = _Reading.of(texts, settings)
        network = gru.init_weights(2 * settings.embedding, settings.hidden, rng)
        model = cls(settings, *_init_embeddings(encoded, labels, settings), network)

        is_positive = labels[encoded.owners] == 1
        if is_positive.all() or not is_positive.any():
            network["output"][:] = 0
            network["offset"][:] = 5 if is_positive.any() else -5
            return model

        optimiser = gru.Adam(network)
        for round_index in range(settings.rounds):
            if round_index:
                top_windows = encoded.highest(model._logits(encoded))
            else:
                association = model._inputs(encoded).sum(1)
                top_windows = encoded.highest(
                    np.append(association, 0)[encoded.windows].max(1)
                )
            pools = (
                top_windows[is_positive[top_windows]],
                top_windows[~is_positive[top_windows]],
                np.flatnonzero(~is_positive),
            )
            for _ in range(settings.steps_per_round):
                batch = np.concatenate(
                    [rng.choice(pool, settings.batch // len(pools)) for pool in pools]
                )
                gradients = model._learn(
                    encoded, encoded.windows[batch].T, is_positive[batch], rng
                )
                optimiser.step(gradients, settings.learning_rate / (round_index + 1))
        # Each batch was one-third positive, so adjust the bias to make scores reflect the true class prior.
        network["offset"] += np.log(len(pools[0]) / len(pools[1]))
        return model

    def _logits(self, encoded: _Reading) -> np.ndarray:
        inputs = self._inputs(encoded)
        logits = np.empty(len(encoded.windows), np.float32)
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            input_ids = encoded.windows[start : start + _WINDOW_BATCH_SIZE].T
            logits[start : start + _WINDOW_BATCH_SIZE] = gru.predict(
                self.network, inputs.take(input_ids, 0), input_ids >= 0
            )
        return logits

    def _inputs(self, encoded: _Reading) -> np.ndarray:
        """Return the network's input embedding for each distinct word."""
        inputs = np.empty(
            (len(encoded.examples), 2 * self.settings.embedding), np.float32
        )
        for start in range(0, len(inputs), _WORD_BATCH_SIZE):
            word_ids = slice(start, start + _WORD_BATCH_SIZE)
            word_hashes, ngram_hashes, lengths = encoded.tokens(
                word_ids, self.settings.gram_bytes
            )
            inputs[word_ids] = self._embed(
                self._rows(word_hashes), self._rows(ngram_hashes), lengths
            )
        return inputs

    def _rows(self, hashes: np.ndarray) -> np.ndarray:
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        rows = np.searchsorted(self.vocabulary, unique_hashes)
        rows[np.searchsorted(self.vocabulary, unique_hashes, side="right") == rows] = (
            len(self.vocabulary)
        )
        return rows[inverse]

    def _embed(
        self, word_rows: np.ndarray, ngram_rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        pooled_ngrams = np.maximum.reduceat(
            self.vectors.take(ngram_rows, 0), run_starts(lengths)
        )
        return np.hstack([self.vectors.take(word_rows, 0), pooled_ngrams])

    def _learn(
        self,
        encoded: _Reading,
        input_ids: np.ndarray,
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> gru.Weights:
        """Update the batch's embeddings with plain SGD, and return the network's gradients.

        An adaptive optimiser would update a word seen once as much as a common one, and so overfit the training texts.
        """
        settings = self.settings
        oov_row = len(self.vocabulary)
        word_ids, inverse = np.unique(input_ids.ravel(), return_inverse=True)
        word_hashes, ngram_hashes, lengths = encoded.tokens(
            word_ids, settings.gram_bytes
        )
        word_rows = np.where(
            rng.random(len(word_ids)) < settings.word_dropout,
            oov_row,
            self._rows(word_hashes),
        )
        ngram_rows = self._rows(ngram_hashes)
        inputs = self._embed(word_rows, ngram_rows, lengths)

        logits, backward = gru.forward_with_vjp(
            self.network, inputs[inverse.reshape(input_ids.shape)], input_ids >= 0
        )
        gradients, d_steps = backward((gru.sigmoid(logits) - labels) / len(labels))

        d_inputs = np.stack(
            [
                np.bincount(inverse, column)
                for column in d_steps.reshape(len(inverse), -1).T
            ],
            1,
        )
        d_words, d_pooled_ngrams = np.hsplit(
            (settings.embedding_rate * d_inputs).astype(np.float32), 2
        )
        is_maximum = self.vectors[ngram_rows] == np.repeat(
            inputs[:, settings.embedding :], lengths, 0
        )
        np.subtract.at(
            self.vectors,
            ngram_rows,
            is_maximum * np.repeat(d_pooled_ngrams, lengths, 0),
        )
        self.vectors[word_rows] -= d_words
        self.vectors[oov_row] = 0
        return gradients


def _drop_near_duplicates(
    texts: Sequence[bytes], labels: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Drop near-duplicates of earlier texts with the same label, using bottom-k sketches of their shingle hashes.

    Otherwise, a heavily duplicated positive text would make every word in it look predictive.
    """
    seen_by_label, keep_indices = (set(), set()), []
    for index, text in enumerate(texts):
        sketch = set(
            distinct(shingle_hashes(split_words([text], ALPHANUMERIC).hashes, 5))[
                :16
            ].tolist()
        )
        seen_hashes = seen_by_label[int(labels[index])]
        if len(sketch & seen_hashes) <= 0.6 * len(sketch):
            seen_hashes.update(sketch)
            keep_indices.append(index)
    return [texts[index] for index in keep_indices], labels[keep_indices]


def _init_embeddings(
    encoded: _Reading, labels: np.ndarray, settings: Hyperparameters
) -> tuple[np.ndarray, np.ndarray]:
    """Build the vocabulary of words and n-grams found in at least ``min_texts`` texts, and their initial embeddings.

    Only the first dimension is set, to the token's association with the positive label: the Wilson lower
    confidence bound (z = 3) of the positive rate among texts containing it, minus the overall positive rate.
    This makes a few hundred labelled texts sufficient, and guides window selection in the first training round.
    """
    tokens_by_label = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
    for word_ids, label in zip(
        np.split(encoded.kinds, encoded.words.bounds[1:-1]), labels
    ):
        tokens_by_label[int(label)].append(
            distinct(
                np.concatenate(
                    encoded.tokens(distinct(word_ids), settings.gram_bytes)[:2]
                )
            )
        )
    vocabulary, doc_freq = np.unique(
        np.concatenate(tokens_by_label[0] + tokens_by_label[1]), return_counts=True
    )
    vocabulary = vocabulary[doc_freq >= settings.min_texts]
    doc_freq = doc_freq[doc_freq >= settings.min_texts]
    pos_tokens = np.sort(np.concatenate(tokens_by_label[1]))
    pos_freq = np.searchsorted(pos_tokens, vocabulary, side="right") - np.searchsorted(
        pos_tokens, vocabulary
    )

    lower_bound = (
        pos_freq + 4.5 - 3 * np.sqrt(pos_freq * (doc_freq - pos_freq) / doc_freq + 2.25)
    ) / (doc_freq + 9)
    embeddings = np.zeros((len(vocabulary) + 1, settings.embedding), np.float32)
    embeddings[:-1, 0] = 4 * np.maximum(
        lower_bound - labels.sum() / max(len(labels), 1), 0
    )
    return vocabulary, embeddings
