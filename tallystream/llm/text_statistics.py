"""Language-independent features that distinguish prose from menus, symbol noise, all-caps text and repetition."""

import string
from collections.abc import Sequence

import numpy as np

from tallystream.llm.words import NON_WHITESPACE, split_words

# Byte classes whose frequency in a text is a feature. Lowercase letters, spaces and non-ASCII bytes are the remainder.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    ".,;:",
    "!?",
    "|/\\<>[]{}=_~^",
    "#$%&*+@",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], np.float64
)

NUM_FEATURES = len(_BYTE_CLASSES) + 6
# Index of the feature that decreases with word count. It is positive for any text with at least one word.
SHORTNESS_INDEX = len(_BYTE_CLASSES)
# A word that recurs within this many words counts as repetition.
_NEARBY_WORDS = 16


def extract_text_features(texts: Sequence[bytes]) -> np.ndarray:
    """Compute ``NUM_FEATURES`` features over each full text. A text without words gets all zeros.

    Every feature levels off as text length grows, so a model can score texts far longer than its training examples.
    """
    words = split_words(texts, NON_WHITESPACE)
    features = np.zeros((len(texts), NUM_FEATURES))
    for row, text, hashes in zip(
        features, texts, np.split(words.hashes, words.bounds[1:-1])
    ):
        if not len(hashes):
            continue
        sort_order = np.argsort(hashes, kind="stable")
        is_repeat = np.diff(hashes[sort_order]) == 0
        repeat_distances = np.diff(sort_order)[is_repeat]
        max_word_freq = np.diff(
            np.flatnonzero(~is_repeat), prepend=-1, append=len(is_repeat)
        ).max()
        lines = [line for line in text.splitlines() if line]
        row[: len(_BYTE_CLASSES)] = (
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            @ _BYTE_CLASS_MATRIX
            / len(text)
        )
        row[len(_BYTE_CLASSES) :] = (
            len(hashes) ** -0.5,
            np.log(len(text) / len(hashes)),
            (max_word_freq - 1) / len(hashes),
            np.count_nonzero(repeat_distances <= _NEARBY_WORDS) / len(hashes),
            np.count_nonzero(repeat_distances == 1) / len(hashes),
            1 - len(set(lines)) / len(lines),
        )
    return features
