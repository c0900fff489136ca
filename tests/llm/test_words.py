import re

from hypothesis import given
from hypothesis import strategies as st

from tallystream.llm.words import (
    ALPHANUMERIC,
    ALPHANUMERIC_PATTERN,
    NON_WHITESPACE,
    NON_WHITESPACE_PATTERN,
    split_words,
)
from tests.llm.corpora import lower_ascii, many_examples

TEXTS_STRATEGY = st.lists(
    st.text("aaabAZ09É𝄞\x00\x1c\x85  \t\n\x0b.-_", max_size=60), max_size=6
)


@many_examples
@given(
    TEXTS_STRATEGY,
    st.sampled_from(
        [(NON_WHITESPACE, NON_WHITESPACE_PATTERN), (ALPHANUMERIC, ALPHANUMERIC_PATTERN)]
    ),
)
def test_split_words_matches_regex_with_one_hash_per_distinct_word(
    texts, word_definition
):
    word_bytes, pattern = word_definition
    expected = [re.findall(pattern, lower_ascii(text)) for text in texts]
    words = split_words([text.encode() for text in texts], word_bytes)
    actual = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert actual == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(actual))
        == len(set(words.hashes))
        == len(set(zip(actual, words.hashes)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = [
        b"x" * position + b"y" + b"x" * (99 - position) for position in range(100)
    ]
    assert len(set(split_words(variants, NON_WHITESPACE).hashes)) == 100
