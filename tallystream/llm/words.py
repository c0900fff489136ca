"""Vectorized tokenization and shingle hashing for batches of UTF-8 texts, using NumPy. Runs on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Two definitions of a word, each as a regex for Spark and as a byte lookup table.
# Both apply after A-Z are lowercased, and treat every non-ASCII character as a letter.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(_LANE_BYTES + 1)], np.uint64
)
# The constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIXER, _SECOND_MIXER = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened into one sequence.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at byte ``origins[t]`` and contains the words from
    ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the given spans of ``data`` with the same hash function used for words."""
        return _hash_spans(self.data, starts, ends)


def split_words(texts: Sequence[bytes], word_byte_table: bytes) -> TokenizedTexts:
    """Lowercase A-Z, tokenize into runs of the bytes set in ``word_byte_table``, and hash each word to 64 bits."""
    data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).lower()
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return TokenizedTexts(
        data,
        starts,
        ends,
        _hash_spans(data, starts, ends),
        text_offsets,
        np.searchsorted(starts, text_offsets),
    )


def shingle_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` consecutive hashes, in order of start position."""
    count = max(len(hashes) - width + 1, 0)
    return combine_hashes([hashes[offset : offset + count] for offset in range(width)])


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer arrays elementwise into an order-dependent hash."""
    combined = parts[0].astype(np.uint64)
    for part in parts[1:]:
        combined *= _GOLDEN
        combined += part
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MIXER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MIXER
    values ^= values >> np.uint64(31)
    return values


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On short arrays this is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within its run, given the lengths of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return run_indices, np.arange(len(run_indices)) - run_starts(lengths)[run_indices]


def run_starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, given the lengths of consecutive runs."""
    return np.cumsum(lengths) - lengths


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte lanes. Most words fit in one lane, so additional lanes are handled separately."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))

    def hash_lane(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(lanes[start] & _LANE_MASKS[np.minimum(end - start, _LANE_BYTES)])

    lengths = ends - starts
    hashes = hash_lane(starts, ends) + lengths.astype(np.uint64) * _FIRST_MIXER
    long_spans = np.flatnonzero(lengths > _LANE_BYTES)
    if len(long_spans):
        extra_lane_counts = (lengths[long_spans] - 1) // _LANE_BYTES
        run_indices, lane_indices = enumerate_runs(extra_lane_counts)
        span_indices = long_spans[run_indices]
        offsets = (lane_indices + 1) * _LANE_BYTES
        extra_hashes = mix64(
            hash_lane(starts[span_indices] + offsets, ends[span_indices])
            + offsets.astype(np.uint64)
        )
        hashes[long_spans] += np.add.reduceat(
            extra_hashes, run_starts(extra_lane_counts)
        )
    return hashes
