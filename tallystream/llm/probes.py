"""Shingling and map-side Bloom filtering of texts for ``decontamination``."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    shingle_hashes,
    split_words,
)

_BITS_PER_TOKEN = 128
_MAX_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 18, 36)
_SEPARATORS_TO_SPACES = bytes(
    byte if ALPHANUMERIC[byte] else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class TokenSieve:
    """A Bloom filter of at most 32 MB that drops most non-matching shingles map-side, before the join.

    It has no false negatives. A very large number of tokens only raises the false positive rate.
    """

    bits: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, tokens: DataFrame) -> "TokenSieve":
        """Build the filter from a DataFrame of ``token`` and ``width`` (the shingle length in words)."""
        count, widths = tokens.agg(F.count("*"), F.collect_set("width")).first()
        num_bits = min(
            1 << (_BITS_PER_TOKEN * max(count, 512)).bit_length(), _MAX_FILTER_BITS
        )
        bit_positions = F.array(
            *(
                F.shiftright("token", shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        grouped = tokens.select(F.explode(bit_positions).alias("place")).groupBy(
            F.expr("place div 64 AS word")
        )
        bitmasks = grouped.agg(
            F.expr("bit_or(shiftleft(1L, int(place % 64))) AS bits")
        ).toArrow()
        bits = np.zeros(num_bits // 64, np.int64)
        bits[bitmasks["word"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(bits, sorted(widths))

    def sift(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each width, yield the text indices, start word positions and tokens of shingles that pass the filter."""
        for width in self.widths:
            tokens = shingle_hashes(words.hashes, width).view(np.int64)
            positions = np.flatnonzero(self._has(tokens))
            for shift in _PROBE_SHIFTS[1:]:
                positions = positions[self._has(tokens[positions] >> shift)]
            text_indices = words.text_of(positions)
            in_bounds = positions + width <= words.bounds[text_indices + 1]
            yield text_indices[in_bounds], positions[in_bounds], tokens[
                positions[in_bounds]
            ]

    def _has(self, values: np.ndarray) -> np.ndarray:
        return (
            self.bits.take((values >> 6) & (len(self.bits) - 1)) >> (values & 63) & 1
        ).astype(bool)


def item_windows(
    texts: Sequence[bytes], window: int | None, width: int, containment: float
) -> list[list[dict]]:
    """Return each text's sliding windows of ``window`` words, with their shingles and required match count.

    A shorter text forms a single window.
    """
    words = split_words(texts, ALPHANUMERIC)
    windows = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        windows.append([])
        if length := min(window or end - start, end - start):
            effective_width = min(width, length)
            num_shingles = length - effective_width + 1
            text_words = _extract_words(words, start, end)
            tokens = shingle_hashes(words.hashes[start:end], effective_width).view(
                np.int64
            )
            match_params = {
                "width": effective_width,
                "needed": math.ceil(round(containment * num_shingles, 9)),
            }
            for offset in range(end - start - length + 1):
                content = {
                    "words": text_words[offset : offset + length],
                    "tokens": tokens[offset : offset + num_shingles],
                }
                windows[-1].append(content | match_params)
    return windows


def filter_shingle_tokens(
    texts: Sequence[bytes], bloom_filter: TokenSieve
) -> list[list[int]]:
    """Return, for each text, the tokens of the shingles that pass the Bloom filter."""
    tokens_by_text: list[list[int]] = [[] for _ in texts]
    for text_indices, _, tokens in bloom_filter.sift(split_words(texts, ALPHANUMERIC)):
        for text_idx, token in zip(text_indices.tolist(), tokens.tolist()):
            tokens_by_text[text_idx].append(token)
    return tokens_by_text


def extract_probes(
    texts: Sequence[bytes], bloom_filter: TokenSieve, radius: int
) -> tuple[np.ndarray, list[list[dict]]]:
    """Return each text's word count and the shingles that pass the Bloom filter.

    Each shingle includes up to ``radius`` words of context on either side of its first word.
    """
    words = split_words(texts, ALPHANUMERIC)
    bounds = words.bounds.tolist()
    probes = [[] for _ in texts]
    for text_indices, positions, tokens in bloom_filter.sift(words):
        for text_idx, pos, token in zip(
            text_indices.tolist(), positions.tolist(), tokens.tolist()
        ):
            start = max(pos - radius, bounds[text_idx])
            end = min(pos + radius + 1, bounds[text_idx + 1])
            context = {
                "lead": pos - start,
                "context": b" ".join(_extract_words(words, start, end)),
            }
            probes[text_idx].append(
                {"token": token, "place": pos - bounds[text_idx]} | context
            )
    return words.counts, probes


def _extract_words(words: TokenizedTexts, start: int, end: int) -> list[bytes]:
    return (
        words.data[words.starts[start] : words.ends[end - 1]]
        .translate(_SEPARATORS_TO_SPACES)
        .split()
    )
