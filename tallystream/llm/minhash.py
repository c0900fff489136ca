"""Shingle sets and their circulant MinHash signatures (C-MinHash; Li and Li, 2022). Runs on executors."""

import hashlib
from collections.abc import Sequence

import numpy as np

from tallystream.llm.words import (
    NON_WHITESPACE,
    combine_hashes,
    distinct,
    shingle_hashes,
    split_words,
)

_SHINGLE_BATCH_SIZE = 256


def build_shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text with 1 to ``shingle_size`` words has one shingle."""
    words = split_words(texts, NON_WHITESPACE)
    # Zero-pad each text so shingles don't cross text boundaries and a short text still fills one shingle.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], shingle_size - 1), 0)
    hashes = shingle_hashes(padded, shingle_size).view(np.int64)
    starts = words.bounds[:-1] + (shingle_size - 1) * np.arange(len(texts))
    ends = starts + np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    return [
        distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


class CirculantMinHash:
    """Computes signatures of length ``bands * rows`` from only two permutations of ``2 ** universe_bits`` positions.

    The first permutation randomises a set's positions. Signature value k is the minimum, over those positions, of the
    second permutation circularly shifted by k. Each element's values for all k are therefore contiguous in memory.
    """

    def __init__(
        self, bands: int, rows: int, seed: int = 0, universe_bits: int = 20
    ) -> None:
        if bands < 1 or rows < 1 or bands * rows > 2**universe_bits:
            raise ValueError(
                f"{bands} bands of {rows} rows don't fit a universe of {universe_bits} bits"
            )
        rng = np.random.RandomState(seed)
        self._bands, self._rows = bands, rows
        self._scatter, circulant_perm = (
            rng.permutation(2**universe_bits).astype(np.uint32) for _ in range(2)
        )
        self._wrapped = np.concatenate(
            [circulant_perm, circulant_perm[: bands * rows - 1]]
        )

    def signatures(self, shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the MinHash signature matrix, with one row per set."""
        shifts = np.lib.stride_tricks.sliding_window_view(
            self._wrapped, self._bands * self._rows
        )
        signatures = np.full(
            (len(shingle_sets), shifts.shape[1]), len(shifts), np.uint32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            positions = self._scatter[shingles & (len(shifts) - 1)]
            for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(0),
                    out=signature,
                )
        return signatures

    def sketch(
        self, shingle_sets: Sequence[np.ndarray]
    ) -> tuple[list[int], list[bytes], list[np.ndarray]]:
        """Return each set's size, content digest and LSH buckets, one per signature band."""
        bands = self.signatures(shingle_sets).reshape(
            len(shingle_sets), self._bands, self._rows
        )
        band_ids = np.broadcast_to(
            np.arange(self._bands, dtype=np.uint64), bands.shape[:2]
        )
        buckets = np.ascontiguousarray(
            combine_hashes([band_ids, *np.moveaxis(bands, 2, 0)])
        ).view(np.int64)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets]
        return [len(shingles) for shingles in shingle_sets], digests, list(buckets)
