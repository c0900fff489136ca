"""Detect license texts and notices by aligning documents to templates with patience diff.

A match must cover most of a template, so it must include some of the template's longest words, its *seeds*. One
vectorised pass finds the seeds in a batch of texts, and only the windows around them are aligned. The scan is a
single pass over the corpus without a shuffle.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import select_id_and_text, map_texts
from tallystream.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tallystream.llm.patience import align
from tallystream.llm.words import ALPHANUMERIC, TokenizedTexts, split_words

_MATCHES_SCHEMA = (
    "matches array<struct<license string, coverage double, start long, end long>>"
)
_SEED_TABLE_MASK = np.uint64(2**18 - 1)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    *,
    key: str = "doc_id",
    text: str = "text",
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return ``key``, the best match's ``license`` and ``coverage``, and all ``matches`` for each input row.

    Coverage is the fraction of template words that align, ignoring punctuation and ASCII case. Each match has a span
    in code points, from ``start`` to ``end`` (exclusive). Matches are sorted best first: by aligned words minus missing
    and inserted words, then by position and license name. Where matches overlap, only the best is kept.

    Null, empty or unmatched texts get a null license, coverage 0 and no matches. Long texts are not truncated.
    Each row is scanned independently, regardless of its key. Empty input returns no rows.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(f"min_coverage must be in (0, 1], got {min_coverage}")
    scanned_df = map_texts(
        select_id_and_text(docs_df, key, text),
        _LicenseScanner(templates, min_coverage).scan,
        _MATCHES_SCHEMA,
    )
    best_match = F.get("matches", 0)
    coverage = F.zeroifnull(best_match["coverage"]).alias("coverage")
    return scanned_df.select(
        F.col("id").alias(key),
        best_match["license"].alias("license"),
        coverage,
        "matches",
    )


class _LicenseMatch(NamedTuple):
    """A candidate match that sorts best first. ``first`` and ``last`` are word indices within the batch."""

    demerit: int
    first: int
    last: int
    license: str
    coverage: float


@dataclass(frozen=True)
class _Pattern:
    """A template compiled to word hashes. A match aligns at least ``needed`` words, including ``needed_seeds`` seeds."""

    license: str
    words: list[int]
    required: frozenset[int]
    needed: int
    seed_offsets: dict[int, list[int]]
    needed_seeds: int

    @classmethod
    def of(cls, template: LicenseTemplate, min_coverage: float) -> "_Pattern":
        words = split_words([template.text.encode()], ALPHANUMERIC)
        hashes = words.hashes.tolist()
        if not hashes:
            raise ValueError(f"a template of {template.license} has no words")
        min_words = math.ceil(round(min_coverage * len(hashes), 9))
        min_seeds = 1 + min_words // 8
        seed_offsets: dict[int, list[int]] = {}
        for offset in np.argsort(words.starts - words.ends, kind="stable")[
            : len(hashes) - min_words + min_seeds
        ]:
            seed_offsets.setdefault(hashes[offset], []).append(int(offset))
        required_hashes = frozenset(
            split_words([template.required.encode()], ALPHANUMERIC).hashes.tolist()
        )
        return cls(
            template.license,
            hashes,
            required_hashes,
            min_words,
            seed_offsets,
            min_seeds,
        )

    def matches(
        self,
        hashes: np.ndarray,
        text_start: int,
        text_end: int,
        candidate_starts: list[int],
    ) -> Iterator[_LicenseMatch]:
        """Yield matches by aligning the template around each candidate start that enough seeds roughly agree on."""
        tolerance = 2 + len(self.words) // 4
        sorted_starts = np.sort(candidate_starts)
        seed_counts = np.searchsorted(
            sorted_starts, sorted_starts + tolerance, side="right"
        ) - np.searchsorted(sorted_starts, sorted_starts - tolerance)
        for candidate_start in set(
            sorted_starts[seed_counts >= self.needed_seeds].tolist()
        ):
            # The margin allows for inserted words, but can make anchor words non-unique if a short notice repeats.
            for margin in (0, tolerance):
                window_start = max(candidate_start - margin, text_start)
                pairs = align(
                    hashes[
                        window_start : min(
                            candidate_start + len(self.words) + margin, text_end
                        )
                    ].tolist(),
                    self.words,
                )
                if len(pairs) >= self.needed and self.required <= {
                    self.words[offset] for _, offset in pairs
                }:
                    yield self._match(
                        window_start + pairs[0][0],
                        window_start + pairs[-1][0],
                        len(pairs),
                    )
                if len(pairs) == len(self.words):
                    break

    def _match(self, first: int, last: int, num_aligned: int) -> _LicenseMatch:
        num_missing = len(self.words) - num_aligned
        num_inserted = last - first + 1 - num_aligned
        return _LicenseMatch(
            num_missing + num_inserted - num_aligned,
            first,
            last,
            self.license,
            num_aligned / len(self.words),
        )


class _LicenseScanner:
    """Matches texts against license templates using an inverted index of seed words."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._patterns = [_Pattern.of(template, min_coverage) for template in templates]
        self._by_seed: dict[int, list[tuple[int, int]]] = {}
        for pattern_idx, pattern in enumerate(self._patterns):
            for seed, offsets in pattern.seed_offsets.items():
                self._by_seed.setdefault(seed, []).extend(
                    (pattern_idx, offset) for offset in offsets
                )
        self._may_be_seed = np.zeros(int(_SEED_TABLE_MASK) + 1, bool)
        self._may_be_seed[
            np.array(list(self._by_seed), np.uint64) & _SEED_TABLE_MASK
        ] = True

    def scan(self, texts: Sequence[bytes]) -> list[list[list[dict]]]:
        words = split_words(texts, ALPHANUMERIC)
        matches_by_text: list[list[_LicenseMatch]] = [[] for _ in texts]
        for (text_idx, pattern_idx), candidate_starts in self._beginnings(
            words
        ).items():
            if len(candidate_starts) >= self._patterns[pattern_idx].needed_seeds:
                text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
                matches_by_text[text_idx] += self._patterns[pattern_idx].matches(
                    words.hashes, text_start, text_end, candidate_starts
                )
        return [
            [
                (
                    _resolve_overlapping_matches(words, text_idx, matches)
                    if matches
                    else []
                )
                for text_idx, matches in enumerate(matches_by_text)
            ]
        ]

    def _beginnings(self, words: TokenizedTexts) -> dict[tuple[int, int], list[int]]:
        """Return the start word index implied by each seed hit, keyed by (text index, pattern index)."""
        positions = np.flatnonzero(
            self._may_be_seed[(words.hashes & _SEED_TABLE_MASK).view(np.int64)]
        )
        candidate_starts: dict[tuple[int, int], list[int]] = {}
        for position, text_idx, seed in zip(
            positions.tolist(),
            words.text_of(positions).tolist(),
            words.hashes[positions].tolist(),
        ):
            for pattern_idx, offset in self._by_seed.get(seed, ()):
                candidate_starts.setdefault((text_idx, pattern_idx), []).append(
                    position - offset
                )
        return candidate_starts


def _resolve_overlapping_matches(
    words: TokenizedTexts, text_idx: int, matches: list[_LicenseMatch]
) -> list[dict]:
    """Greedily select a text's best non-overlapping matches and return them with spans in code points."""
    byte_offset = words.origins[text_idx]
    first_word = words.bounds[text_idx]
    text_bytes = np.frombuffer(words.data, np.uint8)[
        byte_offset : words.origins[text_idx + 1]
    ]
    code_point_offsets = np.cumsum((text_bytes & 0xC0) != 0x80) - 1
    covered_mask = np.zeros(words.bounds[text_idx + 1] - first_word, bool)
    selected = []
    for match in sorted(matches):
        span_mask = covered_mask[match.first - first_word : match.last - first_word + 1]
        if not span_mask.any():
            span_mask[:] = True
            start, end = code_point_offsets[
                [
                    words.starts[match.first] - byte_offset,
                    words.ends[match.last] - byte_offset,
                ]
            ].tolist()
            selected.append(
                {
                    "license": match.license,
                    "coverage": match.coverage,
                    "start": start,
                    "end": end,
                }
            )
    return selected
