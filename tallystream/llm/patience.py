"""Patience diff alignment of two word sequences. Runs on executors."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the (text, template) index pairs of matching words, increasing in both indices.

    Words that occur exactly once in each sequence are candidate anchors, and their longest increasing subsequence is
    kept. Each gap between anchors is aligned the same way, since words that repeat overall are often unique within a
    gap. Before that, matches are extended from the anchors into the gap; those words need not be unique.
    """
    pairs: list[Pair] = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        (text_lo, tmpl_lo), (text_hi, tmpl_hi) = gaps.pop()
        follows_anchor = tmpl_lo >= 0
        precedes_anchor = tmpl_hi < len(template)
        while (
            follows_anchor
            and min(text_hi - text_lo, tmpl_hi - tmpl_lo) > 1
            and text[text_lo + 1] == template[tmpl_lo + 1]
        ):
            text_lo, tmpl_lo = text_lo + 1, tmpl_lo + 1
            pairs.append((text_lo, tmpl_lo))
        while (
            precedes_anchor
            and min(text_hi - text_lo, tmpl_hi - tmpl_lo) > 1
            and text[text_hi - 1] == template[tmpl_hi - 1]
        ):
            text_hi, tmpl_hi = text_hi - 1, tmpl_hi - 1
            pairs.append((text_hi, tmpl_hi))
        text_index, tmpl_index = _unique_word_positions(
            text, text_lo + 1, text_hi
        ), _unique_word_positions(template, tmpl_lo + 1, tmpl_hi)
        unique_matches = [
            (pos, tmpl_index[word])
            for word, pos in text_index.items()
            if word in tmpl_index
        ]
        if anchors := longest_increasing_subsequence(unique_matches):
            pairs += anchors
            gaps += zip([(text_lo, tmpl_lo), *anchors], [*anchors, (text_hi, tmpl_hi)])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, end):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
