"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(
    text: Sequence[Hashable], template: Sequence[Hashable], *anchors: Pair
) -> list[Pair]:
    """Return index pairs of matching words, ascending on both sides and including any `anchors`.

    Within each gap, words that occur exactly once in both sequences are candidate anchors, and
    their longest common subsequence is kept. This splits the gap into smaller ones, in which more
    words become unique. Gaps are also narrowed by matching equal words adjacent to their anchors.
    """
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    matches = list(anchors)
    gaps = list(pairwise([start_sentinel, *anchors, end_sentinel]))
    while gaps:
        left, right = gaps.pop()
        if left != start_sentinel:
            left = _extend(text, template, left, right, 1, matches)
        if right != end_sentinel:
            right = _extend(text, template, right, left, -1, matches)
        text_pos = _unique_words(text, left[0] + 1, right[0])
        template_pos = _unique_words(template, left[1] + 1, right[1])
        common = [
            (i, template_pos[word])
            for word, i in text_pos.items()
            if word in template_pos
        ]
        if chain := longest_increasing(common):
            matches += chain
            gaps += pairwise([left, *chain, right])
    return sorted(matches)


def longest_increasing(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest increasing subsequence by second element, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile + 1 : pile + 2] = [(pair, chains[pile])]
    longest, chain = [], chains[-1]
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _extend(
    text: Sequence,
    template: Sequence,
    anchor: Pair,
    limit: Pair,
    step: int,
    matches: list[Pair],
) -> Pair:
    """Append consecutive matches from `anchor` toward `limit`, and return the last matched pair."""
    while True:
        i, j = anchor[0] + step, anchor[1] + step
        if i == limit[0] or j == limit[1] or text[i] != template[j]:
            return anchor
        anchor = (i, j)
        matches.append(anchor)


def _unique_words(
    words: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(words[start:end])
    return {words[i]: i for i in range(start, end) if counts[words[i]] == 1}
