"""Patience alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

# The (text position, template position) of an aligned word.
Pair = tuple[int, int]


def align_from_seed(
    text: Sequence[str], template: Sequence[str], seed: Pair
) -> list[Pair]:
    """Align `text` with `template` starting from the `seed` pair, and return the aligned pairs in order.

    In each gap, the alignment is first extended over matching words adjacent to the aligned pairs. Words that occur
    exactly once in both sequences within the gap are then candidate anchors. Their longest increasing subsequence is
    kept, and the remaining gaps are aligned the same way, since a word may become unique within a smaller gap.
    """
    start_sentinel = (-1, -1)
    end_sentinel = (len(text), len(template))
    pairs = [seed]
    gaps = [(start_sentinel, seed), (seed, end_sentinel)]
    while gaps:
        left, right = gaps.pop()
        (i, j), (end_i, end_j) = left, right
        while (
            left != start_sentinel
            and i + 1 < end_i
            and j + 1 < end_j
            and text[i + 1] == template[j + 1]
        ):
            i, j = i + 1, j + 1
            pairs.append((i, j))
        while (
            right != end_sentinel
            and i + 1 < end_i
            and j + 1 < end_j
            and text[end_i - 1] == template[end_j - 1]
        ):
            end_i, end_j = end_i - 1, end_j - 1
            pairs.append((end_i, end_j))
        text_positions, template_positions = _find_unique_word_positions(
            text, i + 1, end_i
        ), _find_unique_word_positions(template, j + 1, end_j)
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            pairs += anchors
            gaps += zip([(i, j), *anchors], [*anchors, (end_i, end_j)])
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence with increasing template positions, using patience sorting.

    `pairs` must be sorted by text position.
    """
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for idx, (_, template_pos) in enumerate(pairs):
        pile = bisect_left(pile_tops, template_pos, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [idx]
    subsequence = []
    idx = pile_tops[-1] if pile_tops else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _find_unique_word_positions(
    words: Sequence[str], start: int, end: int
) -> dict[str, int]:
    positions: dict[str, int | None] = {}
    for pos in range(start, end):
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}
