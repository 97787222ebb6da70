"""Exact edit distances using Myers' bit-vector algorithm (JACM 1999) on Python's arbitrary-precision integers.

Bit vectors follow the usual notation: ``vp``/``vn`` and ``hp``/``hn`` mark positive/negative vertical and
horizontal deltas in the distance matrix, and ``d0`` marks zero diagonal deltas.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby
from os.path import commonprefix

_WORD_PATTERN = re.compile("[^ ]+ ?| ")
# Minimum number of distance matrix columns to process before shifting the band.
_MIN_STRIDE = 64


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    if _within_edits_greedy(
        _WORD_PATTERN.findall(left), _WORD_PATTERN.findall(right), 2, max_edits
    ) or _within_edits_greedy(left, right, 8, max_edits):
        return True
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    return _within_edits_banded(*sorted([left, right], key=len), max_edits)


def find_approximate_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, end, edits)`` for each match of ``pattern`` in ``text`` with at most ``max_edits`` edits.

    Among matches with consecutive end positions, only the one with the fewest edits is reported.
    """
    scored = (
        (edits, end)
        for end, edits in enumerate(_edit_distances(pattern, text, anchored=False), 1)
    )
    for is_match, group in groupby(scored, key=lambda entry: entry[0] <= max_edits):
        if is_match:
            edits, end = min(group)
            reversed_text = text[max(end - len(pattern) - edits, 0) : end][::-1]
            length = 1 + list(
                _edit_distances(pattern[::-1], reversed_text, anchored=True)
            ).index(edits)
            yield end - length, end, edits


def find_ngram_overlaps(
    pattern: Sequence[Hashable], text: Sequence[Hashable], n: int
) -> list[list[int]]:
    """Return the ``[start, end]`` spans of ``text`` covered by n-grams of ``pattern``, merging overlapping spans."""
    ngrams = {tuple(pattern[i : i + n]) for i in range(len(pattern) - n + 1)}
    spans = []
    for start in range(len(text) - n + 1):
        if tuple(text[start : start + n]) in ngrams:
            if spans and start < spans[-1][1]:
                spans[-1][1] = start + n
            else:
                spans.append([start, start + n])
    return spans


def _edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[int]:
    """Yield the edit distance from ``pattern`` to each prefix of ``text`` (or its best suffix, if not ``anchored``)."""
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    distance = len(pattern)
    full_mask = (1 << distance) - 1
    high_bit = 1 << (distance - 1)
    vp, vn = full_mask, 0
    for symbol in text:
        match_mask = symbol_masks[symbol]
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & full_mask
        hp, hn = vn | (full_mask ^ (d0 | vp)), vp & d0
        distance += (hp >= high_bit) - (hn >= high_bit)
        hp = (hp << 1 | anchored) & full_mask
        vp = (hn << 1 & full_mask) | (full_mask ^ (d0 | hp))
        vn = hp & d0
        yield distance


def _within_edits_banded(shorter: str, longer: str, max_edits: int) -> bool:
    """Check the edit distance using only the matrix diagonals reachable within ``max_edits`` (Ukkonen, 1985).

    The bit vectors cover rows ``top`` to ``bottom``, and ``top_distance`` is the distance at row ``top``. Distances
    never decrease along a diagonal, so the check exits early once the final cell's diagonal exceeds ``max_edits``.
    """

    def distance_at(row: int) -> int:
        prefix_mask = (1 << row - top) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    length_diff = len(longer) - len(shorter)
    stride = max(max_edits // 4, _MIN_STRIDE)
    padding, symbol_masks = (max_edits - length_diff) // 2, {}
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(shorter), stride):
        end = min(start + stride, len(shorter))
        new_top = max(start - padding, 0)
        new_bottom = min(end + length_diff + padding, len(longer))
        top_distance, shift, full_mask = (
            distance_at(new_top),
            new_top - top,
            (1 << new_bottom - new_top) - 1,
        )
        vp, vn = (vp | -1 << bottom - top) >> shift & full_mask, vn >> shift
        symbol_masks = defaultdict(
            int,
            {
                symbol: shifted
                for symbol, mask in symbol_masks.items()
                if (shifted := mask >> shift)
            },
        )
        for position, symbol in enumerate(longer[bottom:new_bottom], bottom - new_top):
            symbol_masks[symbol] |= 1 << position
        for symbol in shorter[start:end]:
            match_mask = symbol_masks[symbol]
            d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & full_mask
            hp = ((vn | (full_mask ^ (d0 | vp))) << 1 | 1) & full_mask
            vp, vn = ((vp & d0) << 1 & full_mask) | (full_mask ^ (d0 | hp)), hp & d0
        top, bottom, top_distance = new_top, new_bottom, top_distance + end - start
        if distance_at(end + length_diff) > max_edits:
            return False
    return True


def _within_edits_greedy(
    left: Sequence[str], right: Sequence[str], ngram_size: int, edit_budget: int
) -> bool:
    """Return whether a greedy alignment on matching words or characters costs at most ``edit_budget`` edits."""
    i = j = 0
    while edit_budget >= 0 and (i < len(left) or j < len(right)):
        if i < len(left) and j < len(right) and left[i] == right[j]:
            i, j = i + 1, j + 1
            continue
        next_i, next_j = _find_next_match(left, right, i, j, ngram_size, edit_budget)
        edit_budget -= max(
            sum(map(len, left[i:next_i])), sum(map(len, right[j:next_j]))
        )
        i, j = next_i, next_j
    return edit_budget >= 0


def _find_next_match(
    left: Sequence[str], right: Sequence[str], i: int, j: int, n: int, lookahead: int
) -> tuple[int, int]:
    """Return the positions of the next shared n-gram within ``lookahead`` of ``i`` and ``j``, else both lengths."""
    seen_left, seen_right = {}, {}
    for step in range(min(max(len(left) - i, len(right) - j), lookahead + 1)):
        left_ngram = tuple(left[i + step : i + step + n])
        right_ngram = tuple(right[j + step : j + step + n])
        seen_left.setdefault(left_ngram, i + step)
        seen_right.setdefault(right_ngram, j + step)
        for ngram in (left_ngram, right_ngram):
            if ngram and ngram in seen_left and ngram in seen_right:
                return seen_left[ngram], seen_right[ngram]
    return len(left), len(right)
