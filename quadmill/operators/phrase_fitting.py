"""Phrase matching with slop within a single field value. Runs in Python workers."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence


def fits(
    phrase: Sequence[str], positions: Mapping[str, Sequence[int]], slop: int
) -> bool:
    """Check whether the tokens can be assigned distinct positions whose shifts differ by at most ``slop``.

    A token's shift is its position minus its offset in the phrase. Each token greedily takes the first unused position
    at or above the minimum shift. If the largest shift then exceeds the slop window, no match can start before that
    shift minus the slop, so the search resumes from there.
    """
    min_shift = -len(phrase)
    while True:
        cursors, max_shift = {}, min_shift
        for offset, token in enumerate(phrase):
            cursors[token] = bisect_left(
                positions[token], min_shift + offset, lo=cursors.get(token, -1) + 1
            )
            if cursors[token] >= len(positions[token]):
                return False
            max_shift = max(max_shift, positions[token][cursors[token]] - offset)
        if max_shift - min_shift <= slop:
            return True
        min_shift = max_shift - slop


def fitting_values(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the key of each ``(*key, phrase, slop, tokens, positions)`` row that matches according to `fits`."""
    for *key, phrase, slop, tokens, token_positions in rows:
        positions = {token: [] for token in phrase}
        for position, token in sorted(zip(token_positions, tokens)):
            positions[token].append(position)
        if fits(phrase, positions, slop):
            yield tuple(key)
