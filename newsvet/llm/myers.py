"""Myers' bit-parallel edit distance between a pattern and the substrings of a text (1999)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def ending_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance from the pattern to a substring ending there.

    ``match_masks`` has one bitmask per text character, marking the pattern positions that match it.
    Use Python integers for a single pattern of any length, or ``uint64`` arrays to vectorize over
    many patterns of up to 63 characters.
    """
    high_bit = pattern_length - 1
    mask = (1 << pattern_length) - 1
    vertical_pos = mask
    vertical_neg = 0
    distance = pattern_length
    for match in match_masks:
        diagonal_zero = (
            (((match & vertical_pos) + vertical_pos) ^ vertical_pos) & mask
            | match
            | vertical_neg
        )
        horizontal_pos = vertical_neg | (diagonal_zero | vertical_pos) ^ mask
        horizontal_neg = vertical_pos & diagonal_zero
        distance = (
            distance + (horizontal_pos >> high_bit) - (horizontal_neg >> high_bit)
        )
        horizontal_pos = horizontal_pos << 1 & mask
        vertical_pos = (
            horizontal_neg << 1 & mask | (diagonal_zero | horizontal_pos) ^ mask
        )
        vertical_neg = horizontal_pos & diagonal_zero
        yield distance


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match for ``pattern`` in ``text``."""
    char_masks: dict[str, int] = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = [
        len(pattern),
        *ending_distances(map(char_masks.__getitem__, text), len(pattern)),
    ]
    min_distance = min(distances)
    return min_distance, distances.index(min_distance)
