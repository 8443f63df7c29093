"""Longest common subsequence (LCS) of two lists in linear space (Hirschberg, 1975)."""

import numpy as np

from shelfledger.llm.batches import lengths_to_offsets

_MAX_CACHED_MASKS = 256


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common_values = set(left) & set(right)
    left_indices = [i for i, value in enumerate(left) if value in common_values]
    right_values = [value for value in right if value in common_values]
    return [
        left_indices[j] for j in _align([left[i] for i in left_indices], right_values)
    ]


def _align(left: list[int], right: list[int]) -> list[int]:
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    middle = _align_trimmed(
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + i for i in middle),
        *range(len(left) - suffix_len, len(left)),
    ]


def _align_trimmed(left: list[int], right: list[int]) -> list[int]:
    if len(left) < 2 or not right:
        return [0] if left and left[0] in right else []
    mid = len(left) // 2
    forward_lengths = _lcs_lengths(left[:mid], right)
    backward_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split_index = int((forward_lengths + backward_lengths).argmax())
    tail_indices = _align(left[mid:], right[split_index:])
    return _align(left[:mid], right[:split_index]) + [mid + i for i in tail_indices]


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``.

    Adjacent cells in a row of the dynamic programming table differ by at most one. Each row is
    therefore stored as a bit vector, with a bit set wherever the length does not increase, and a
    single addition computes the next row (Hyyrö, 2004).
    """
    right_values, masks = np.array(right), {}
    row_bits = full_mask = (1 << len(right)) - 1
    for value in left:
        if value not in masks:
            if len(masks) == _MAX_CACHED_MASKS:
                masks.clear()
            masks[value] = int.from_bytes(
                np.packbits(right_values == value, bitorder="little"), "little"
            )
        match_bits = row_bits & masks[value]
        row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & full_mask
    deltas = np.frombuffer(
        (row_bits ^ full_mask).to_bytes(len(right) // 8 + 1, "little"), np.uint8
    )
    return lengths_to_offsets(
        np.unpackbits(deltas, count=len(right), bitorder="little")
    )
