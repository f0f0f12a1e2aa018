"""The order of all suffixes of a string, by difference cover.

Suffixes at two of every three places are sampled. They are sorted by their
first letters, named by their rank, and, while names repeat, ordered by the same
method over the string of names. Suffixes at the third place follow from their
first letter and the order of the next one; any two suffixes of different
places compare by one or two letters and a sampled order. Only the first
``need`` letters are compared, and suffixes that agree on them rank alike.
"""

from __future__ import annotations

import numpy as np

#: Names and ranks must fit this many bits, three to a sorting key.
BITS = 21
LONGEST = 1 << BITS


def _packed(letters: np.ndarray, at: np.ndarray, width: int, bits: int) -> np.ndarray:
    key = letters[at].copy()
    for k in range(1, width):
        key = key << bits | letters[at + k]
    return key


def _below(values: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """For each value, how many of ``others`` (by default of the values
    themselves) are smaller. Both are sorted first, which keeps memory access in order."""
    order = np.argsort(values)
    ranked = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.searchsorted(ranked if others is None else np.sort(others), ranked)
    return out


def suffix_ranks(letters: np.ndarray, need: int, bits: int = 9) -> np.ndarray:
    """For each place, how many suffixes sort before its own. ``letters`` are
    positive, below ``2 ** bits``, and at most ``LONGEST`` of them."""
    n = len(letters)
    width = 63 // bits
    s = np.zeros(n + width + 3, np.int64)
    s[:n] = letters
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    names = _below(_packed(s, sample, width, bits)) + 1
    if need > width and names.sum() < len(names) * (len(names) + 1) // 2:  # some names repeat
        joined = np.zeros(len(names) + 1, np.int64) + 1  # a gap between the two halves
        joined[:len(ones)], joined[len(ones) + 1:] = names[:len(ones)] + 1, names[len(ones):] + 1
        ranks = suffix_ranks(joined, -(-need // 3) + 1, BITS)
        names = np.delete(ranks, len(ones)) + 1
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names

    def one_letter(at: np.ndarray) -> np.ndarray:
        return s[at] << BITS + 1 | rank[at + 1]

    def two_letters(at: np.ndarray) -> np.ndarray:
        return (s[at] << BITS | s[at + 1]) << BITS | rank[at + 2]

    zeros, ones, twos = np.arange(0, n, 3), ones[ones < n], twos[twos < n]
    out = np.empty(n, np.int64)
    sampled = _below(np.concatenate([rank[ones], rank[twos]]))
    by_one, by_two = one_letter(zeros), two_letters(zeros)
    out[zeros] = _below(by_one) + _below(by_one, one_letter(ones)) + _below(by_two, two_letters(twos))
    out[ones] = sampled[:len(ones)] + _below(one_letter(ones), by_one)
    out[twos] = sampled[len(ones):] + _below(two_letters(twos), by_two)
    return out
