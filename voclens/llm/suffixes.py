"""Suffix arrays by prefix doubling, for many short strings at once.

Suffixes are first sorted by as many values as fit into one number. Those that
still agree are sorted again by what follows, which the sort before has already
ranked, so that each round looks twice as far. Suffixes whose place is known
take no further part, and all strings take their rounds together.
"""

import numpy as np


def packed_values(text: np.ndarray, bits: int, count: int) -> np.ndarray:
    """For each position, the ``count`` values from there on in one number, which sorts as they do; 0 follows the end."""
    padded = np.append(text.astype(np.int64), np.zeros(count, np.int64))
    packed = np.zeros(len(text), np.int64)
    for k in range(count):
        packed <<= bits
        packed |= padded[k : k + len(text)]
    return packed


def suffix_arrays(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sorted suffixes of each string in ``text``: positions, string after string.

    ``text`` holds the strings end to end, each closed by a 0, which is smaller
    than every other value and may also stand inside a string. ``starts`` has
    where each string begins, and the total length at the end.
    """
    n, lengths = len(text), np.diff(starts)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # The closing 0 of a string is smaller than zeros inside, and no two suffixes of a string reach it
    # after equally many values. So no comparison within a string is decided by what stands behind it.
    value = text.astype(np.int64) + 1
    value[starts[1:] - 1] = 0
    bits = int(value.max()).bit_length()
    seen = max(1, (63 - len(lengths).bit_length()) // max(1, bits))
    key = packed_values(value, bits, seen) | np.repeat(np.arange(len(lengths)), lengths) << bits * seen
    out, rank = np.empty(n, np.int64), np.empty(n, np.int64)
    open_at, slots = np.arange(n), np.arange(n)
    while len(open_at):
        order = np.argsort(key)
        key, open_at = key[order], open_at[order]
        new = np.append(True, key[1:] != key[:-1])
        heads = np.flatnonzero(new)
        out[slots] = open_at
        rank[open_at] = np.repeat(slots[heads], np.diff(np.append(heads, len(key))))
        tied = ~(new & np.append(new[1:], True))
        open_at, slots = open_at[tied], slots[tied]
        key = rank[open_at] * n + rank[open_at + seen]
        seen *= 2
    return out


def _ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
