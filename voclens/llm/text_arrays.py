"""Whole columns of text as flat numpy arrays.

Hashing every word or n-gram of a corpus one Python object at a time is slow.
These helpers lay the texts of an Arrow batch end to end in one byte array and
hash all words of all texts with a few array operations.
"""

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are handled in slices of about this many bytes, so that the arrays
#: derived from them (up to thirty bytes for each byte of text) stay small.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[str, np.ndarray] = {}


def as_bytes(text: object) -> bytes:
    """UTF-8 bytes of a text; nothing for a null."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def slices(texts: Sequence[bytes], slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``slice_bytes`` each; a longer text gets a range of its own."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > slice_bytes:
            yield start, i
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def lay_out(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, a space after each, and where each one starts (with the total length at the end)."""
    flat = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    starts = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=starts[1:])
    return flat, starts


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = values.astype(np.uint64) + np.uint64((seed * _BASE + 0x632BE59BD9B4E019) & (2**64 - 1))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 2)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


def word_hashes(flat: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of ``flat``, where each word starts and where it ends.

    ``separator`` has 256 booleans: the bytes that stand between words. A hash
    depends on the bytes of its word alone, so equal words agree everywhere.
    """
    gap = separator[flat]
    edge = np.flatnonzero(np.diff(np.concatenate(([True], gap, [True])).astype(np.int8)))
    first, end = edge[0::2], edge[1::2]
    up, down = _powers(len(flat) + 1)
    total = np.zeros(len(flat) + 1, dtype=np.uint64)
    np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * up[: len(flat)], out=total[1:])
    return mix((total[end] - total[first]) * down[first]), first, end
