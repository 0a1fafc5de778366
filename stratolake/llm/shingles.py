"""Hashes of words and of runs of words, for whole texts at a time."""

from __future__ import annotations

import numpy as np


def joined_words(text: str | None) -> bytes:
    """The words of a text in UTF-8, joined by single spaces."""
    return b" ".join((text or "").encode().split())


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of the words of a text whose words are joined by single spaces."""
    if not text:
        return np.zeros(0, np.uint64)
    raw = np.frombuffer(text, np.uint8)
    ends = np.append(np.flatnonzero(raw == 32), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    # Sums of bytes times powers of an odd number; multiplying by its inverse's powers makes them independent of place.
    powers, inverses = _powers(len(raw) + 1)
    sums = np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * powers[: len(raw)], dtype=np.uint64))
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n:
        size, base = 1 << n.bit_length(), 0x9E3779B97F4A7C15
        for i, b in enumerate((base, pow(base, -1, 1 << 64))):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of so many words; none if there are fewer."""
    count = max(0, len(words) - length + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words[i : count + i]
    return mixed(hashes)


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of so many words, each labelled with how often it came before.

    Labels make repeated runs differ. A text with fewer words is one run.
    """
    if 0 < len(words) < length:
        length = len(words)
    hashes = run_hashes(words, length)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])
    if len(first) < len(ordered):
        label = np.arange(len(ordered)) - np.repeat(first, np.diff(np.append(first, len(ordered))))
        hashes[order] = mixed(ordered + label.astype(np.uint64) * np.uint64(0x9FB21C651E98DF25))
    return hashes
