"""64-bit hashes of words and of runs of words, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive words; empty if there are fewer."""
    starts = len(hashes) - length + 1
    if starts <= 0:
        return hashes[:0]
    runs = hashes[:starts]
    for k in range(1, length):
        runs = mixed(runs) + hashes[k:k + starts]
    return mixed(runs + np.uint64(length))
