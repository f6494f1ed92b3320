"""Words of a text as arrays of 64-bit hashes, for jobs that compare word sequences."""

from __future__ import annotations

import os

import numpy as np

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes | None, fold_case: bool = False) -> list[bytes]:
    """Words of a UTF-8 text, split at ASCII white space; ``fold_case`` lower-cases A-Z only.

    A null text has no words.
    """
    return ((text.lower() if fold_case else text) if text else b"").split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every Python worker.

    Spark starts its workers with a fixed ``PYTHONHASHSEED``; without one the
    hashes of two workers could not be compared.
    """
    if not os.environ.get("PYTHONHASHSEED", "").isdigit():
        raise RuntimeError("set PYTHONHASHSEED to a number, so that workers hash words alike")
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words; empty if there are fewer.

    The run is built up by doubling, so a long one costs a few array passes.
    """
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total, done, power = None, 0, mixed(hashes)
    width = 1
    while True:
        if size & width:
            part = power[done:done + count]
            total = part.copy() if total is None else mixed(total * _STEP + part)
            done += width
        if done == size:
            return total
        power = mixed(power[:-width] * _STEP + power[width:])
        width *= 2
