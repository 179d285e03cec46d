"""Hashed character n-grams of whole texts, on arrays of code points."""

from __future__ import annotations

from functools import cache

import numpy as np

FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[[not chr(c).isalpha() for c in range(0x110000)]] = 32
    return table


def letter_codes(text: str) -> np.ndarray:
    """Code points of the lower-cased text between two spaces; all but letters become spaces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    return _letters()[codes]


def grams(codes: np.ndarray, n: int, bits: int) -> np.ndarray:
    """A hash of each run of n code points whose second one is a letter."""
    size = len(codes) - n + 1
    if size <= 0:
        return np.empty(0, np.int64)
    total = codes[:size] * FACTORS[0]
    for i in range(1, n):
        total += codes[i : i + size] * FACTORS[i]
    total ^= total >> np.uint32(15)
    total *= FACTORS[1]
    return (total >> np.uint32(32 - bits))[codes[1 : 1 + size] != 32].astype(np.int64)


def beginnings(codes: np.ndarray, shortest: int, longest: int, bits: int) -> np.ndarray:
    """Hashes of each word's first letters, for each length; words that end earlier count whole."""
    start = np.flatnonzero((codes[:-1] == 32) & (codes[1:] != 32)) + 1
    total, alive, out = np.zeros(len(start), np.uint32), np.ones(len(start), bool), []
    for i in range(longest):
        letter = codes[np.minimum(start + i, len(codes) - 1)]
        alive &= letter != 32
        total = np.where(alive, (total + letter) * FACTORS[0] + FACTORS[3], total)
        if i + 1 >= shortest:
            out.append((total ^ (total >> np.uint32(15))) * FACTORS[1] >> np.uint32(32 - bits))
    return np.concatenate(out).astype(np.int64)
