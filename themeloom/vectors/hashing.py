"""Deterministic pseudorandom values derived from document ids.

Results are therefore reproducible across task retries and repartitioning.
"""

from __future__ import annotations

import hashlib

import numpy as np

# Shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, 2014).
MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def mix64(values: np.ndarray) -> np.ndarray:
    """Return well-mixed unsigned 64-bit hashes of 64-bit integers."""
    bits = values.astype(np.uint64)
    for shift, multiplier in MIX_STEPS:
        bits = (bits ^ (bits >> np.uint64(shift))) * np.uint64(multiplier)
    return bits


def digest(*parts: object) -> bytes:
    """Return the MD5 digest of the parts joined by colons."""
    return hashlib.md5(
        ":".join(map(str, parts)).encode(), usedforsecurity=False
    ).digest()


def uniform(ids: np.ndarray, *salt: object) -> np.ndarray:
    """Return one uniform value in (0, 1) per id; each `salt` gives independent values."""
    key = np.frombuffer(digest(*salt), "<u8")[0]
    return ((mix64(mix64(ids) ^ key) >> np.uint64(12)) + 0.5) / 2.0**52
