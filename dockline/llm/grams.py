"""Hashed byte trigrams of texts."""

from __future__ import annotations

import numpy as np


def hashed_trigrams(text: str | None, buckets: int) -> np.ndarray:
    """How often each bucket's byte trigrams occur; ``buckets`` is a power of two up to 65,536."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < 3:
        return np.zeros(buckets, np.int64)
    wide = data[:-2].astype(np.uint32) | data[1:-1].astype(np.uint32) << 8 | data[2:].astype(np.uint32) << 16
    shift = np.uint32(32 - (buckets.bit_length() - 1))
    return np.bincount((wide * np.uint32(2654435761) >> shift).astype(np.int64), minlength=buckets)
