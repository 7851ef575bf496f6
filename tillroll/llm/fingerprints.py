"""64-bit similarity fingerprints (SimHash) of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_PLANES = np.arange(8, dtype=np.int64) * 256


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words (A-Z lower-cased, joined by one
    space), repeats included; of all words where there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[min(shingle, len(words)) - 1:])
    return np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)


def simhash(text: str | None, shingle: int) -> int:
    """A bit is 1 if it is set in over half the shingle hashes; no words give 0.
    The result is signed, as Spark has no unsigned type."""
    hashes = shingle_hashes(text, shingle)
    planes = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _PLANES
    counts = np.bincount(planes.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int(np.packbits((2 * counts > len(hashes)).ravel(), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return of(text)
