"""A set of 64-bit hashes as a bit filter of fixed size, small enough for every task to hold.

It lets through all members and, the fuller it is, some others too. Callers must not mind those.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 64-bit words of a filter: 4 MB at any input size.
WORDS = 1 << 19


def bit_filter(hashes: DataFrame) -> np.ndarray:
    """Filter of the values in the only column. Tasks merge bits, so at most ``WORDS`` rows come back."""
    place = F.pmod(F.col(hashes.columns[0]), F.lit(WORDS * 64))
    words = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(WORDS, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bits


def lets_through(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes.view(np.uint64) % np.uint64(WORDS * 64)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
