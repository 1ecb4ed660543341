"""A filter of 64-bit hashes whose size doesn't follow their number."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^27 bits, 16 MB.
FILTER_BITS = 27
_LOW = (1 << FILTER_BITS) - 1


def filter_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap with two bits set for each value of the only column."""
    value = F.col(hashes.columns[0])
    bits = hashes.select(F.explode(F.array(
        value.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(value, 64 - FILTER_BITS))).alias("bit"))
    cells = (bits.groupBy(F.shiftright("bit", 6).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits"))).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return bitmap


def maybe_in(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True for every hash that the filter was built of, and for few others."""
    found = np.ones(len(hashes), dtype=bool)
    for bits in (hashes & np.uint64(_LOW), hashes >> np.uint64(64 - FILTER_BITS)):
        found &= (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1
    return found
