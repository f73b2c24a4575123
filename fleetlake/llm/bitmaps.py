"""Sets of 64-bit hashes as bitmaps of fixed size, to filter rows where they are read.

A bitmap never misses a hash of its set but may let others through, the more the
larger the set.  So it saves work, and an exact step must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 16 MB whatever the set holds.
BITS = 27


def hash_bitmap(hashes: DataFrame, column: str) -> Broadcast:
    """Broadcast the bitmap of a column of 64-bit hashes."""
    slot = F.col(column).bitwiseAND((1 << BITS) - 1) + 1
    chunks = (
        hashes.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("chunk"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()
    )
    bitmap = bytearray(1 << (BITS - 3))
    for chunk, bits in chunks:
        bitmap[(chunk - 1) * len(bits) : chunk * len(bits)] = bits
    return hashes.sparkSession.sparkContext.broadcast(bytes(bitmap))


def may_hold(bitmap: Broadcast, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    slots = hashes.view(np.uint64) & np.uint64((1 << BITS) - 1)
    known = np.frombuffer(bitmap.value, np.uint8)[slots >> np.uint64(3)]
    return (known >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
