"""A Bloom filter of what occurs more than once."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2^26 slots are 8 MB on the driver and in each worker.
SLOT_BITS = 26
#: A filter that grows with its input has so many slots for each value, within these bounds (128 KB and 128 MB).
SLOTS_A_VALUE, LEAST_BITS, MOST_BITS = 8, 20, 30
#: Spark's bitmap functions give 4096 bytes for each bucket and count slots from 1.
BITMAP_BYTES = 4096


def filter_bits(values: int) -> int:
    """The binary logarithm of the slots for so many values. Beyond the upper bound there are more false alarms."""
    return min(max(math.ceil(math.log2(max(values, 1) * SLOTS_A_VALUE)), LEAST_BITS), MOST_BITS)


def repeated_slots(slots: DataFrame, slot_bits: int = SLOT_BITS) -> np.ndarray:
    """The filter's bits, from the slots (``slot``, from 0) that rows hit: 1 where a slot was hit twice or more."""
    hit = slots.groupBy((F.col("slot") + 1).alias("slot")).count().where("count > 1")
    maps = hit.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(max((1 << slot_bits) // 8, BITMAP_BYTES), np.uint8)
    for bucket, part in maps.collect():
        bits[(bucket - 1) * BITMAP_BYTES : bucket * BITMAP_BYTES] = np.frombuffer(part, np.uint8)
    return bits


def hit_twice(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
