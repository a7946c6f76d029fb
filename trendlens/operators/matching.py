"""Leaving out rows that no join could match, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that tell which keys occur, as a power of two: 16 MB at most, however many keys there are.
BITS = 27


def _place(keys: list[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - BITS)


def drop_unmatched(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` don't occur in ``others``. All that do occur stay.

    The keys of ``others`` set bits at their hashes, and rows whose bit isn't set are dropped. The more keys there are for the
    fixed number of bits, the more of the other rows stay, so an exact join or window has to follow.
    """
    places = others.select(_place(keys).alias("place"))
    places = places.select(F.bitmap_bucket_number("place").alias("__bucket"), F.bitmap_bit_position("place").alias("bit"))
    # Spread by bucket first, so that each bitmap is built once and not in every task.
    bitmaps = places.repartition("__bucket").groupBy("__bucket").agg(F.bitmap_construct_agg("bit").alias("__bits"))
    bit = F.bitmap_bit_position(_place(keys))
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__bucket", F.bitmap_bucket_number(_place(keys))).join(F.broadcast(bitmaps), "__bucket")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)
