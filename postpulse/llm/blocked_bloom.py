"""A blocked Bloom filter of bounded size, built from DataFrame functions.

It passes every key that it holds and few others, so that only few rows reach the
exact join which must follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block is one 64-bit number, in which a key sets up to this many bits.
BITS_PER_KEY = 4
KEYS_PER_BLOCK = 4
#: Beyond this size (8 MB) the filter passes more rows on to the join but stays this small.
MOST_BLOCKS = 1 << 20


def bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """One row with the filter of column ``key``: an array of ``blocks`` numbers."""
    held = keys.groupBy(block(F.col("key"), blocks).alias("at")).agg(F.bit_or(bits(F.col("key"))).alias("bits"))
    empty = keys.sparkSession.range(blocks).select(F.col("id").cast("int").alias("at"), F.lit(0).cast("long").alias("bits"))
    whole = held.unionByName(empty).groupBy("at").agg(F.bit_or("bits").alias("bits"))
    return whole.agg(F.sort_array(F.collect_list(F.struct("at", "bits")))["bits"].alias("filter"))


def filter_blocks(keys: int) -> int:
    return min(MOST_BLOCKS, 1 + keys // KEYS_PER_BLOCK)


def passes(key: Column, held: Column, blocks: int) -> Column:
    """Whether a filter may hold ``key``: always true if it does."""
    return F.get(held, block(key, blocks)).bitwiseAND(bits(key)) == bits(key)


def in_filter(key: Column, keys: DataFrame) -> Column:
    """Whether ``key`` may be among ``keys`` (one column); an exact join must follow."""
    blocks = filter_blocks(keys.count())
    return passes(key, bloom_filter(keys.toDF("key"), blocks).scalar(), blocks)
