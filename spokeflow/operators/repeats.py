"""Telling the few rows whose key occurs more than once from all others.

Choosing one row per key sorts and shuffles whole rows.  Most keys of a large feed occur only
once, and their rows can stay where they are.  The keys' hashes are counted first; those that
repeat are marked in a bit map of fixed size, which every task looks into.  Keys that share a bit
with a repeated one are handled like it, so results do not depend on the map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

MAP_BITS = 1 << 26  # 8 MB


def _bit(key_hash: Column) -> Column:
    return F.pmod(key_hash, F.lit(MAP_BITS)) + 1


def bit_map(hashes: DataFrame) -> DataFrame:
    """(_part, _bits): the bit map of ``hashes``, a table with the one column ``_hash``."""
    bit = _bit(F.col("_hash"))
    return materialize(hashes.groupBy(F.bitmap_bucket_number(bit).alias("_part"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits")))


def split_marked(rows: DataFrame, key: str, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is certainly not in the map ``marks``, and all others."""
    bit = _bit(F.xxhash64(key))
    position = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("bigint")
    marked = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(marks), F.bitmap_bucket_number(bit) == F.col("_part"), "left")
    return looked_up.where(~marked).select(*rows.columns), looked_up.where(marked).select(*rows.columns)


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that are the only ones of their ``key``, and the rest: every row of a repeated key,
    and some that are alone as well.  NULL counts as a key."""
    counts = rows.groupBy(F.xxhash64(key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    return split_marked(rows, key, bit_map(counts.where("_n > 1").select("_hash")))


def split_kept(kept: DataFrame, key: str, all_batches: bool = False) -> tuple[DataFrame, DataFrame]:
    """``split_repeated`` of validated rows.  Those of all batches were told apart before: a row
    that is alone has no ``_order``."""
    if all_batches:
        return kept.where("_order is null"), kept.where("_order is not null")
    return split_repeated(kept, key)
