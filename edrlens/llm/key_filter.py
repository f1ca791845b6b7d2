"""Find the few rows of a large table whose key is wanted, before any of them moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_key(rows: DataFrame, key: Column, wanted: DataFrame, most_bits: int = 1 << 28) -> tuple[DataFrame, DataFrame]:
    """The rows whose 64-bit ``key`` may be in the one column of ``wanted``, and those whose key is not.

    Each wanted key sets one of about 16 bits a key, at most ``most_bits``, and the bits are
    broadcast: 32 MB at most. The first part holds every wanted row and a few others, so an exact
    join has to follow; where keys are too many for the bits it only gets larger. Rows with a
    NULL key are in the second part.
    """
    (name,) = wanted.columns
    bits = min(max(1 << 20, 1 << (16 * wanted.count()).bit_length()), most_bits)

    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(bits)) + 1

    set_bit = F.bitmap_construct_agg(F.bitmap_bit_position(place(F.col(name)))).alias("__bits")
    bitmaps = wanted.where(F.col(name).isNotNull()).groupBy(F.bitmap_bucket_number(place(F.col(name))).alias("__bucket")).agg(set_bit)
    marked = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(key)) == F.col("__bucket"), "left")
    at = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(F.col("__bits"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    possible = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return marked.where(possible).select(*columns), marked.where(~possible).select(*columns)
