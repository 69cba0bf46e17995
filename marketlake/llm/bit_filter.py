"""Bloom filters made and tested with Spark's own bitmap functions.

A filter is a table of bitmaps, small enough to send to all tasks whatever the
size of the data: at most ``MOST_BITS`` bits. A full filter lets more rows pass
than need to, and never holds back a row that is meant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import stored

BITS_PER_ROW, MOST_BITS = 16, 2**30


def _cells(key: Column, bits: int) -> list[Column]:
    """The two filter cells of a key, from 1 to ``bits``."""
    return [F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(bits)) + 1 for seed in (1, 2)]


def _is_set(bitmap: Column, cell: Column) -> Column:
    """Whether the cell's bit is set in the bitmap of its bucket (no bitmap: no bit)."""
    at = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring(bitmap, F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1, F.lit(False))


class BitFilter:
    """The keys of a table, or those of its cells that at least ``hits`` rows share."""

    def __init__(self, rows: DataFrame, key: str, hits: int = 1) -> None:
        wanted = BITS_PER_ROW * rows.count()
        self.bits = min(MOST_BITS, max(2**15, 1 << wanted.bit_length()))
        cells = rows.select(F.explode(F.array(*_cells(F.col(key), self.bits))).alias("cell"))
        if hits > 1:
            cells = cells.groupBy("cell").count().where(F.col("count") >= hits)
        self.bitmaps = stored(
            cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")), "bit-filter"
        )

    def test(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add the boolean column ``name``: false only where the key is surely not in the filter."""
        hits = []
        for k, cell in enumerate(_cells(F.col(key), self.bits)):
            side = F.broadcast(self.bitmaps.select(F.col("bucket").alias(f"bucket_{k}"), F.col("bitmap").alias(f"bitmap_{k}")))
            rows = rows.join(side, F.bitmap_bucket_number(cell) == F.col(f"bucket_{k}"), "left")
            hits.append(_is_set(F.col(f"bitmap_{k}"), cell))
        return rows.withColumn(name, hits[0] & hits[1]).drop("bucket_0", "bucket_1", "bitmap_0", "bitmap_1")


def rows_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is in the stored table ``keys``: of the others, hardly any shuffle."""
    likely = BitFilter(keys, key).test(rows, key, "likely_key").where("likely_key").drop("likely_key")
    return likely.join(keys, key, "left_semi")


def rows_without(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key is null or not in the stored table ``keys``: most pass without a shuffle."""
    tested = BitFilter(keys, key).test(rows, key, "likely_key")
    rest = tested.where("likely_key").join(keys, key, "left_anti").select(tested.columns)
    return tested.where("not likely_key").union(rest).drop("likely_key")
