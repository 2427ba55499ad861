"""A filter of fixed size that spares rows a shuffle when a join would drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB when full, however many keys there are


def split_rows(rows: DataFrame, key: str, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose long ``key`` may be among those of ``wanted``, and rows whose key is surely not there.

    Few others are among the first while there are fewer keys than bits. Null keys are never there.
    """
    place = F.pmod(F.col(key), F.lit(BITS)) + 1
    bitmaps = wanted.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_at")).groupBy(
        "_part").agg(F.bitmap_construct_agg("_at").alias("_bits"))
    there = F.expr("shiftright(cast(conv(hex(substring(_bits, cast(_at div 8 as int) + 1, 1)), 16, 10) as int), cast(_at % 8 as int)) % 2 = 1")
    placed = rows.withColumns({"_part": F.bitmap_bucket_number(place), "_at": F.bitmap_bit_position(place)})
    told = placed.join(F.broadcast(bitmaps), "_part", "left").withColumn("_there", F.coalesce(there, F.lit(False)))
    return told.filter("_there").select(*rows.columns), told.filter("NOT _there").select(*rows.columns)


def possible_rows(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose long ``key`` may be among those of ``wanted``; none that is there is lost."""
    return split_rows(rows, key, wanted)[0]
