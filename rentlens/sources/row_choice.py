"""Reading chosen rows of a wide table in place.

Page archives hold kilobytes of HTML in every row.  Jobs that need few of these rows choose
them from the narrow columns alone: each row has an address, its file and its number there.
The addresses become bitmaps of 4 KB for each ``BLOCK`` rows of a file.  Tasks that read the
table get these bitmaps and keep the rows marked there, so no row is moved to be chosen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import stored

BLOCK = 32_768  # rows that one bitmap of Spark's covers
# Bitmaps sent to every task at once (64 MB); a table that needs more is read in groups of files.
BITMAPS_AT_ONCE = 16_384


def address() -> Column:
    """Where a row of a Parquet scan lies: its file and its number in the file."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _marked(bitmap: Column, row: Column) -> Column:
    at = row % BLOCK
    byte = F.conv(F.hex(F.substr(bitmap, (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1


def rows_at(table: DataFrame, addresses: DataFrame, bitmaps_at_once: int = BITMAPS_AT_ONCE) -> DataFrame:
    """The rows of ``table``, a plain Parquet scan, whose ``address()`` is in column ``at`` of ``addresses``."""
    bitmaps = stored(addresses.groupBy(F.col("at.file").alias("_file"), F.floor(F.col("at.row") / BLOCK).alias("_block"))
                     .agg(F.bitmap_construct_agg(F.col("at.row") % BLOCK).alias("_bitmap")), "row_choice")
    groups = max(1, -(-bitmaps.count() // bitmaps_at_once))

    def group_of(file: str) -> Column:
        return F.pmod(F.xxhash64(file), F.lit(groups))

    def read(group: int) -> DataFrame:
        # The filter on the path leaves out all other files before any of them is opened.
        scan = table if groups == 1 else table.filter(group_of("_metadata.file_path") == group)
        scan = scan.select(*table.columns, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_row"))
        own = bitmaps if groups == 1 else bitmaps.filter(group_of("_file") == group)
        return (scan.join(F.broadcast(own), (F.col("_path") == F.col("_file")) & (F.floor(F.col("_row") / BLOCK) == F.col("_block")))
                .filter(_marked(F.col("_bitmap"), F.col("_row"))).select(*table.columns))

    return reduce(DataFrame.unionByName, map(read, range(groups)))
