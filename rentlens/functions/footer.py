"""Card footer: location text and posting-date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentlens.functions.text import let, ustrip

_SEP = " - "


def split_footer(text: Column) -> Column:
    """``struct(location_text, posted_date_raw)`` of a footer.

    The text is split once at the first ' - '.  Without one it is split at
    every two-space separator and the first two parts are taken; a single part
    gives an empty date text.  NULL or empty text gives two NULLs.
    """
    def split(raw: Column, s: Column) -> Column:
        pos = F.instr(s, _SEP)
        parts = F.split(s, "  ")
        location = F.when(pos > 0, F.substring_index(s, _SEP, 1)).otherwise(parts.getItem(0))
        posted = F.when(pos > 0, s.substr(pos + F.lit(len(_SEP)), F.length(s))).otherwise(
            F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")))
        empty = raw.isNull() | (raw == "")
        null = F.lit(None).cast("string")
        return F.struct(
            F.when(empty, null).otherwise(ustrip(location)).alias("location_text"),
            F.when(empty, null).otherwise(ustrip(posted)).alias("posted_date_raw"),
        )

    return let(split, raw=text, s=ustrip(text))
