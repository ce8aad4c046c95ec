"""White-space handling shared by the text rules.

Spark's ``trim`` removes ASCII spaces only.  Prices and footers carry U+00A0,
U+202F and other Unicode spaces, so these helpers use a Java regex class that
matches every character Python's ``str.isspace`` accepts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character: Unicode White_Space plus the four ASCII
# information separators (U+001C to U+001F) that Python also treats as space.
WS = r"[\s\x{1C}-\x{1F}]"
# Regex flag prefix making \s and \d Unicode-aware in Java patterns.
U = "(?U)"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, U + "^" + WS + "+|" + WS + "+$", "")


def nullif_empty(col: Column) -> Column:
    """Turn an empty string into NULL."""
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def let(fn, **values: Column) -> Column:
    """Evaluate each named column once and call ``fn`` with the values.

    Spark inlines a derived column into every expression that uses it, so a
    rule that reads its input ten times would evaluate that input, say a
    footer split, ten times per row.  Binding the values as lambda variables
    of a one-element ``transform`` evaluates each exactly once.
    """
    names = list(values)
    packed = F.array(F.struct(*[values[n].alias(n) for n in names]))
    return F.transform(packed, lambda s: fn(*[s[n] for n in names]))[0]
