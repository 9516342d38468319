"""String width helpers. Widths are counted in UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_bytes(c: Column | str) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(F.col(c) if isinstance(c, str) else c)


def truncate_utf8(c: Column | str, width: int) -> Column:
    """Cut a string to its longest whole-character prefix of at most
    ``width`` UTF-8 bytes. A UTF-8 character is at most four bytes, so that
    prefix ends at byte width, width-1, width-2 or width-3: the first of those
    cuts that is valid UTF-8 is the answer."""
    s = F.col(c) if isinstance(c, str) else c
    raw = F.encode(s, "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(raw, 1, width - k).cast("string"))
            for k in range(4) if width - k >= 0]
    return F.when(F.octet_length(s) <= width, s).otherwise(F.coalesce(*cuts))


def nullif_blank(c: Column | str) -> Column:
    """NULL for an empty string, otherwise the value."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s == "", F.lit(None)).otherwise(s)
