"""Column expressions: time conversions, calendar parts and UTF-8 widths.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from playmart.functions.text import nullif_blank, truncate_utf8, utf8_bytes
from playmart.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    iso_week,
    month_start_of_ms,
    utc_date_of_ms,
    weekday_sunday_zero,
)

__all__ = [
    "calendar_parts", "epoch_ms_to_timestamp", "iso_week", "month_start_of_ms",
    "utc_date_of_ms", "weekday_sunday_zero", "nullif_blank", "truncate_utf8",
    "utf8_bytes",
]
