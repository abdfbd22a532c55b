"""Date and time expressions for the feeds' text formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark datetime patterns of the feeds' date texts.
DAY_MONTH_YEAR = "d.M.yyyy"  # weekly statistics export, no zero padding
YEAR_ONLY = "yyyy"  # yearly series; parses to 1 January
MONTH_DAY_SHORT_YEAR = "M/d/yy"  # tracker history keys; two-digit years are 20YY
ISO_DATE = "yyyy-MM-dd"  # wide country dataset


def parse_date(text: Column | str, pattern: str) -> Column:
    """Parse text with a Spark datetime pattern; text that does not parse gives NULL."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(col, pattern)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop sub-second digits from a zone-free timestamp, staying zone-free."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_trunc("second", col).cast("timestamp_ntz")
