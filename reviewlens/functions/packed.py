"""Packed lists: several values joined into one string column.

Check-in times, friend ids and elite years arrive packed with commas. These
helpers unpack them with array functions, so the work stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A check-in time must look exactly like this before it is parsed.
CHECKIN_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def packed_items(c: Column) -> Column:
    """Split on ',' and trim every item; NULL stays NULL, '' gives ['']."""
    return F.transform(F.split(c, ","), strip_spaces)


def packed_item_count(c: Column) -> Column:
    """Number of comma-separated items without materialising them (NULL for NULL)."""
    return F.array_size(F.split(c, ","))


def nonempty_items(c: Column) -> Column:
    """Trimmed items with empty ones dropped; NULL or '' give an empty array."""
    items = F.filter(packed_items(c), lambda x: x != "")
    return F.coalesce(items, F.array().cast("array<string>"))


def parse_checkin_time(item: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' as a zone-free timestamp; NULL when not exactly a valid time.

    The pattern check rejects other layouts that a plain cast would accept
    ('2020-1-5 3:00:00', ISO 'T' separators); the cast rejects impossible
    dates and hours.
    """
    return F.when(item.rlike(CHECKIN_TIME_PATTERN), item.try_cast("timestamp_ntz"))
