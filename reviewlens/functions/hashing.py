"""Reproducible pseudo-random buckets from md5, identical in Spark and in SQL engines.

A key is kept, sampled or sent to the training side when the first 8 hex
digits of md5('<seed>:<key>'), read as an unsigned integer over 2^32, fall
below a fraction. Unlike ``sample``/``randomSplit`` the result does not depend
on partitioning or on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(seed: int, *keys: Column) -> Column:
    """A value in [0, 1) from md5 of '<seed>:' followed by the keys joined with ':'."""
    parts = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(k.cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
