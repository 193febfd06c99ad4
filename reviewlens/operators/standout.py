"""Businesses that no other one of their city beats in reviews, stars and check-ins at once (a skyline)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIGURES = ["review_count", "stars", "checkin_count"]
POINTS = "city string, review_count bigint, stars double, checkin_count bigint"


def unbeaten(points: Iterable[tuple]) -> Iterator[tuple]:
    """Those of different points (a, b, c) that no other equals or exceeds in all three.

    Points come by falling a, so one is beaten exactly if an earlier one has as
    much of b and c. ``steps`` holds the best c for each b that still matters:
    b rises along it and c falls.
    """
    steps_b: list = []
    steps_c: list = []
    for a, b, c in sorted(points, reverse=True):
        i = bisect_left(steps_b, b)
        if i < len(steps_b) and steps_c[i] >= c:
            continue
        yield a, b, c
        end = i + 1 if i < len(steps_b) and steps_b[i] == b else i
        while i and steps_c[i - 1] <= c:
            i -= 1
        steps_b[i:end], steps_c[i:end] = [b], [c]


def _prune(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The unbeaten points of each city among the rows of a batch."""
    for frame in frames:
        kept = [
            (None if pd.isna(city) else city, *point)
            for city, rows in frame.groupby("city", dropna=False) for point in unbeaten(rows[FIGURES].itertuples(index=False, name=None))
        ]
        yield pd.DataFrame(kept, columns=frame.columns)


def standout_businesses(profile: DataFrame) -> DataFrame:
    """Rows of ``profile`` (a business with its figures) that no other of the same city beats.

    One business beats another if it has at least as much of all three figures
    and more of one; equal ones stay or go together, and a missing figure is
    the lowest. Every partition first drops what its own rows beat, so a task
    for a whole city sees only few candidates, however large the city.
    """
    figures = [F.coalesce(c, F.lit(-1)).cast(t).alias(c) for c, t in zip(FIGURES, ("long", "double", "long"))]
    points = profile.select("city", *figures).distinct()
    local = points.mapInPandas(_prune, POINTS)
    best = local.groupBy("city").applyInPandas(lambda rows: next(_prune(iter([rows]))), POINTS)
    best = best.select(*[F.col(c).alias(f"_{c}") for c in best.columns])
    same = F.col("city").eqNullSafe(F.col("_city"))
    for c, figure in zip(FIGURES, figures):
        same &= figure == F.col(f"_{c}")
    return profile.join(best, same, "left_semi").select("city", "business_id", "name", "stars", "review_count", "checkin_count")
