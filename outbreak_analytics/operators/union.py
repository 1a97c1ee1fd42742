"""Set operations over report frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def merge_versions(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name of frames whose columns grew over time; absent columns read NULL.

    Rows are kept as they are, with no dedupe between frames.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def union_distinct(frames: Sequence[DataFrame]) -> DataFrame:
    """Positional union of same-shaped frames with repeated rows removed (SQL ``UNION``)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.union(f)
    return out.distinct()
