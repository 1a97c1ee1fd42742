"""Tables stored in buckets by a key, so that joins on it need no shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from outbreak_analytics.sinks.paths import fresh_folder


def stored_in_buckets(df: DataFrame, name: str, keys: Sequence[str], buckets: int) -> DataFrame:
    """``df`` as a new catalog table with ``buckets`` buckets on ``keys``, each one sorted file.

    Take a key of many values that none dominates: a bucket is joined by one task.
    """
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    spread = df.repartition(buckets, *keys)  # the hash that buckets use, so that every task writes one bucket
    writer = spread.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
    writer.option("path", fresh_folder(df.sparkSession, table)).saveAsTable(table)
    return df.sparkSession.read.table(table)


def join_buckets(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join two tables stored in equally many buckets on ``keys``, bucket by bucket."""
    # A merge join, since sending a table to every task would move more than reading its bucket.
    return left.join(right.hint("merge"), list(keys), how)
