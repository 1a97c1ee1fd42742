"""Top-k and dense-rank selections with deterministic tie-breaks.

Ties on the measure go to the keys in ascending code-point order (Spark
compares strings by their UTF-8 bytes, which is code-point order).  NULL
measures rank after all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, keys: Sequence[str]):
    return [F.col(measure).desc_nulls_last(), *[F.col(k).asc_nulls_first() for k in keys]]


def top_k(df: DataFrame, measure: str, k: int, keys: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; planned as a distributed take-ordered."""
    return df.orderBy(*ranking_order(measure, keys)).limit(k)


def dense_ranked(
    df: DataFrame, measure: str, partition_by: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Dense rank by ``measure`` descending, NULLs last, within ``partition_by`` groups.

    Apply after aggregation: without ``partition_by`` the window runs in a
    single task, which is only sound over an already-small result.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w).cast("int"))


def nth_ranked(df: DataFrame, measure: str, n: int, rank_col: str = "rank") -> DataFrame:
    """Rows holding dense rank ``n``; ties all come back."""
    return dense_ranked(df, measure, rank_col=rank_col).where(F.col(rank_col) == n)
