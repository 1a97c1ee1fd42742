"""Compare two copies of a table day by day without comparing every row.

Each day of a copy has a checksum that doesn't depend on the order or the
files of its rows.  Only days whose checksums differ are read in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_checksums(rows: DataFrame, day: str) -> DataFrame:
    """Number of rows of each ``day`` and two sums of independent hashes over them.

    Repeated rows count each time.  NULLs have a place in the hash, as two rows
    may differ only in which column is NULL.
    """
    values = [F.col(f"`{c}`") for c in rows.columns if c != day]
    missing = F.concat(F.lit(""), *[F.when(v.isNull(), "1").otherwise("0") for v in values])
    # Decimals hold the sum of any number of 64-bit hashes that a table can have rows.
    sums = [
        F.sum(F.xxhash64(F.lit(seed), missing, *values).cast("decimal(20,0)")).alias(f"checksum_{seed}") for seed in (1, 2)
    ]
    return rows.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), *sums)


def differing_days(first: DataFrame, second: DataFrame, day: str) -> DataFrame:
    """The days (NULL among them) on which the two copies don't hold the same rows."""
    both = day_checksums(first, day).unionByName(day_checksums(second, day))
    same = both.groupBy(*both.columns).count().where("count = 1")
    return same.select(day).distinct()


def compared_copies(first: DataFrame, second: DataFrame, day: str) -> DataFrame:
    """Days on which two copies differ, and how many rows each has without a partner in the other.

    The copies have the same columns.  Rows may repeat: one found three times in
    one copy and once in the other differs twice.  NULL equals NULL.  The order
    of rows and the layout of files don't matter.
    """
    columns = first.columns
    days = differing_days(first, second.select(*columns), day).withColumnRenamed(day, "_day")
    sides = []
    for sign, copy in ((1, first), (-1, second)):
        # At most one row per calendar day, so this is sent to the table and not the table to it.
        differing = copy.select(*columns).join(F.broadcast(days), F.col(day).eqNullSafe(F.col("_day")), "left_semi")
        sides.append(differing.withColumn("_side", F.lit(sign)))
    surplus = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_side").alias("_surplus"))
    return surplus.where("_surplus != 0").groupBy(day).agg(
        F.sum(F.greatest(F.col("_surplus"), F.lit(0))).alias("only_first"),
        F.sum(F.greatest(-F.col("_surplus"), F.lit(0))).alias("only_second"),
    )
