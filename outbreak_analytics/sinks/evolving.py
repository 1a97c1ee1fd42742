"""A stored Parquet table whose schema grows as newer layouts are appended.

Appends may add columns; older files read NULL in them when the folder is
read with merged schemas.  A column whose type would change is refused
before anything is written (Parquet would accept it and fail only on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SchemaConflict(ValueError):
    """An append would change the type of a stored column."""


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """The table with the union of the columns of all its files."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def check_append(stored: DataFrame, incoming: DataFrame) -> None:
    """Raise :class:`SchemaConflict` when a shared column's type differs."""
    have = {f.name.lower(): f.dataType for f in stored.schema.fields}
    for f in incoming.schema.fields:
        old = have.get(f.name.lower())
        if old is not None and old != f.dataType:
            raise SchemaConflict(
                f"column {f.name!r} is stored as {old.simpleString()}, "
                f"cannot append {f.dataType.simpleString()}"
            )


def write_evolving(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Create the table (failing if it exists) or, with ``mode='append'``, add a batch."""
    if mode == "append":
        check_append(read_evolving(spark, path), df)
    df.write.mode(mode).parquet(path)
    return path
