"""Store intermediate tables on the session's shared storage."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from outbreak_analytics.sinks.paths import fresh_folder

#: Shuffle files go as soon as the job that made them has stored its result; Python tasks get
#: fewer rows at a time, since one row can hold a very long text.
WRITE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for one job; the old values return afterwards."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back, which ends its lineage."""
    spark = df.sparkSession
    path = fresh_folder(spark, name)
    with settings(spark, WRITE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns_replaced(df: DataFrame, names: list[str]) -> list[str]:
    """The columns of ``df`` that stay when an operator adds columns called ``names``."""
    taken = {name.lower() for name in names}
    return [c for c in df.columns if c.lower() not in taken]
