"""Readers for the stored input tables, one ``<name>.parquet`` per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.schema import (
    LAYOUTS,
    LOCKDOWN_PHASES_SCHEMA,
    PLACE_LOOKUP_SCHEMA,
    RAW_LAYOUT_SCHEMAS,
    raw_table_name,
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _read_as(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_layout(spark: SparkSession, root: str, layout: str) -> DataFrame:
    """One raw staging layout with its own fixed columns."""
    return _read_as(spark, table_path(root, raw_table_name(layout)), RAW_LAYOUT_SCHEMAS[layout])


def read_raw_layouts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All four raw layouts, keyed ``v1`` .. ``v4``."""
    return {v: read_raw_layout(spark, root, v) for v in LAYOUTS}


def read_place_lookup(spark: SparkSession, root: str) -> DataFrame:
    return _read_as(spark, table_path(root, "place_lookup"), PLACE_LOOKUP_SCHEMA)


def read_lockdown_phases(spark: SparkSession, root: str) -> DataFrame:
    return _read_as(spark, table_path(root, "lockdown_phases"), LOCKDOWN_PHASES_SCHEMA)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A table registered in the catalog."""
    return spark.read.table(name)
