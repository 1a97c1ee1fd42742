"""Keep a staging table equal to a folder of daily CSV files, reading only files that are new or were replaced.

A file is known by its path, size and time of change, which Spark lists without
opening it.  Every load writes the rows of the changed files to a folder of its
own and then a list of all files with the load that holds their rows.  The
newest complete list says which rows make up the table, so rows of a replaced
or removed file vanish with its entry, and a load that stops midway leaves the
table as it was and is simply run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.schema import RAW_LAYOUT_SCHEMAS
from outbreak_analytics.sources.files import read_layout_csv

FILES = "file string, path string, changed timestamp, size long, load int, folder string"
LOADS = "load int, list string"


class FolderTable:
    """The rows of all ``*.csv`` files of ``source`` in one raw layout, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, source: str, layout: str):
        self.spark, self.path, self.source, self.layout = spark, path.rstrip("/"), source, layout

    def _newest(self):
        try:
            return self.spark.read.schema(LOADS).parquet(f"{self.path}/_loads").orderBy(F.desc("load")).first()
        except AnalysisException:
            return None

    def files(self) -> DataFrame:
        """The files that the table holds, and the load that read each."""
        newest = self._newest()
        return self.spark.createDataFrame([], FILES) if newest is None else self.spark.read.schema(FILES).parquet(newest.list)

    def _found(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(self.source)
        return listing.select(
            F.col("_metadata.file_path").alias("file"), "path", F.col("modificationTime").alias("changed"), F.col("length").alias("size")
        )

    def load(self) -> int:
        """Bring the table up to date; returns how many files were read."""
        newest = self._newest()
        number = 1 if newest is None else newest.load + 1
        found = self._found()
        listed = found.join(self.files().drop("path"), ["file", "changed", "size"], "left")
        # Names of changed files only; Spark's reader takes them as a list in any case.
        changed = [r.path for r in listed.where("load is null").select("path").collect()]
        folder = f"{self.path}/rows/{number:06d}-{uuid.uuid4().hex[:12]}"
        if changed:
            rows = read_layout_csv(self.spark, changed, self.layout, keep_corrupt=False, file_column="file")
            rows.select("*", F.lit(number).alias("load")).write.parquet(folder)
        files = listed.select(
            "file", "path", "changed", "size", F.coalesce("load", F.lit(number)).alias("load"), F.coalesce("folder", F.lit(folder)).alias("folder")
        )
        target = f"{self.path}/lists/{number:06d}-{uuid.uuid4().hex[:12]}"
        files.write.parquet(target)
        self.spark.createDataFrame([(number, target)], LOADS).coalesce(1).write.mode("append").parquet(f"{self.path}/_loads")
        return len(changed)

    def read(self) -> DataFrame:
        """The table, with ``load``, the number of the load that read each row."""
        files = self.files()
        folders = [r.folder for r in files.select("folder").distinct().collect()]  # at most one per load
        if not folders:
            return self.spark.createDataFrame([], RAW_LAYOUT_SCHEMAS[self.layout]).withColumn("load", F.lit(0))
        rows = self.spark.read.parquet(*folders)
        return rows.join(files.select("file", "load"), ["file", "load"], "left_semi").drop("file")
