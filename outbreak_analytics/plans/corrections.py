"""Country totals per day in which a revised report replaces the one it corrects, updated batch by batch.

Reports with the same place and update time are versions of one report, and
only the last one counts.  A batch looks up the versions it replaces among the
stored ones, takes their counts back and adds the new ones, so it costs as much
as the days it touches and not as the history.

Stored are the versions, in one folder per batch and sorted by day, and one
table of totals per batch.  The log names the batches and the table that are valid; a stopped
batch leaves no entry and is done again, and a logged one is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.functions.text import or_unknown, place_key
from outbreak_analytics.functions.timestamps import parse_report_ts, utc_date
from outbreak_analytics.plans.cleaning import duck_parse_report_ts, fill_unknown
from outbreak_analytics.plans.incremental import id_batches
from outbreak_analytics.schema import LAYOUTS, RAW_LAYOUT_SCHEMAS, UNKNOWN
from outbreak_analytics.sinks.paths import fresh_folder
from outbreak_analytics.sources.tables import read_raw_layouts

MEASURES = ("confirmed", "deaths", "recovered", "active")
VERSIONS = (
    "combined_key string, report_ts timestamp, country string, layout string, id long, "
    + ", ".join(f"{m} long" for m in MEASURES) + ", report_date date"
)
LOG = "number long, layout string, first_id long, last_id long, batch string"


def report_versions(raw: DataFrame, layout: str) -> DataFrame:
    """The dated rows of one raw layout as versions of reports, with the texts of the cleaned table."""
    admin = or_unknown("admin2") if "admin2" in raw.columns else F.lit(UNKNOWN)
    return fill_unknown(raw).select(
        place_key(admin, "province_state", "country_region").alias("combined_key"),
        parse_report_ts("last_update").alias("report_ts"), F.col("country_region").alias("country"),
        F.lit(layout).alias("layout"), "id",
        *[F.col(m) if m in raw.columns else F.lit(None).cast("long").alias(m) for m in MEASURES],
    ).where("report_ts is not null").withColumn("report_date", utc_date("report_ts"))


def counted(versions: DataFrame, sign: Column) -> DataFrame:
    """Reports, sums and numbers of values per country and date, each row counted ``sign`` times."""
    sums = [F.sum(F.col(m) * sign).alias(m) for m in MEASURES]
    # The number of values tells an empty sum from zero.
    values = [F.sum(F.when(F.col(m).isNotNull(), sign).otherwise(0)).alias(f"n_{m}") for m in MEASURES]
    return versions.groupBy("country", "report_date").agg(F.sum(sign).alias("reports"), *sums, *values)


class CorrectedTotals:
    """Country totals under ``path`` that follow every correction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def log(self) -> list[Row]:
        """The batches brought in so far, one short row each, in their order."""
        try:
            return self.spark.read.schema(LOG).parquet(f"{self.path}/_loaded").orderBy("number").collect()
        except AnalysisException:
            return []

    def _versions(self, batches: list[str]) -> DataFrame:
        return self.spark.read.schema(VERSIONS).parquet(*[f"{self.path}/versions/{batch}" for batch in batches])

    def _changes(self, batch: str, earlier: list[str]) -> DataFrame:
        """What the stored ``batch`` changes: new counting versions less those of ``earlier`` batches that they replace."""
        versions = self._versions([batch]).withColumn("new", F.lit(True))
        if earlier:
            days = [r[0] for r in versions.select("report_date").distinct().collect()]  # at most one per calendar day
            before = self._versions(earlier).where(F.col("report_date").isin(days))
            versions = versions.unionByName(before.withColumn("new", F.lit(False)))
        order = F.struct("layout", "id")
        version = F.struct("country", *MEASURES)
        reports = versions.groupBy("combined_key", "report_ts", "report_date").agg(
            F.max("new").alias("touched"), F.max_by(version, order).alias("now"),
            F.max_by(version, F.when(~F.col("new"), order)).alias("before"),
        ).where("touched")
        sides = F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), F.col("now").alias("version")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("version"))
        ))
        changed = reports.select("report_date", sides.alias("side")).where("side.version is not null")
        return counted(changed.select("report_date", "side.sign", "side.version.*"), F.col("sign"))

    def load_batch(self, raw: DataFrame, layout: str, first_id: int, last_id: int) -> bool:
        """Bring in the rows of one id range of a layout; False if that was done before."""
        log = self.log()
        if (layout, first_id, last_id) in {(r.layout, r.first_id, r.last_id) for r in log}:
            return False
        batch = f"{layout}-{first_id}-{uuid.uuid4().hex[:12]}"
        versions = report_versions(raw.where(F.col("id").between(first_id, last_id)), layout)
        # In the order of days, so that later batches skip what lies outside their own days.
        versions.sortWithinPartitions("report_date").write.parquet(f"{self.path}/versions/{batch}")
        totals = self._changes(batch, [r.batch for r in log])
        if log:
            totals = totals.unionByName(self.spark.read.parquet(f"{self.path}/totals/{log[-1].batch}"))
            counts = [c for c in totals.columns if c not in ("country", "report_date")]
            totals = totals.groupBy("country", "report_date").agg(*[F.sum(c).alias(c) for c in counts])
        totals.where("reports > 0").write.parquet(f"{self.path}/totals/{batch}")
        entry = (len(log) + 1, layout, first_id, last_id, batch)
        self.spark.createDataFrame([entry], LOG).write.mode("append").parquet(f"{self.path}/_loaded")
        return True

    def load(self, frames: Mapping[str, DataFrame], batch_rows: int) -> None:
        """Bring in every batch that isn't logged, layout by layout in id order."""
        for layout in [v for v in LAYOUTS if v in frames]:
            for first_id, last_id in id_batches(frames[layout], batch_rows):
                self.load_batch(frames[layout], layout, first_id, last_id)

    def read(self) -> DataFrame:
        """The totals after the newest batch; a sum without any value is NULL."""
        log = self.log()
        if not log:
            empty = ", ".join(["country string", "report_date date", *[f"{m} long" for m in MEASURES], "reports long"])
            return self.spark.createDataFrame([], empty)
        totals = self.spark.read.parquet(f"{self.path}/totals/{log[-1].batch}")
        sums = [F.when(F.col(f"n_{m}") > 0, F.col(m)).alias(m) for m in MEASURES]
        return totals.select("country", "report_date", *sums, "reports")


def corrected_country_totals(spark: SparkSession, root: str, batches: int = 2) -> DataFrame:
    """Country totals per day over the last version of every report, built in about ``batches`` batches a layout."""
    table = CorrectedTotals(spark, fresh_folder(spark, "corrected_totals"))
    for layout, raw in read_raw_layouts(spark, root).items():
        first, last = raw.agg(F.min("id"), F.max("id")).first()
        if first is not None:
            table.load({layout: raw}, -(-(last - first + 1) // batches))
    return table.read()


# --- Reference SQL (DuckDB) over the raw tables ----------------------------------


def _versions_sql(layout: str) -> str:
    present = RAW_LAYOUT_SCHEMAS[layout].fieldNames()

    def filled(column: str) -> str:
        return f"coalesce(nullif({column}, ''), 'Unknown')" if column in present else "'Unknown'"

    measures = ", ".join(m if m in present else f"NULL AS {m}" for m in MEASURES)
    key = " || ' ' || ".join(filled(c) for c in ("admin2", "province_state", "country_region"))
    return f"""SELECT '{layout}' AS layout, id, {filled('country_region')} AS country, {key} AS combined_key,
      {duck_parse_report_ts('last_update')} AS report_ts, {measures} FROM raw_reports_{layout}"""


CORRECTED_TOTALS_SQL = f"""
WITH versions AS ({" UNION ALL ".join(_versions_sql(v) for v in LAYOUTS)}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY combined_key, report_ts ORDER BY layout DESC, id DESC) AS age
  FROM versions WHERE report_ts IS NOT NULL
)
SELECT country, CAST(report_ts AS DATE) AS report_date, CAST(sum(confirmed) AS BIGINT) AS confirmed,
       CAST(sum(deaths) AS BIGINT) AS deaths, CAST(sum(recovered) AS BIGINT) AS recovered,
       CAST(sum(active) AS BIGINT) AS active, count(*) AS reports
FROM ranked WHERE age = 1 GROUP BY ALL
"""
