"""Prepare a document corpus for training: the stages in order, each stored before the next one reads it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.contamination import contaminated
from outbreak_analytics.llm.language import fit_centroids, identify_languages
from outbreak_analytics.llm.pieces import default_model, encode, load_pieces
from outbreak_analytics.llm.simhash import near_duplicates
from outbreak_analytics.llm.storage import stored
from outbreak_analytics.llm.suffix_dedup import remove_repeated_bytes
from outbreak_analytics.sources.tables import table_path


def row_key() -> Column:
    """Tells rows apart by id and text, also rows without an id and different texts of one id; in the order of ids."""
    return F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), F.xxhash64("text").alias("text")).alias("row_key")


def set_apart(docs: DataFrame) -> DataFrame:
    """All columns but id and text under numbers, so that none clashes with one that a stage adds."""
    names = [c if c in ("doc_id", "text") else str(i) for i, c in enumerate(docs.columns)]
    return docs.toDF(*names)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach."""
    apart = set_apart(docs)
    return identify_languages(apart, fit_centroids(docs)).where("not rejected").select(*apart.columns).toDF(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id."""
    apart = set_apart(docs)
    groups = near_duplicates(apart.select(row_key(), "text"), "row_key")
    first = groups.where("row_key = component_id").select("row_key").distinct()
    single = apart.select("*", row_key()).join(first, "row_key").dropDuplicates(["row_key"])
    return single.select(*apart.columns).toDF(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut byte strings known from earlier text; documents with nothing left go."""
    apart = set_apart(docs)
    cut = remove_repeated_bytes(apart, characters=True).withColumn("text", F.col("kept").cast("string"))
    kept = cut.where("trim(text) != ''").select(*apart.columns).toDF(*docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    apart = set_apart(docs)
    keyed = apart.select("*", row_key())
    found = contaminated(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")), "row_key")
    clean = keyed.join(found.select("row_key").distinct(), "row_key", "left_anti")
    return clean.select(*apart.columns).toDF(*docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with merge dropout."""
    return encode(docs, load_pieces(default_model())).select("doc_id", "lang", "source", "token_ids")


STAGES = [
    ("language", known_language),
    ("near copies", one_of_near_copies),
    ("repeated strings", without_repeats),
    ("benchmark items", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
