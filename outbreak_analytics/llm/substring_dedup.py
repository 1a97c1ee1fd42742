"""Remove long passages that a document shares with earlier documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from outbreak_analytics.llm.repeats import (
    covered,
    document_order,
    earlier_windows,
    text_tie,
    unpack_spans,
)
from outbreak_analytics.llm.storage import with_columns_replaced
from outbreak_analytics.llm.suffix_dedup import SPAN, span_lists
from outbreak_analytics.llm.words import word_codes
from outbreak_analytics.sources.tables import table_path

ADDED = [StructField("kept", StringType()), StructField("removed", ArrayType(SPAN))]


def _cut(position: int, length: int):
    def cut(batches):
        for batch in batches:
            runs = [covered(first, n, length) for first, n in unpack_spans(batch.column(batch.num_columns - 1))]
            kept = []
            for text, run in zip(batch.column(position).cast(pa.binary()), runs):
                words = (text.as_py() or b"").split()
                for start, stop in run[::-1].tolist():
                    del words[start:stop]
                kept.append(b" ".join(words))
            columns = [*batch.columns[:-1], pa.array(kept, pa.binary()).cast(pa.string()), span_lists(runs)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "kept", "removed"])

    return cut


def remove_shared_passages(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 50
) -> DataFrame:
    """Cut every word covered by ``length`` words that also occur in a document with a smaller id.

    Words are runs of anything but ASCII white space, compared exactly.
    Passages are judged on the texts as given; what a document repeats of
    itself stays.  Adds ``kept`` (the remaining words joined by one space) and
    ``removed`` (maximal runs, counted in words), which replace columns of
    those names.  A NULL text has no words; documents without an id count as
    one last document, as do all rows of any one id.
    """
    spans = earlier_windows(documents, id_column, text_column, word_codes, length, within_document=False)
    columns = with_columns_replaced(documents, ["kept", "removed"])
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        document_order(F.col(id_column)).alias("doc"),
        text_tie(F.col(text_column)).alias("tie"),
    )
    rows = rows.join(spans, ["doc", "tie"], "left").select("row.*", "spans")
    schema = StructType([f for f in documents.schema.fields if f.name in columns] + ADDED)
    return rows.mapInArrow(_cut(columns.index(text_column), length), schema)


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those removed as passages of 50 words known from earlier documents, and the rest's SHA-256."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    kept_words = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "))) + 1)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run.stop - run.start)
    return remove_shared_passages(documents).select(
        "doc_id",
        (kept_words + removed).cast("long").alias("n_words"),
        removed.alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
