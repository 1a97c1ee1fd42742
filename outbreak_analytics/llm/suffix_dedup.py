"""Remove byte strings that occur earlier in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from outbreak_analytics.llm.repeats import (
    BYTE_CODES,
    covered,
    document_order,
    earlier_windows,
    text_tie,
    unpack_spans,
)
from outbreak_analytics.llm.storage import with_columns_replaced
from outbreak_analytics.sources.tables import table_path

SPAN = StructType([StructField("start", LongType()), StructField("stop", LongType())])
ADDED = [StructField("kept", BinaryType()), StructField("removed", ArrayType(SPAN))]


def byte_codes(text: bytes) -> np.ndarray:
    return BYTE_CODES[np.frombuffer(text, np.uint8)]


def span_lists(runs: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
    start, stop = np.concatenate([np.empty((0, 2), np.int64), *runs]).T
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([start, stop], names=["start", "stop"]))


def without_spans(text: bytes, runs: np.ndarray) -> bytes:
    edges = [0, *runs.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def whole_characters(text: bytes, runs: np.ndarray) -> np.ndarray:
    """The runs without characters that they cover only in part."""
    continues = np.append((np.frombuffer(text, np.uint8) & 0xC0) == 0x80, False)
    start, stop = runs.T.copy()
    for _ in range(3):
        start += continues[start]
        stop -= continues[stop]
    return np.column_stack((start, stop))[start < stop]


def _cut(position: int, length: int, characters: bool):
    def cut(batches):
        for batch in batches:
            runs = [covered(first, n, length) for first, n in unpack_spans(batch.column(batch.num_columns - 1))]
            texts = [t.as_py() or b"" for t in batch.column(position).cast(pa.binary())]
            if characters:
                runs = [whole_characters(t, r) if len(r) else r for t, r in zip(texts, runs)]
            kept = [without_spans(t, r) for t, r in zip(texts, runs)]
            columns = [*batch.columns[:-1], pa.array(kept, pa.binary()), span_lists(runs)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "kept", "removed"])

    return cut


def remove_repeated_bytes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 100,
    characters: bool = False,
) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts earlier.

    Earlier is in a document with a smaller id or further left in the same
    document; matches never cross documents, may overlap, and are judged on the
    texts as given.  Adds ``kept`` (the remaining bytes; a cut may split a
    character unless ``characters`` asks to keep those covered in part) and ``removed`` (maximal runs of removed bytes), which replace
    columns of those names.  A NULL text counts as empty and documents without
    an id as the last ones.  Rows that repeat both id and text are one document
    and all get its result; different texts under one id are ordered by a hash.
    """
    spans = earlier_windows(documents, id_column, text_column, byte_codes, length, within_document=True)
    columns = with_columns_replaced(documents, ["kept", "removed"])
    rows = documents.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        document_order(F.col(id_column)).alias("doc"),
        text_tie(F.col(text_column)).alias("tie"),
    )
    rows = rows.join(spans, ["doc", "tie"], "left").select("row.*", "spans")
    schema = StructType([f for f in documents.schema.fields if f.name in columns] + ADDED)
    return rows.mapInArrow(_cut(columns.index(text_column), length, characters), schema)


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, the bytes and runs removed as repeats of 100 bytes, and the rest's SHA-256."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    result = remove_repeated_bytes(documents)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return result.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
