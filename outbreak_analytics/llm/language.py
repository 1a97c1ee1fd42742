"""Identify a text's language by its nearest n-gram centroid."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.storage import stored, with_columns_replaced
from outbreak_analytics.llm.sums import summed
from outbreak_analytics.sources.tables import table_path

#: Hash buckets of byte n-grams, and the lengths of the n-grams.
BUCKETS = 1 << 13
GRAMS = (2, 3)
#: Bytes counted at a time, which bounds the memory of very long texts.
BLOCK = 1 << 20
#: Letters stay; everything else in ASCII separates words. Bytes of other characters stay too.
LETTERS = np.array([c if c >= 128 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)
UNKNOWN = "und"
#: N-grams at which a text may lie as far out as to have 0.7 of the usual cosine.
SHORT = 500


def gram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte n-grams of the lower-cased text."""
    data = f" {text.lower()} ".encode("utf-8", "replace")
    counts = np.zeros(BUCKETS, np.int64)
    for begin in range(0, len(data), BLOCK):
        codes = LETTERS[np.frombuffer(data[begin : begin + BLOCK + max(GRAMS) - 1], np.uint8)]
        for size in GRAMS:
            grams = np.full(max(0, min(BLOCK, len(codes) - size + 1)), size, np.uint32)
            for i in range(size):
                grams = grams * np.uint32(0x01000193) ^ codes[i : i + len(grams)]
            counts += np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(19), minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    """Whether any character is a letter of some script; signs for numbers are none."""
    return any(map(str.isalpha, text))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """A fitted model: inverse document frequencies and unit centroids with their reach."""

    idf: np.ndarray
    centres: np.ndarray
    languages: list[str]
    #: Least cosine at which a text still belongs to each centre.
    reach: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)

    def nearest(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is too far from every centre."""
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = gram_counts(text)
        cosines = self.centres @ self.vector(counts)
        best = int(cosines.argmax())
        # A short text holds few of its language's n-grams, so it may lie farther out.
        reach = self.reach[best] * np.sqrt(counts.sum() / (counts.sum() + SHORT))
        return self.languages[best], float(min(1.0, max(0.0, cosines[best]))), bool(cosines[best] < reach)


def clustered(vectors: np.ndarray, clusters: int, turns: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centres by spherical k-means, started from vectors far apart, and each vector's centre."""
    centres = unit(vectors.mean(axis=0, keepdims=True))
    while len(centres) < min(clusters, len(vectors)):
        centres = np.vstack((centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]))
    for _ in range(turns):
        own = (vectors @ centres.T).argmax(axis=1)
        used = np.unique(own)
        centres = unit(np.stack([vectors[own == c].mean(axis=0) for c in used]))
    return centres, (vectors @ centres.T).argmax(axis=1)


def _counted(batches):
    for batch in batches:
        counts = [gram_counts(t).astype(np.uint32).tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], names=["lang", "counts"])


def gram_table(column: pa.Array) -> np.ndarray:
    """The n-gram counts of a column of them, one text a row."""
    return np.array([np.frombuffer(c.as_py(), np.uint32) for c in column], np.uint32).reshape(-1, BUCKETS)


def _document_frequencies(total: np.ndarray, batch: pa.RecordBatch) -> None:
    total[0] += batch.num_rows
    total[1:] += (gram_table(batch.column(0)) > 0).sum(axis=0)


def _centres(idf: np.ndarray, clusters: int, slack: float):
    """Clusters the sampled texts of one language."""

    def of_language(rows: pa.Table) -> pa.Table:
        vectors = unit(np.log1p(gram_table(rows["counts"])) * idf)
        vectors = vectors[np.lexsort(vectors[:, :8].T)]  # the same order whichever task was first
        centres, own = clustered(vectors, clusters)
        cosines = (vectors * centres[own]).sum(axis=1)
        reach = [slack * np.quantile(cosines[own == c], 0.01) if (own == c).any() else 0.0 for c in range(len(centres))]
        packed = [c.tobytes() for c in centres.astype(np.float32)]
        return pa.table({"lang": [rows["lang"][0].as_py()] * len(centres), "centre": packed, "reach": np.array(reach, float)})

    return of_language


def fit_centroids(
    labelled: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_per_language: int = 400,
    clusters: int = 4,
    slack: float = 0.4,
) -> Centroids:
    """Learn ``clusters`` centroids per language from about ``sample_per_language`` texts each.

    The sample of each language is clustered in a task of its own; document
    frequencies and centroids are all that reaches the driver.  A text is out of reach of a
    centre if its cosine is below ``slack`` times that of the centre's farthest
    training text in a hundred.  Rows without text, letters or language are left out.
    """
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where("lang is not null and text rlike '\\\\p{L}'").withColumn("row", F.monotonically_increasing_id())
    # Stored, so that its size is known: one row per language then goes to the texts and not the texts to it.
    sizes = stored(rows.groupBy("lang").count(), "language-sizes")
    place = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.join(sizes, "lang").where(place < sample_per_language / F.col("count")).select("lang", "text")
    counted = stored(sample.mapInArrow(_counted, "lang string, counts binary"), "language-counts")
    n, *frequencies = summed(counted.select("counts"), _document_frequencies, BUCKETS + 1).tolist()
    idf = np.log((1 + n) / (1 + np.array(frequencies))) + 1
    centres = counted.groupBy("lang").applyInArrow(_centres(idf, clusters, slack), "lang string, centre binary, reach double")
    found = sorted(centres.collect(), key=lambda r: (r.lang, r.centre))
    vectors = np.array([np.frombuffer(r.centre, np.float32) for r in found], np.float32).reshape(-1, BUCKETS)
    return Centroids(idf, vectors, [r.lang for r in found], np.array([r.reach for r in found]))


def _identified(position: int, model: Centroids):
    def run(batches):
        for batch in batches:
            found = [model.nearest(text) for text in batch.column(position).to_pylist()]
            added = [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.float64(), pa.bool_()))]
            names = [*batch.schema.names, "lang_pred", "score", "rejected"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=names)

    return run


def identify_languages(documents: DataFrame, model: Centroids, text_column: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its cosine ``score`` and ``rejected`` for texts in no known language.

    A text that is NULL or has no letter is ``und``, with score 0, and rejected;
    so is every text if the model knows no language.  Columns of the added names
    are replaced.
    """
    columns = with_columns_replaced(documents, ["lang_pred", "score", "rejected"])
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields)
    schema += ", lang_pred string, score double, rejected boolean"
    return source.mapInArrow(_identified(columns.index(text_column), model), schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from learning."""
    documents = spark.read.parquet(table_path(root, "documents"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_centroids(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
