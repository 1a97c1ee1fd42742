"""Score text quality with a small convolutional network over bytes, learned from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from outbreak_analytics.llm.storage import WRITE_SETTINGS, settings, stored, with_columns_replaced
from outbreak_analytics.sources.tables import table_path

#: Bytes of a chunk and from one chunk's start to the next; they overlap by one filter, so every place is seen whole.
CHUNK, STEP = 256, 240
#: Bytes under a filter, bytes from one place to the next, values that stand for a byte, and filters.
WIDTH, STRIDE, DEPTH, FILTERS = 16, 4, 6, 24
PLACES = (CHUNK - WIDTH) // STRIDE + 1
#: Chunks looked at together, which bounds the memory of very long texts.
TOGETHER = 1024
ADDED = ["score"]


def chunks(text: bytes) -> np.ndarray:
    """Overlapping chunks that cover the whole text, one a row; the end is padded with zero bytes."""
    count = max(1, -(-(len(text) - CHUNK + STEP) // STEP))
    data = np.zeros((count - 1) * STEP + CHUNK, np.uint8)
    data[: len(text)] = np.frombuffer(text, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[::STEP]


@dataclass
class Network:
    """Values of each byte, filters over them, and how the pooled filters combine into a probability."""

    values: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    #: Weights of each filter's mean over the chunks, then of its maximum.
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        made = (
            rng.normal(0, 0.5, (256, DEPTH)), rng.normal(0, (WIDTH * DEPTH) ** -0.5, (WIDTH * DEPTH, FILTERS)),
            np.zeros(FILTERS), rng.normal(0, FILTERS**-0.5, 2 * FILTERS), np.zeros(1),
        )
        return cls(*[m.astype(np.float32) for m in made])

    def under_filters(self, rows: np.ndarray) -> np.ndarray:
        """What lies under the filters at every place of each chunk: chunks x places x (bytes and their values)."""
        read = self.values[rows].reshape(len(rows), CHUNK * DEPTH)
        return np.lib.stride_tricks.sliding_window_view(read, WIDTH * DEPTH, axis=1)[:, :: STRIDE * DEPTH]

    def responses(self, rows: np.ndarray) -> np.ndarray:
        seen = self.under_filters(rows).reshape(-1, WIDTH * DEPTH) @ self.filters
        return seen.reshape(len(rows), PLACES, FILTERS)

    def pooled(self, rows: np.ndarray) -> np.ndarray:
        """Largest response of each filter in each chunk, never below zero."""
        parts = [self.responses(rows[i : i + TOGETHER]).max(axis=1) for i in range(0, len(rows), TOGETHER)]
        return np.maximum(np.concatenate(parts) + self.bias, 0)

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        rows = [chunks(text) for text in texts]
        starts = np.cumsum([0, *map(len, rows)])
        maxima = self.pooled(np.concatenate(rows))
        return self.combined(maxima, starts[:-1])[0]

    def combined(self, maxima: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each text from its chunks, and the features it is made of."""
        sizes = np.diff(np.append(starts, len(maxima)))[:, None]
        found = np.hstack((np.add.reduceat(maxima, starts) / sizes, np.maximum.reduceat(maxima, starts)))
        return 1 / (1 + np.exp(-np.clip(found @ self.weights + self.offset, -30, 30))), found

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean log loss, in the order of the fields."""
        responses = self.responses(rows)
        places = responses.argmax(axis=1)
        maxima = np.maximum(np.take_along_axis(responses, places[:, None], 1)[:, 0] + self.bias, 0)
        probability, found = self.combined(maxima, starts)
        error = (probability - labels).astype(np.float32) / len(labels)
        owner = np.repeat(np.arange(len(starts)), sizes := np.diff(np.append(starts, len(rows))))
        by_mean, by_maximum = self.weights[:FILTERS], self.weights[FILTERS:]
        largest = maxima == found[owner, FILTERS:]
        largest = largest / np.add.reduceat(largest, starts)[owner]  # equal chunks share what their maximum passes back
        back = error[owner, None] * (by_mean / sizes[owner, None] + largest * by_maximum) * (maxima > 0)
        # Only the place with the largest response of each filter passes anything back.
        first = places * STRIDE
        under = rows[np.arange(len(rows))[:, None, None], first[..., None] + np.arange(WIDTH)]
        seen = self.values[under].reshape(len(rows), FILTERS, WIDTH * DEPTH)
        filters = np.einsum("cf,cfk->kf", back, seen)
        to_values = (back[..., None] * self.filters.T).reshape(-1, DEPTH)
        values = np.stack([np.bincount(under.ravel(), to_values[:, i], 256) for i in range(DEPTH)], axis=1)
        return [values, filters, back.sum(axis=0), found.T @ error, error.sum(keepdims=True)]


def trained(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 12, batch: int = 32, rate: float = 0.01) -> Network:
    """A network fitted to the chunks of each text by Adam; the same for the same rows in any order."""
    rng = np.random.default_rng(0)
    order = sorted(range(len(texts)), key=lambda i: (texts[i].tobytes(), labels[i]))
    texts, labels = [texts[i] for i in order], labels[order]
    network = Network.fresh(rng)
    names = [f.name for f in fields(Network)]
    means, squares = ([np.zeros_like(getattr(network, n)) for n in names] for _ in range(2))
    steps, step = epochs * -(-len(texts) // batch), 0
    for _ in range(epochs):
        shuffled = rng.permutation(len(texts))
        for at in range(0, len(texts), batch):
            drawn = shuffled[at : at + batch]
            starts = np.cumsum([0, *(len(texts[i]) for i in drawn)])[:-1]
            found = network.gradients(np.concatenate([texts[i] for i in drawn]), starts, labels[drawn])
            step += 1
            for name, gradient, mean, square in zip(names, found, means, squares):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                change = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
                getattr(network, name)[...] -= rate * (1 - step / (steps + 1)) * change
    return network


def _sampled_chunks(most: int):
    def run(batches):
        for batch in batches:
            found = []
            for text in batch.column(1).cast(pa.binary()):
                rows = chunks(text.as_py() or b"")
                if len(rows) > most:
                    rows = rows[np.linspace(0, len(rows) - 1, most).astype(int)]
                found.append(rows.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["label", "chunks"])

    return run


def fit_network(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    sample_per_label: int = 1000,
    most_chunks: int = 24,
) -> Network | None:
    """Learn from about ``sample_per_label`` documents of each label (1 good, 0 not).

    ``labels`` has ids and labels.  The sample is drawn from it before any text is
    read, so texts aren't moved.  Of a very long text, ``most_chunks`` chunks
    spread over all of it are learned from; so at most some 12 MB reach the
    driver, whatever the input.  None if either label is missing.
    """
    known = labels.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{label_column}`").cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("label") == 1, sample_per_label / sizes[1]).otherwise(sample_per_label / sizes[0])
    # Stored, so that its size is known: it goes to the documents and not the documents to it.
    drawn = stored(known.where(place < share), "quality-labels")
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    sample = texts.join(drawn, "id").select("label", "text")
    with settings(documents.sparkSession, WRITE_SETTINGS):
        sample = sample.mapInArrow(_sampled_chunks(most_chunks), "label int, chunks binary").toArrow()
    texts = [np.frombuffer(c.as_py(), np.uint8).reshape(-1, CHUNK) for c in sample["chunks"]]
    labels = np.array(sample["label"].to_pylist(), int)
    return trained(texts, labels) if len(set(labels.tolist())) == 2 else None


def _scored(position: int, network: Network | None):
    def run(batches):
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch.column(position).cast(pa.binary())]
            scores = np.full(len(texts), 0.5)
            at = 0
            while network is not None and at < len(texts):
                stop, size = at + 1, len(texts[at])
                while stop < len(texts) and size + len(texts[stop]) < TOGETHER * STEP:
                    size += len(texts[stop])
                    stop += 1
                scores[at:stop] = network.probabilities(texts[at:stop])
                at = stop
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, *ADDED])

    return run


def score_quality(documents: DataFrame, network: Network | None, text_column: str = "text") -> DataFrame:
    """Adds ``score``, the probability that a text is good, in place of a column of that name.

    Every byte of a text counts.  A NULL text scores as an empty one; without a
    network every text scores 0.5.
    """
    columns = with_columns_replaced(documents, ADDED)
    source = documents.select(*[F.col(f"`{c}`") for c in columns])
    schema = StructType([*source.schema.fields, StructField("score", DoubleType())])
    return source.mapInArrow(_scored(columns.index(text_column), network), schema)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents is held out from learning."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    network = fit_network(documents, labels.where(~held_out))
    scored = score_quality(documents.withColumn("held_out", held_out), network)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
