"""Whiten embeddings: project them on the principal components of the corpus, each with variance one."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from outbreak_analytics.llm.spectrum import eigen
from outbreak_analytics.llm.storage import stored, with_columns_replaced
from outbreak_analytics.llm.sums import summed
from outbreak_analytics.sources.tables import table_path

#: Entries become whole numbers, so that sums over any number of vectors are exact.
SCALE, OFFSET = 1024, 100_000
#: Entries beyond this can't be held exactly.
LARGEST = 2.0**40
#: Components with a smaller share of the variance are rounding and can't be whitened.
NO_VARIANCE = 1e-13
ADDED = ["whitened", "deviation"]


def whole_entries(vectors: pa.Array, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the usable vectors, and their entries as whole numbers.

    Usable are vectors with ``dimensions`` entries, all of them present, finite
    and not beyond :data:`LARGEST`.
    """
    sizes = pa.compute.list_value_length(vectors).fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == dimensions)
    entries = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    entries = entries.to_numpy(zero_copy_only=False).reshape(len(rows), dimensions)
    good = (np.abs(entries) <= LARGEST).all(axis=1)
    return rows[good], np.floor(SCALE * entries[good]).astype(np.int64) + OFFSET


@dataclass
class Whitening:
    """Fitted components (columns) with their variances, and what centres the vectors."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    #: Sum of the variances of all components, kept or not.
    total: float

    @property
    def dimensions(self) -> int:
        return len(self.sums)

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.sums / max(self.n, 1)) @ (self.components / np.sqrt(self.variances))

    def deviations(self, entries: np.ndarray) -> list[int | None]:
        """Exact squared distance of n times a vector from the sums; None if it doesn't fit in 64 bits."""
        apart = self.n * entries - self.sums
        if self.dimensions * float(np.abs(apart).max(initial=0)) ** 2 < 2.0**62:
            return (apart * apart).sum(axis=1).tolist()
        exact = [sum(int(x) ** 2 for x in row) for row in apart.tolist()]
        return [value if value < 1 << 63 else None for value in exact]


def _centred_products(dimensions: int, centre: np.ndarray):
    def add(total, batch):
        _, entries = whole_entries(batch.column(0), dimensions)
        apart = entries - centre
        total += (apart.T @ apart).ravel()

    return add


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Learn the first ``components`` principal components of all usable vectors of ``column``.

    The most frequent number of entries (of equally frequent ones the larger)
    counts as the number of dimensions.  Sums and covariance come from two
    passes over the vectors; only these reach the driver, where spectral
    projectors take the covariance apart.
    """
    given = vectors.select(F.col(f"`{column}`").alias("vector")).where("size(vector) > 0")
    usual = given.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = usual.d if usual else 0

    def add(total, batch):
        rows, entries = whole_entries(batch.column(0), d)
        total[0] += len(rows)
        total[1:] += entries.sum(axis=0)

    n, *sums = summed(given, add, d + 1).tolist()
    if not n:
        return Whitening(0, np.zeros(d, np.int64), np.empty((d, 0)), np.empty(0), 0.0)
    # Centred before multiplying, so that no digits are lost to the common offset.
    products = summed(given, _centred_products(d, np.array([s / n for s in sums])), d * d, "float64")
    covariance = products.reshape(d, d) / n
    variances, vectors_found = eigen((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    kept = [i for i in range(min(components, d)) if variances[i] > NO_VARIANCE * total]
    return Whitening(n, np.array(sums), vectors_found[:, kept], variances[kept], total)


def _whiten(position: int, model: Whitening):
    def run(batches):
        for batch in batches:
            rows, entries = whole_entries(batch.column(position), model.dimensions)
            values = model.whitened(entries)
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1]
            added = [pa.ListArray.from_arrays(offsets, pa.array(values.ravel())), pa.array(model.deviations(entries), pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, *added], names=[*batch.schema.names, *ADDED])

    return run


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Adds ``whitened``, the components of each usable vector, and ``deviation``; other vectors are dropped.

    Over the fitted vectors the components have mean zero, variance one and no
    correlation.  Components without variance are left out.  Existing columns of
    the added names are replaced; repeated rows are all kept.
    """
    columns = with_columns_replaced(vectors, ADDED)
    source = vectors.select(*[F.col(f"`{c}`") for c in columns])
    added = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]
    return source.mapInArrow(_whiten(columns.index(column), model), StructType([*source.schema.fields, *added]))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest absolute entry of the covariance of ``whitened`` less the identity."""
    if not components:
        return 0.0

    def moments(centre):
        def add(total, batch):
            values = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, components)
            total[0] += len(values)
            total[1 : components + 1] += values.sum(axis=0)
            apart = values - centre
            total[components + 1 :] += (apart.T @ apart).ravel()

        return add

    size = 1 + components + components * components
    found = summed(whitened.select("whitened"), moments(np.zeros(components)), size, "float64")
    n, mean = found[0], found[1 : components + 1] / found[0]
    covariance = found[components + 1 :].reshape(components, components) / n - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """One row for each usable embedding and component: the whitened value and what the component explains."""
    vectors = spark.read.parquet(table_path(root, "embeddings")).select("vec_id", "embedding")
    model = fit_whitening(vectors)
    # Stored, since the check of its covariance reads it before the result does.
    whitened = stored(whiten(vectors, model).drop("embedding"), "whitened-embeddings")
    error = identity_error(whitened, len(model.variances))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances]).cast("array<double>")
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("position", "value"))
    return each.select(
        "vec_id", (F.col("position") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        F.col("value").alias("whitened"), F.get(explained, F.col("position")).alias("explained"), F.lit(error).alias("identity_error"),
    )
