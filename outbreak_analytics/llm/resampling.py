"""Draw the documents that look most like a target corpus, by importance weights on hashed n-grams."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from outbreak_analytics.llm.storage import stored, with_columns_replaced
from outbreak_analytics.llm.sums import summed
from outbreak_analytics.sources.tables import table_path

#: Digits, letters and all bytes of characters outside ASCII make up words; capitals A-Z become small.
WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
SEPARATOR = re.compile(rb"[^0-9A-Za-z\x80-\xFF]")
#: Bytes of a text whose words are taken apart at a time, which bounds the memory of very long texts.
BLOCK = 1 << 20
#: What each value of a CRC-32's last byte changes when one more byte follows.
CRC_STEP = np.array([crc32(bytes([i])) ^ crc32(b"\0") for i in range(256)], np.uint32)
ONES = np.uint32(0xFFFFFFFF)
ADDED = ["n_words", "n_features", "weight", "score", "rank"]


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded length; each list but the first starts with the last word before it."""
    start, last = 0, []
    while start < len(text):
        # A block ends at a byte that is part of no word.
        end = SEPARATOR.search(text, start + BLOCK)
        stop = end.end() if end else len(text)
        words = last + text[start:stop].translate(WORD_BYTES).split()
        if len(words) > len(last):
            yield words
            last = words[-1:]
        start = stop


def after_space(checksums: np.ndarray) -> np.ndarray:
    """CRC-32 of texts with a space added, from those of the texts."""
    inner = checksums ^ ONES
    return CRC_STEP[(inner ^ np.uint32(32)) & np.uint32(255)] ^ (inner >> np.uint32(8)) ^ ONES


def features(text: bytes, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and buckets of all words and pairs of neighbours, of one part of a text after the other."""
    carried = 0
    for words in word_lists(text):
        single = np.fromiter(map(crc32, words), np.uint32, len(words))
        # The checksum of a pair goes on from that of its first word.
        pairs = np.fromiter(map(crc32, words[1:], after_space(single[:-1]).tolist()), np.uint32, len(words) - 1)
        yield len(words) - carried, np.concatenate((single[carried:], pairs)) % np.uint32(buckets)
        carried = 1


def feature_counts(texts: DataFrame, column: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def add(total, batch):
        for text in batch.column(0).cast(pa.binary()):
            for _, found in features(text.as_py() or b"", buckets):
                total += np.bincount(found, minlength=buckets)

    return summed(texts.select(F.col(f"`{column}`")), add, buckets)


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    s_all, t_all, n = int(source.sum()), int(target.sum()), len(source)
    ratios = (((t + 1) * (s_all + n)) / ((s + 1) * (t_all + n)) for s, t in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weighed(position: int, gains: np.ndarray):
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(position).cast(pa.binary()):
                n_words = n_features = total = 0
                for words, found in features(text.as_py() or b"", len(gains)):
                    n_words, n_features, total = n_words + words, n_features + len(found), total + int(gains[found].sum())
                rows.append((n_words, n_features, total // n_features if n_features else 0))
            kept = [i for i in range(batch.num_columns) if i != position]
            added = [pa.array(x, pa.int64()) for x in zip(*rows)]
            names = [*(batch.schema.names[i] for i in kept), *ADDED[:3]]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *added], names=names)

    return run


def noise(key: Column, seed: int) -> Column:
    """A thousand times a standard Gumbel value drawn by a hash of ``key``, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def lowest_drawn(scores: DataFrame, n: int, drawn: int) -> int:
    """The score of rank ``drawn`` among the ``n`` rows of ``scores``, the highest first.

    A quantile sketch proposes a bracket around it.  Exact counts outside tell
    whether the score lies within, and widen the bracket until it does; only the
    scores inside are put in order.
    """
    margin = 0.001
    while True:
        shares = [max(0.0, 1 - drawn / n - margin), min(1.0, 1 - drawn / n + margin)]
        low, high = scores.agg(F.percentile_approx("score", shares, 10_000)).first()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < drawn <= above + inside:
            break
        margin = 1.0 if margin > 0.2 else margin * 8
    by_score = scores.where(F.col("score").between(low, high)).groupBy("score").count()
    so_far = F.sum("count").over(Window.orderBy(F.desc("score"))) + above
    return by_score.select("score", so_far.alias("so_far")).where(F.col("so_far") >= drawn).agg(F.max("score")).first()[0]


def resample(
    documents: DataFrame,
    target: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    percent: int = 25,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Rank the ``percent`` % of the documents that an importance-weighted draw without replacement takes.

    Features are all words and pairs of neighbouring words, hashed into
    ``buckets``.  A document's ``weight`` is the mean, over its features, of how
    much more frequent their buckets are in ``target`` than in the documents (as
    1000 times the logarithm); ``score`` adds noise keyed by ``seed`` and id.  Only
    documents with ``least_words`` words can be drawn; ties go to the smaller id.
    Adds :data:`ADDED`, replacing columns of those names, and keeps the others but
    the text; ``rank`` is NULL for documents not drawn.  A NULL text has no words;
    rows without an id share one noise value and rank last among ties.
    """
    columns = [c for c in with_columns_replaced(documents, ADDED) if c != text_column]
    counts = [feature_counts(rows, text_column, buckets) for rows in (documents, target)]
    source = documents.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.col(f"`{text_column}`").alias("text"))
    kinds = StructType([source.schema["row"], *[StructField(c, LongType()) for c in ADDED[:3]]])
    weighed = source.mapInArrow(_weighed(1, bucket_gains(*counts)), kinds)
    own_id = F.col(f"row.`{id_column}`")
    scored = stored(weighed.withColumn("score", F.col("weight") + noise(own_id, seed)), "resampling-scores")

    eligible = F.col("n_words") >= least_words
    n = scored.where(eligible).count()
    drawn = percent * n // 100
    if not drawn:
        return scored.select("row.*", *ADDED[:4], F.lit(None).cast("long").alias("rank"))
    lowest = lowest_drawn(scored.where(eligible).select("score"), n, drawn)
    taken = eligible & (F.col("score") >= lowest)
    # Scores are whole numbers within narrow limits, so there are few different ones, each with few of the rows.
    by_score = scored.where(taken).groupBy("score").count()
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    before = stored(by_score.select("score", before.alias("before")), "resampling-ranks")
    within = F.row_number().over(Window.partitionBy("score").orderBy(own_id.asc_nulls_last()))
    ranked = scored.where(taken).select("*", within.alias("within")).join(before, "score")
    rank = F.col("before") + F.col("within")
    ranked = ranked.select("row.*", *ADDED[:4], F.when(rank <= drawn, rank).alias("rank"))
    rest = scored.where(~taken).select("row.*", *ADDED[:4], F.lit(None).cast("long").alias("rank"))
    return ranked.unionByName(rest)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts and its rank in a draw of a quarter of the corpus."""
    documents, target = (spark.read.parquet(table_path(root, name)) for name in ("documents", "benchmark"))
    return resample(documents.select("doc_id", "text"), target).select("doc_id", "n_features", "weight", "score", "rank")
