"""Find benchmark items inside long documents by MinHash containment search.

Items and documents meet in a join of signature keys, so neither passes through
Spark's driver.  A sieve of fixed size, made from the keys of all items, goes to every
task and keeps back the documents and keys that can match nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.repeats import BASE, Hashes, mix
from outbreak_analytics.llm.storage import stored
from outbreak_analytics.llm.words import word_codes
from outbreak_analytics.sources.tables import table_path

#: Hash functions. A window with a fifth of its shingles in common with an item is missed once in a million.
FUNCTIONS = 64
SALTS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
#: Items of up to so many shingles are looked up by each of them: a window has too many others for a common minimum.
FEW = 2
#: Bits of the sieve (8 MB); a power of two.
SIEVE = 1 << 26
SIGNATURE_SCHEMA = "key long, gram long, stretch int, item long"


def shingle_set(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(size))))


def signature_keys(minima: np.ndarray, stretch: int) -> np.ndarray:
    """One key for each function and its minimum, by size of item; functions are rows."""
    return mix(minima + np.arange(len(minima), dtype=np.uint64)[:, None] * np.uint64(BASE)) ^ np.uint64(stretch)


def shingle_keys(grams: np.ndarray) -> np.ndarray:
    """The keys of short items: one for each shingle."""
    return mix(~grams)


def item_signature(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """An item's keys, the shingle behind each, and its size rounded up to a power of two (short ones: zero)."""
    own = np.unique(grams)
    if len(own) <= FEW:
        return shingle_keys(own), own, 0
    salted = own * SALTS[:, None]
    stretch = 1 << max(3, (len(grams) - 1).bit_length())
    return signature_keys(salted.min(axis=1, keepdims=True), stretch)[:, 0], own[salted.argmin(axis=1)], stretch


def sift(hashes: np.ndarray, sieve: np.ndarray) -> np.ndarray:
    """The hashes whose two bits are both set in the sieve."""
    for shift in (0, 32):
        slot = (hashes >> np.uint64(shift)) & np.uint64(SIEVE - 1)
        hashes = hashes[(sieve[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
    return hashes


def document_keys(grams: np.ndarray, sieve: np.ndarray, stretches: list[int]) -> np.ndarray:
    """Keys of a document that some item may have as well.

    Windows are twice as long as the largest item of a size and overlap by
    half, so every item lies within one.
    """
    leading = sift(grams, sieve)
    if not len(leading):
        return leading
    found = [shingle_keys(leading)]
    if stretches:
        step = stretches[0]
        starts = np.arange(0, len(grams), step)
        minima = np.stack([np.minimum.reduceat(grams * salt, starts) for salt in SALTS])
    for stretch in stretches:
        while step < stretch:  # blocks of the next size from pairs of blocks
            if minima.shape[1] % 2:
                minima = np.hstack((minima, minima[:, -1:]))
            minima = np.minimum(minima[:, ::2], minima[:, 1::2])
            step *= 2
        windows = np.minimum(minima[:, :-1], minima[:, 1:]) if minima.shape[1] > 1 else minima
        found.append(sift(signature_keys(windows, stretch).ravel(), sieve))
    return np.unique(sift(np.concatenate(found), sieve))


def _sign(size: int):
    def sign(batches):
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                codes = word_codes(text.as_py() or b"")
                if len(codes) >= size:
                    keys, grams, stretch = item_signature(Hashes(codes).windows(size))
                    columns = [keys.view(np.int64), grams.view(np.int64), np.full(len(keys), stretch, np.int32)]
                    columns = [pa.array(c) for c in [*columns, np.full(len(keys), item, np.int64)]]
                    yield pa.RecordBatch.from_arrays(columns, names=["key", "gram", "stretch", "item"])

    return sign


def sieve_words(signatures: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words of the sieve that are not zero, and their places; at most a million, whatever the items."""
    hashes = signatures.select(F.explode(F.array("key", "gram")).alias("h"))
    bits = [half.bitwiseAND(SIEVE - 1) for half in (F.col("h"), F.shiftrightunsigned("h", 32))]
    slots = hashes.select(F.explode(F.array(*bits)).alias("slot"))
    words = slots.groupBy(F.shiftright("slot", 6).alias("place")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")
    )
    found = words.toPandas()
    return found["place"].to_numpy(np.int64), found["bits"].to_numpy(np.int64).view(np.uint64)


def _look_up(places: np.ndarray, bits: np.ndarray, stretches: list[int], size: int):
    def look_up(batches):
        sieve = np.zeros(SIEVE >> 6, np.uint64)
        sieve[places] = bits
        for batch in batches:
            rows, keys = [], []
            for row, text in enumerate(batch.column(2).cast(pa.binary())):
                codes = word_codes(text.as_py() or b"")
                if len(codes) >= size and len(own := document_keys(Hashes(codes).windows(size), sieve, stretches)):
                    rows.append(row)
                    keys.append(own.view(np.int64))
            columns = [c.take(pa.array(rows, pa.int32())) for c in batch.columns]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(keys, pa.list_(pa.int64()))], names=[*batch.schema.names, "keys"]
            )

    return look_up


def _verify(size: int, least: float):
    def verify(batches):
        for batch in batches:
            rows, places, shares = [], [], []
            sought = batch.column(2)
            item_ids, texts = sought.values.field(0), sought.values.field(1).cast(pa.binary())
            offsets = sought.offsets.to_pylist()
            for row, text in enumerate(batch.column(1).cast(pa.binary())):
                own = shingle_set(text.as_py().split(), size)
                for place in range(offsets[row], offsets[row + 1]):
                    item = shingle_set(texts[place].as_py().split(), size)
                    share = len(item & own) / len(item)
                    if share >= least:
                        rows.append(row)
                        places.append(place)
                        shares.append(share)
            columns = [batch.column(0).take(pa.array(rows, pa.int32())), item_ids.take(pa.array(places, pa.int32()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(shares, pa.float64())], names=["row", "item_id", "containment"])

    return verify


def contaminated(
    documents: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    words: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """Pairs of a document and an item that it contains.

    A document contains an item if it holds at least ``least`` of the item's
    distinct ``words``-word shingles, the case of letters of any script aside.  Candidates come from
    MinHash signatures of overlapping windows, one length for each size of
    items, and from the shingles themselves for items of one or two; each is
    verified on the exact shingles of the whole document.  Items or texts that
    are NULL or shorter than one shingle match nothing.  Repeated rows of either
    table are matched one by one.
    """
    key = lambda *columns: F.xxhash64(*columns)
    sought = items.select(F.col(item_id).alias("item_id"), F.lower(item_text).alias("item_text"))
    sought = sought.select(key("item_id", "item_text").alias("item"), "item_id", "item_text")
    # Stored, so that its size is known: Spark sends it to the documents' keys only if it is small.
    signatures = stored(sought.select("item", "item_text").mapInArrow(_sign(words), SIGNATURE_SCHEMA), "item-signatures")
    places, bits = sieve_words(signatures)
    stretches = sorted(r.stretch for r in signatures.where("stretch > 0").select("stretch").distinct().collect())

    source = documents.select(F.struct(F.col(id_column).alias(id_column)).alias("row"), F.lower(text_column).alias("text"))
    source = source.select(key("row", "text").alias("document"), "row", "text")
    row_type = source.schema["row"].dataType.simpleString()
    schema = f"document long, row {row_type}, text string, keys array<long>"
    likely = stored(source.mapInArrow(_look_up(places, bits, stretches, words), schema), "likely-contaminated")

    pairs = likely.select("document", F.explode("keys").alias("key")).join(signatures.select("key", "item"), "key")
    pairs = pairs.select("document", "item").distinct().join(sought, "item")
    # A document's candidates are items that it resembles somewhere, so they grow with its text only.
    pairs = pairs.groupBy("document").agg(F.collect_list(F.struct("item_id", "item_text")).alias("sought"))
    item_type = sought.schema["item_id"].dataType.simpleString()
    found = likely.join(pairs, "document").select("row", "text", "sought")
    found = found.mapInArrow(_verify(words, least), f"row {row_type}, item_id {item_type}, containment double")
    return found.select("row.*", "item_id", "containment")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of its shingles found."""
    documents = spark.read.parquet(table_path(root, "documents"))
    return contaminated(documents, spark.read.parquet(table_path(root, "benchmark")))
