"""Find every window of a corpus that also occurs earlier, without shuffling every position.

A document is a sequence of tokens (bytes or words) and a window is ``length``
consecutive tokens.  Sorting all suffixes of a corpus would move many times its
size, so the work is done on a *cover sample*:

1. Each window elects one gram inside it as its cover position, the one with
   the smallest hash.  The choice depends on the window's own tokens only, so
   equal windows elect the same gram at the same offset, wherever they occur.
   Neighbouring windows mostly share their cover position and form a *block*.
2. Blocks are put into one bucket per cover gram and sorted there by the hash
   of all their tokens.  A block whose tokens occur earlier is repeated as a
   whole.  This settles the inside of every long copy with one row for some
   thirty positions.
3. Only where a bucket holds different blocks (at the edges of copies) are the
   windows of each block's first occurrence compared one by one.

Each task first folds the repeats that it holds itself, so a passage found in a
third of all documents reaches a bucket at most once per task and flush.  The
edges of such a passage differ from document to document but share its cover
gram.  A task that sees many different blocks of one bucket leaves two of them
there, which show that the bucket is mixed, and spreads the others by their
tokens.  Equal blocks may then meet in two places; each place passes its first
one on to the comparison of windows, which settles them.  No bucket outgrows a
few rows per flush, however common its gram.
Blocks are compared by 128 bits of hashes and single windows by 96.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outbreak_analytics.llm.storage import stored

#: Rows that a task gathers before it folds repeats and passes them on.
FLUSH_ROWS = 1 << 21
#: Different blocks of one bucket that a flush leaves together.
CROWD = 8
#: What a task knows of a row: nothing, that its tokens occur earlier, or that its bucket is mixed.
OPEN, KNOWN, CROWDED = range(3)
#: Order of documents without an id: after all others.
NO_ID = (1 << 63) - 1
BASE = 0x9E3779B97F4A7C15
#: A second, independent hash has its own base.
OTHER_BASE = 0xD1342543DE82EF95
#: Bits of a packed span that hold its number of windows.
COUNT_BITS = 24
#: Powers so far, by base; each worker extends its own.
POWERS: dict[int, np.ndarray] = {}
ROW_SCHEMA = "bucket long, context long, doc long, at long, n int, state tinyint"
ROW_NAMES = ["bucket", "context", "doc", "at", "n", "state"]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    if base not in POWERS or len(POWERS[base]) < n:
        out = np.full(1 << max(16, int(n).bit_length()), base, np.uint64)
        out[0] = 1
        POWERS[base] = np.multiply.accumulate(out)
    return POWERS[base][:n]


class Hashes:
    """Hashes of any spans of one token sequence, from running polynomial sums."""

    def __init__(self, codes: np.ndarray, base: int = BASE):
        self.size = len(codes)
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(codes * powers(base, self.size), out=self.sums[1:])
        self.shift = powers(pow(base, -1, 1 << 64), self.size + 1)

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        tokens = (self.sums[stop] - self.sums[start]) * self.shift[start]
        return mix(tokens + (stop - start).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window at each start."""
        return mix((self.sums[length:] - self.sums[:-length]) * self.shift[: self.size - length + 1])


def cover_blocks(hashes: Hashes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cover gram, hash of all tokens, first window and number of windows of each block."""
    choices = 1 << (2 * length // 3).bit_length() - 1
    grams = hashes.windows(length - choices + 1)
    # Hash above, position below: the minimum is the smallest hash, then the leftmost.
    best = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    step = 1
    while step < choices:
        best = np.minimum(best[:-step], best[step:])
        step *= 2
    cover = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.concatenate(([0], np.flatnonzero(np.diff(cover)) + 1))
    stop = np.concatenate((start[1:], [len(cover)]))
    return grams[cover[start]], hashes.spans(start, stop - 1 + length), start, stop - start


def crowded(bucket: np.ndarray, context: np.ndarray) -> np.ndarray:
    """Which of these different blocks leave a bucket of more than ``CROWD``; its first and last context stay."""
    _, which, size = np.unique(bucket, return_inverse=True, return_counts=True)
    many = np.flatnonzero(size[which] > CROWD)
    many = many[np.lexsort((context[many], bucket[many]))]
    change = bucket[many][1:] != bucket[many][:-1]
    leaves = np.zeros(len(bucket), bool)
    leaves[many[1:-1]] = ~(change[1:] | change[:-1])
    return leaves


def fold(rows: list[tuple[np.ndarray, ...]], within_document: bool) -> pa.RecordBatch:
    """Rows of one task, those that repeat an earlier one of the same task marked as known.

    Known repeats no longer need their bucket and get one of their own, which
    spreads them evenly.
    """
    bucket, context, doc, at, n = (np.concatenate(part) for part in zip(*rows))
    key = mix(bucket) + context
    order = np.lexsort((at, doc, key))
    key, bucket, context, doc, at, n = (x[order] for x in (key, bucket, context, doc, at, n))
    new = np.ones(len(key), bool)
    new[1:] = (bucket[1:] != bucket[:-1]) | (context[1:] != context[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))
    known = doc != doc[first]
    if within_document:
        known |= at != at[first]
    leaves = np.zeros(len(key), bool)
    leaves[new] = crowded(bucket[new], context[new])
    leaves = leaves[first]
    own = mix(at.view(np.uint64) * np.uint64(BASE) + doc.view(np.uint64))
    bucket = np.where(known, own, np.where(leaves, bucket ^ context, bucket))
    state = np.where(known, KNOWN, np.where(leaves, CROWDED, OPEN)).astype(np.int8)
    keep = np.ones(len(key), bool)  # a repeated row of the input is the same document, not a copy
    keep[1:] = new[1:] | (doc[1:] != doc[:-1]) | (at[1:] != at[:-1])
    columns = (bucket.view(np.int64), context.view(np.int64), doc, at, n.astype(np.int32), state)
    return pa.RecordBatch.from_arrays([pa.array(x[keep]) for x in columns], names=ROW_NAMES)


def folded(parts: Iterator[tuple[np.ndarray, ...]], within_document: bool) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for part in parts:
        rows.append(part)
        size += len(part[0])
        if size >= FLUSH_ROWS:
            yield fold(rows, within_document)
            rows, size = [], 0
    if size:
        yield fold(rows, within_document)


def _places(doc: int, tie: int, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.full(len(start), doc, np.int64), start.astype(np.int64) | (tie << 32)


def _block_rows(codes: Callable[[bytes], np.ndarray], length: int, within_document: bool):
    def parts(batches):
        for batch in batches:
            doc, tie, text = (batch.column(i) for i in range(3))
            texts = text.cast(pa.binary())
            for d, t, data in zip(doc.to_pylist(), tie.to_pylist(), texts):
                tokens = codes(data.as_py() or b"")
                if len(tokens) >= length:
                    bucket, context, start, n = cover_blocks(Hashes(tokens), length)
                    yield bucket, context, *_places(d, t, start), n

    return lambda batches: folded(parts(batches), within_document)


def unpack_spans(spans: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First window and number of windows of each packed span, row by row."""
    values = spans.values.to_numpy(zero_copy_only=False)
    offsets = spans.offsets.to_numpy()
    lengths = np.where(spans.is_null().to_numpy(zero_copy_only=False), 0, np.diff(offsets))
    for offset, size in zip(offsets, lengths):
        packed = np.unique(values[offset : offset + size].astype(np.int64))
        yield packed >> COUNT_BITS, packed & ((1 << COUNT_BITS) - 1)


def _window_rows(codes: Callable[[bytes], np.ndarray], length: int, within_document: bool):
    def parts(batches):
        for batch in batches:
            doc, tie, text, spans = (batch.column(i) for i in range(4))
            texts = text.cast(pa.binary())
            for d, t, data, (first, n) in zip(doc.to_pylist(), tie.to_pylist(), texts, unpack_spans(spans)):
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                start = np.repeat(first, n) + inside
                tokens = codes(data.as_py())
                window = Hashes(tokens).spans(start, start + length)
                # Half of a second hash is enough to verify the first, and is less to move.
                check = Hashes(mix(tokens ^ np.uint64(OTHER_BASE)), OTHER_BASE).spans(start, start + length) >> np.uint64(32)
                yield window, check, *_places(d, t, start), np.ones(len(start), np.int64)

    return lambda batches: folded(parts(batches), within_document)


def _judged(rows: DataFrame, within_document: bool) -> DataFrame:
    """Adds ``repeated`` (the tokens occur earlier) and ``mixed`` (the bucket has other contexts)."""
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    bucket = Window.partitionBy("bucket").orderBy("context", "doc", "at").rowsBetween(*everything)
    context = Window.partitionBy("bucket", "context").orderBy("doc", "at").rowsBetween(*everything)
    differs = F.first("context").over(bucket) != F.last("context").over(bucket)
    rows = rows.select("*", (differs | (F.col("state") == CROWDED)).alias("mixed"))
    rows = rows.select(
        "*", F.first("doc").over(context).alias("first_doc"), F.first("at").over(context).alias("first_at")
    )
    repeated = (F.col("state") == KNOWN) | (F.col("doc") != F.col("first_doc"))
    if within_document:
        repeated |= F.col("at") != F.col("first_at")
    return rows.select("doc", "at", "n", repeated.alias("repeated"), "mixed")


def _by_document(marks: DataFrame) -> DataFrame:
    """One row per document with its spans, each packed as first window and number of windows."""
    start = F.col("at").bitwiseAND(0xFFFFFFFF)
    return marks.groupBy("doc", F.shiftright("at", 32).cast("int").alias("tie")).agg(
        F.collect_list(F.shiftleft(start, COUNT_BITS) + F.col("n")).alias("spans")
    )


def document_order(id_column: Column) -> Column:
    return F.coalesce(id_column.cast("long"), F.lit(NO_ID))


def text_tie(text: Column) -> Column:
    """Tells documents with the same id apart; rows that repeat id and text are one document."""
    return F.xxhash64(F.coalesce(text, F.lit(""))).bitwiseAND(0x7FFFFFFF).cast("int")


def earlier_windows(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    codes: Callable[[bytes], np.ndarray],
    length: int,
    within_document: bool,
) -> DataFrame:
    """The windows of each document that also start earlier in the corpus.

    ``codes`` turns the UTF-8 bytes of a text into one 64-bit code per token.
    Earlier means in a document with a smaller id and, if ``within_document``,
    also further left in the same document.  Returns ``doc`` (:func:`document_order`),
    ``tie`` (:func:`text_tie`) and ``spans`` for the documents that have any.
    """
    texts = documents.select(
        document_order(F.col(id_column)).alias("doc"),
        text_tie(F.col(text_column)).alias("tie"),
        F.col(text_column).alias("text"),
    )
    blocks = texts.mapInArrow(_block_rows(codes, length, within_document), ROW_SCHEMA)
    judged = _judged(blocks, within_document)
    marks = stored(judged.where("repeated or mixed").select("doc", "at", "n", "repeated"), "repeats-blocks")
    unsettled = texts.join(_by_document(marks.where("not repeated")), ["doc", "tie"]).select(
        "doc", "tie", "text", "spans"
    )
    windows = unsettled.mapInArrow(_window_rows(codes, length, within_document), ROW_SCHEMA)
    edges = stored(_judged(windows, within_document).where("repeated").select("doc", "at", "n"), "repeats-edges")
    return _by_document(marks.where("repeated").select("doc", "at", "n").unionByName(edges))


def covered(first: np.ndarray, n: np.ndarray, length: int) -> np.ndarray:
    """The runs of tokens that the windows cover, as rows (start, stop), merged where they touch."""
    if not len(first):
        return np.empty((0, 2), np.int64)
    order = np.argsort(first, kind="stable")
    start, stop = first[order], np.maximum.accumulate((first + n - 1 + length)[order])
    new = np.concatenate(([True], start[1:] > stop[:-1]))
    return np.column_stack((start[new], stop[np.concatenate((np.flatnonzero(new)[1:] - 1, [len(stop) - 1]))]))
