"""Find near copies by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.components import component_roots
from outbreak_analytics.llm.storage import stored, with_columns_replaced
from outbreak_analytics.sources.tables import table_path

SEED = 42
#: The two segments of a fingerprint, each with a table of its own.
HIGH, LOW = -(1 << 32), (1 << 32) - 1
#: Segment values that more fingerprints share than this are searched by ``links_among_dense``.
CROWD = 64
#: Shingles whose bits are counted at a time, which bounds the memory of very long texts.
BLOCK = 1 << 16


def shingles(text: bytes, words: int) -> tuple[int, Iterable[bytes]]:
    """Number and text of the word n-grams of lower-cased ``text``; a shorter text is one shingle."""
    tokens = text.lower().split()  # bytes: only A-Z change, only ASCII white space separates
    if len(tokens) < words:
        return min(len(tokens), 1), [b" ".join(tokens)]
    return len(tokens) - words + 1, map(b" ".join, zip(*(tokens[i:] for i in range(words))))


def fingerprint(text: bytes, words: int) -> int:
    """64 bits, each 1 if it is set in more than half of the shingles' XXH64."""
    n, grams = shingles(text, words)
    if not n:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(SEED)), ">u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        octets = hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _fingerprints(words: int):
    def run(batches):
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", words) for t in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    return run


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at two or fewer differing bits.

    Of two such fingerprints, either the low segments are equal or the high ones
    differ in one bit at most.  Every fingerprint therefore looks up its own low
    segment and the ball of radius one around its high segment, and each match is
    verified by the complete distance.  Near copies by the thousand can share a
    segment; fingerprints that look up such a crowded value are linked by
    ``links_among_dense`` instead, so no lookup returns more than ``CROWD`` matches
    and none is lost.
    """
    high, low = (F.col("print").bitwiseAND(F.lit(segment)) for segment in (HIGH, LOW))
    ball = F.expr(f"transform(sequence(32, 63), bit -> (print ^ shiftleft(1L, bit)) & {HIGH})")
    table = prints.select(F.explode(F.array(high, low)).alias("segment"), F.col("print").alias("a"))
    lookups = prints.select(F.explode(F.concat(F.array(high, low), ball)).alias("segment"), F.col("print").alias("b"))
    crowded = table.groupBy("segment").count().where(F.col("count") > CROWD).select("segment")
    crowded = stored(crowded, "simhash-crowded")
    # A merge join: each fingerprint makes 34 lookups, too many to send a table of them to every task.
    matches = table.join(crowded, "segment", "left_anti").join(lookups.hint("merge"), "segment").select("a", "b")
    links = matches.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2))
    dense = lookups.join(crowded, "segment", "left_semi").select(F.col("b").alias("print")).distinct()
    return links.unionByName(links_among_dense(dense))


def links_among_dense(prints: DataFrame) -> DataFrame:
    """Links like those of ``near_links``, in proportion to the fingerprints however close they lie.

    Every fingerprint takes all values within one bit of it; two at distance two
    or less meet at a value between them.  Entries of one value, 65 at most, differ
    in two bits at most and are linked to the smallest of them only.
    """
    flips = F.expr("concat(array(0L), transform(sequence(0, 63), bit -> shiftleft(1L, bit)))")
    table = prints.select("print", F.explode(flips).alias("flip"))
    table = table.select(F.col("print").bitwiseXOR(F.col("flip")).alias("value"), "print")
    smallest = F.expr("min(print) over (partition by value)")
    return table.select(smallest.alias("a"), F.col("print").alias("b")).where("a != b")


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 3
) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to.

    Texts count as near copies if their SimHash fingerprints over ``words``-word
    shingles differ in at most two bits; groups are closed under such links.
    Adds ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest id of the group, and keeps the other columns except ``text_column``.
    A text that is NULL or has no word gets fingerprint zero and is linked like
    any other.  Rows without an id get the smallest id of their group, NULL if
    there is none.
    """
    added = ["fingerprint", "component_id"]
    kept = [c for c in with_columns_replaced(documents, added) if c != text_column]
    rows = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("id")
    source = documents.select(rows, F.col(text_column).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, print long"
    prints = stored(source.mapInArrow(_fingerprints(words), schema), "simhash-prints")
    smallest = stored(prints.groupBy("print").agg(F.min(f"id.`{id_column}`").alias("least")), "simhash-distinct")
    roots = component_roots(near_links(smallest.select("print")))
    groups = smallest.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "least", F.coalesce("root", "print").alias("root")
    )
    groups = stored(groups, "simhash-groups")
    least = groups.groupBy("root").agg(F.min("least").alias("component_id"))
    members = groups.join(least, "root").select("print", "component_id")
    digits = F.lower(F.lpad(F.hex("print"), 16, "0"))
    return prints.join(members, "print").select("id.*", digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")).select("doc_id", "text"))
