"""Store web pages in WARC archives, read them back and merge their index by URL and time."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.storage import WRITE_SETTINGS, settings, stored, with_columns_replaced
from outbreak_analytics.sinks.paths import fresh_folder
from outbreak_analytics.sources.tables import table_path

VERSION = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Base-32 digits as ``conv`` writes them, and as RFC 4648 does.
CONV_DIGITS, DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Index entries of one sorted run that travel together.
SEGMENT = 4096
ENTRY = "struct<url_key: string, captured_at: string, page_id: bigint, row: bigint>"
ARROW_ENTRY = pa.struct([("url_key", pa.string()), ("captured_at", pa.string()), ("page_id", pa.int64()), ("row", pa.int64())])
RUN = pa.schema([("part", pa.int32()), ("first", ARROW_ENTRY), ("entries", pa.list_(ARROW_ENTRY))])
#: Segments that a merging task gathers before it passes on what is in its final order.
OPEN_SEGMENTS = 64
#: Most entries of one sorted run, and about as many in one part of the merged index; both bound a task's memory.
RUN_ENTRIES = 1 << 18
PART_ENTRIES = 1 << 18


def sha1_base32(payload: Column) -> Column:
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*fives), CONV_DIGITS, DIGITS)


def _header(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, captured: datetime | None = None) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to files under ``path``.

    Among records with equal payloads of at least ``revisit_from`` bytes, the one
    with the smallest ``page_id`` is a response and the others are revisits that
    refer to it; rows that share that ``page_id`` are all responses.  NULL
    ``html`` is an empty payload.  All records carry the time ``captured``, by
    default now.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), sha1_base32(html).alias("digest"))
    long_enough = F.octet_length("html") >= revisit_from
    copies = rows.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Stored, so that its size is known: Spark sends a small table to the pages and not the pages to it.
    rows = rows.join(stored(copies.where("n > 1").select("digest", "first"), "archive-copies"), "digest", "left")
    revisit = long_enough & F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    # A payload that looks like the start of a record, or does so with the end mark after it, would end the one before.
    plain = ~(F.contains("html", F.lit(VERSION)) | F.endswith("html", F.lit(VERSION.strip())))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        F.when(plain, "").otherwise("X-Stored-As: base64\r\n"),
        _header("Content-Length", F.octet_length("html").cast("string")),
        F.lit("\r\n"),
    )
    body = F.when(revisit, "").when(plain, F.col("html")).otherwise(F.base64(F.encode("html", "UTF-8")))
    time = F.lit((captured or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ"))
    record = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _header("WARC-Date", time),
        # A URL has no space, so one added to it (for the same reason as above) can be told from it.
        _header("WARC-Target-URI", F.regexp_replace(F.regexp_replace("url", r"[\x00-\x20]", "%20"), f"{VERSION.strip()}$", "$0 ")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<urn:page:"), F.col("first").cast("string"), F.lit(">")))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.octet_length(http) + F.octet_length(body)).cast("string")),
        F.lit("\r\n"),
        http,
        body,
    )
    with settings(pages.sparkSession, WRITE_SETTINGS):
        rows.select(record.alias("value")).write.option("lineSep", END).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of uncompressed WARC files written by :func:`write_archives`.

    Files are split between tasks at record boundaries, whatever their size.
    Length and digest come from the payload itself, for revisits from the record's headers.
    """
    # The separator has no part that it could start with again, so it's found wherever a read buffer ends.
    raw = spark.read.option("lineSep", VERSION).text(path).where("value != ''")
    value = F.expr(f"substr(value, 1, length(value) - {len(END)})")
    split = F.locate(END, value)
    parts = raw.select(F.substring(value, F.lit(1), split + 1).alias("head"), F.substring(value, split + 4, F.length(value)).alias("block"))

    def field(name: str, text: str = "head") -> Column:
        found = F.regexp_extract(text, rf"(?:^|\n){name}: ([^\r]*)\r", 1)
        return F.when(found != "", found)

    split = F.locate(END, F.col("block"))
    parts = parts.select("head", F.substring("block", F.lit(1), split + 1).alias("http"), F.substring("block", split + 4, F.length("block")).alias("body"))
    stored_as = F.when(field("X-Stored-As", "http") == "base64", F.unbase64("body")).otherwise(F.encode("body", "UTF-8"))
    records = parts.select("head", "http", stored_as.alias("payload"))
    revisit = field("WARC-Type") == "revisit"
    return records.select(
        F.regexp_extract("head", r"WARC-Record-ID: <urn:page:(-?\d+)>", 1).try_cast("long").alias("page_id"),
        F.rtrim(field("WARC-Target-URI")).alias("url"),
        field("WARC-Date").alias("captured_at"),
        field("WARC-Type").alias("record_type"),
        F.regexp_extract("head", r"WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        F.when(revisit, field("Content-Length", "http").cast("long")).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.substring(field("WARC-Payload-Digest"), 6, 32)).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        "payload",
    )


def url_key(url: Column) -> Column:
    """The URL with its host reversed, so that pages of one site sort together."""
    host = F.lower(F.regexp_extract(url, r"^\w+://(?:[^/@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^\w+://[^/?#]*([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


class LoserTree:
    """Merges sorted lists: every inner node keeps the loser of its match, so a new head plays one path."""

    def __init__(self, runs: list[Iterator[tuple]]):
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [0] * len(runs)
        self.winner = self._play(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        return self.heads[b] is None or self.heads[a] is not None and self.heads[a] <= self.heads[b]

    def _play(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._play(2 * node), self._play(2 * node + 1)
        winner, self.losers[node] = (a, b) if self._beats(a, b) else (b, a)
        return winner

    def __iter__(self) -> Iterator[tuple]:
        while self.winner >= 0 and (head := self.heads[self.winner]) is not None:
            yield head
            player = self.winner
            self.heads[player] = next(self.runs[player], None)
            node = (player + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], player):
                    self.losers[node], player = player, self.losers[node]
                node //= 2
            self.winner = player


def _sorted_runs(bounds: list[tuple]):
    """Sorts what one task holds in runs of bounded length, and cuts each at the bounds and into segments."""

    def run(batches):
        rows = (tuple(e.values()) for batch in batches for e in batch.column(0).to_pylist())
        while entries := sorted(islice(rows, RUN_ENTRIES)):
            cuts = [0, *(bisect_left(entries, b) for b in bounds), len(entries)]
            for part, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                for i in range(start, stop, SEGMENT):
                    found = [dict(zip(ARROW_ENTRY.names, e)) for e in entries[i : min(stop, i + SEGMENT)]]
                    yield pa.RecordBatch.from_pylist([{"part": part, "first": found[0], "entries": found}], schema=RUN)

    return run


def merged_until(segments: list[list[tuple]], until: tuple | None) -> tuple[list[tuple], list[tuple]]:
    """The merged entries up to ``until`` (all, if None), and those after it."""
    merged = list(LoserTree([iter(s) for s in segments]))
    cut = len(merged) if until is None else bisect_right(merged, until)
    return merged[:cut], merged[cut:]


def _merged(batches):
    """Merges the segments of each part, which come in the order of their first entries.

    What sorts before the first entry of the next segment is final, so only
    segments that overlap are held at a time, however long the runs are.
    """
    part, position, segments = None, 0, []
    rows = (row for batch in batches for row in batch.to_pylist())
    for row in chain(rows, [None]):
        ended = row is None or row["part"] != part
        if segments and (ended or len(segments) >= OPEN_SEGMENTS):
            final, rest = merged_until(segments, None if ended else tuple(row["first"].values()))
            numbers = np.arange(position, position + len(final))
            columns = [pa.array(np.full(len(final), part, np.int32)), pa.array(numbers)]
            columns.append(pa.array([entry[3] for entry in final], pa.int64()))
            yield pa.RecordBatch.from_arrays(columns, names=["part", "position", "row"])
            position, segments = position + len(final), [rest] if rest else []
        if row is not None:
            if ended:
                part, position = row["part"], 0
            segments.append([tuple(e.values()) for e in row["entries"]])


def capture_histories(records: DataFrame, part_entries: int = PART_ENTRIES) -> DataFrame:
    """Adds ``part`` and ``position``: the global order of the records by URL key, time and page.

    Each task sorts the index entries of its own records into runs; runs are cut
    at common bounds, and one task for each part merges its slices of all runs.
    There are as many parts as ``part_entries`` entries each need.  Existing
    columns of the added names are replaced.
    """
    columns = with_columns_replaced(records, ["part", "position"])
    own = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("record")
    numbered = stored(records.select(own, F.monotonically_increasing_id().alias("row")), "archive-records")
    entry = F.struct(
        url_key(F.col("record.url")).alias("url_key"),
        F.coalesce("record.captured_at", F.lit("")).alias("captured_at"),
        F.coalesce("record.page_id", F.lit(-1)).alias("page_id"),
        "row",
    )
    entries = numbered.select(entry.alias("entry"))
    parts = max(1, -(-numbered.count() // part_entries))
    # Bounds come from a sample of fixed size for each part, as in any range partitioning.
    sample = entries.orderBy(F.xxhash64("entry.row")).limit(40 * parts).collect() if parts > 1 else []
    drawn = sorted(tuple(r.entry) for r in sample)
    bounds = [drawn[len(drawn) * i // parts] for i in range(1, parts)] if drawn else []
    runs = entries.mapInArrow(_sorted_runs(bounds), f"part int, first {ENTRY}, entries array<{ENTRY}>")
    ordered = runs.repartition(parts, "part").sortWithinPartitions("part", "first")
    order = ordered.mapInArrow(_merged, "part int, position long, row long")
    return numbered.join(order, "row").select("record.*", "part", "position")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and return each record with its place in the merged index."""
    path = fresh_folder(spark, "archives")
    write_archives(spark.read.parquet(table_path(root, "pages")), path)
    return capture_histories(read_archives(spark, path).drop("payload")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "captured_at", "part", "position"
    )
