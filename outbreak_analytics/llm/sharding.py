"""Deal records into shards of near-equal size through a fixed number of virtual slots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from outbreak_analytics.llm.storage import stored
from outbreak_analytics.sinks.paths import fresh_folder
from outbreak_analytics.sources.tables import table_path

#: Virtual slots: many for each shard, few enough that the map stays a small table.
SLOTS = 4096
SLOT_MAP = "version int, virtual_slot int, shard int"
#: Copies of one row that a single step writes out.
COPIES = 1 << 16


#: Folds over the slots, largest first: each keeps its shard unless that one is overfull without
#: it, and otherwise goes to the shard with the least load. ``to`` is the shard chosen for slot x.
PLACE_SLOTS = """
aggregate(
  slots,
  named_struct(
    'loads', transform(sequence(0, {shards} - 1), s ->
      aggregate(filter(slots, x -> x.shard = s), 0L, (n, x) -> n + x.bytes)),
    'placed', cast(array() as array<struct<virtual_slot: int, shard: int>>)),
  (acc, x) -> transform(
    array(if(x.shard is not null and acc.loads[x.shard] - x.bytes < mean_load,
             x.shard, cast(array_position(acc.loads, array_min(acc.loads)) - 1 as int))),
    to -> named_struct(
      'loads', transform(acc.loads, (n, s) -> n + if(s = to, x.bytes, 0L) - if(s <=> x.shard, x.bytes, 0L)),
      'placed', array_append(acc.placed, named_struct('virtual_slot', x.virtual_slot, 'shard', to))))[0],
  acc -> acc.placed)
"""


def slot_map(slot_sizes: DataFrame, shards: int, before: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map: ``version``, ``virtual_slot``, ``shard``.

    ``slot_sizes`` has ``virtual_slot`` and ``bytes``.  Without an earlier map
    the slots are dealt from the largest on, each to the emptiest shard.  With
    one, slots move only out of shards above the mean load, or out of shards
    that no longer exist.
    """
    every = slot_sizes.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("virtual_slot"))
    sized = every.join(slot_sizes, "virtual_slot", "left")
    if before is None:
        sized = sized.select("*", F.lit(None).cast("int").alias("shard"), F.lit(0).alias("version"))
    else:
        old = before.select("virtual_slot", F.when(F.col("shard") < shards, F.col("shard")).alias("shard"), "version")
        sized = sized.join(old, "virtual_slot", "left")
    size = F.coalesce("bytes", F.lit(0)).cast("long")
    largest_first = F.struct((-size).alias("order"), "virtual_slot", size.alias("bytes"), "shard")
    row = sized.agg(
        F.sort_array(F.collect_list(largest_first)).alias("slots"),
        (F.sum(size) / shards).alias("mean_load"),
        (F.max("version") + 1).alias("version"),
    )
    placed = row.select("version", F.explode(F.expr(PLACE_SLOTS.format(shards=shards))).alias("slot"))
    return placed.select("version", "slot.*")


def newest_slot_map(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest version of the map kept under ``path``; None before the first."""
    try:
        versions = spark.read.schema(SLOT_MAP).parquet(path)
    except AnalysisException:
        return None
    return versions.where(F.col("version") == versions.agg(F.max("version")).scalar())


def sharded(records: DataFrame, size_column: str, shards: int, map_path: str | None = None) -> DataFrame:
    """Every record with its ``virtual_slot``, ``shard`` and ``slot``, its position within the shard from 0.

    A record's virtual slot is a hash of the whole record, so no key, source or
    group of copies gathers in one place; equal records are told apart by a
    copy number.  The map from slots to shards evens out the bytes in
    ``size_column`` (NULL: none).  It is kept under ``map_path``, where a later run
    finds the newest version, edits it instead of making it anew and adds the next.
    Existing columns of the added names are replaced.
    """
    added = ["virtual_slot", "shard", "slot"]
    columns = [c for c in records.columns if c.lower() not in added]
    own = F.struct(*[F.col(f"`{c}`") for c in columns])
    counted = records.groupBy(own.alias("record")).agg(F.count(F.lit(1)).alias("copies"))
    batches = F.sequence(F.lit(0).cast("long"), F.floor((F.col("copies") - 1) / COPIES))
    counted = counted.select("record", "copies", F.explode(batches).alias("batch"))
    last = F.least(F.lit(COPIES).cast("long"), F.col("copies") - F.col("batch") * COPIES) - 1
    copy = F.col("batch") * COPIES + F.col("i")
    each = counted.select("record", "batch", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("i"))
    each = each.select("record", copy.alias("copy"))
    each = each.withColumn("virtual_slot", F.pmod(F.xxhash64("record", "copy"), F.lit(SLOTS)).cast("int"))
    each = stored(each, "sharding-records")
    size = F.coalesce(F.col(f"record.`{size_column}`"), F.lit(0)).cast("long")
    sizes = each.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count(F.lit(1)).alias("n"))
    sizes = stored(sizes, "sharding-sizes")
    map_path = map_path or fresh_folder(records.sparkSession, "sharding-map")
    before = newest_slot_map(records.sparkSession, map_path)
    slot_map(sizes.select("virtual_slot", "bytes"), shards, before).write.mode("append").parquet(map_path)
    placed = newest_slot_map(records.sparkSession, map_path)
    earlier = "sum(n) over (partition by shard order by virtual_slot) - n"
    offsets = placed.join(sizes, "virtual_slot").select("virtual_slot", "shard", F.expr(earlier).alias("earlier"))
    within = F.expr("row_number() over (partition by virtual_slot order by record, copy) - 1")
    numbered = each.select("record", "virtual_slot", within.alias("within"))
    # The map has one row for each of a fixed number of slots.
    return numbered.join(F.broadcast(offsets), "virtual_slot").select(
        "record.*", "virtual_slot", "shard", (F.col("earlier") + F.col("within")).alias("slot")
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes."""
    documents = spark.read.parquet(table_path(root, "documents"))
    text = F.coalesce("text", F.lit(""))
    records = documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharded(records, "size", shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
