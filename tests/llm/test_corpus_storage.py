"""Sharding, archives and components against what they promise, on rows made up here."""

import base64
import hashlib
import random

from pyspark.sql import functions as F

from outbreak_analytics.llm import archive, components, sharding


def test_components_match_union_find(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)]
    edges += [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    group = {n: n for e in edges for n in e}
    for a, b in edges:
        if group[a] != group[b]:
            old, new = group[a], group[b]
            group = {n: new if g == old else g for n, g in group.items()}
    found = {r.node: r.root for r in components.component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    alone = {a for a, b in edges if a == b} - {n for a, b in edges if a != b for n in (a, b)}
    assert set(found) == set(group) - alone
    assert all((group[a] == group[b]) == (found[a] == found[b]) for a in found for b in found)
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_a_later_run_edits_the_stored_map(spark, tmp_path):
    records = spark.range(5000).selectExpr("id as doc_id", "id % 97 as size").repartition(4)
    folder = str(tmp_path / "map")
    first, again, grown = ({r.doc_id: r.shard for r in sharding.sharded(records, "size", n, folder).collect()} for n in (3, 3, 4))
    assert first == again and {grown[i] for i in first if grown[i] != first[i]} == {3}
    assert sharding.newest_slot_map(spark, folder).first().version == 3


def test_shards_even_out_bytes(spark):
    rng = random.Random(2)
    made = [(i, rng.randint(1, 4000), "x") for i in range(3000)] + [(None, None, None)] * 2 + [(7, 50, "x")] * 900
    records = spark.createDataFrame(made, "doc_id long, size long, shard string").repartition(5)
    result = sharding.sharded(records.withColumnRenamed("shard", "label"), "size", 4)
    got = result.collect()
    assert len(got) == len(made)
    for shard in range(4):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    loads = [sum(r["size"] or 0 for r in got if r.shard == s) for s in range(4)]
    assert max(loads) - min(loads) <= 4000
    sizes = result.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    old = sharding.slot_map(sizes, 4)
    new = sharding.slot_map(sizes, 5, old)
    before, after = ({r.virtual_slot: r.shard for r in m.collect()} for m in (old, new))
    assert new.first().version == 2 and len(after) == sharding.SLOTS
    assert {after[s] for s in after if after[s] != before[s]} == {4}
    assert sharding.sharded(records.where("false"), "size", 4).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    quoted = "a page that quotes an archive\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    html = ["<p>é</p>", "ends as WARC/1.1", None, quoted, "WARC/1.1\r\n", "ends with lines\r\n\r\n", "\r\n\r\n", "x" * 300_000]
    made = [(i, f"http://B.example.com:80/{i % 3}?q={i}#top" if i % 7 else None, html[i % 8]) for i in range(60)]
    made += [(None, "http://a.example.com/", "no id"), (5, "http://a.example.com/ b", "again"), (5, "http://a.example.com/ b", "again")]
    made += [(70, "http://a.example.com/WARC/1.1", ""), (71, "http://a.example.com/WARC/1.1?", "")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(3)
    archive.write_archives(pages, str(tmp_path / "archives"), revisit_from=1)
    got = archive.read_archives(spark, str(tmp_path / "archives")).collect()

    def digest(text):
        return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()

    first = {}
    for page, _, text in made:
        if text and page is not None:
            first[text] = min(page, first.get(text, page))
    want = []
    for page, _, text in made:
        refers = first.get(text) if text and first.get(text) != page else None
        kind = "response" if refers is None else "revisit"
        want.append((str(page), len((text or "").encode()), digest(text), kind, refers))
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got) == sorted(want, key=lambda w: w[:4])
    assert {r.url for r in got if r.page_id in (70, 71)} == {"http://a.example.com/WARC/1.1", "http://a.example.com/WARC/1.1?"}
    payloads = {r.payload_digest: bytes(r.payload).decode() for r in got if r.record_type == "response"}
    assert all(payloads[digest(t)] == (t or "") for _, _, t in made)


def test_no_record_is_lost_where_a_read_buffer_ends(spark, tmp_path):
    # One file for each group; its first page moves the short records after it by one byte against the last group's.
    made = spark.range(420).selectExpr("id as g", "explode(sequence(0, 3)) as i").selectExpr(
        "g * 4 + i as page_id", "'http://a.example.com/' as url", "if(i = 0, repeat('x', cast(64300 + g as int)), '') as html", "g"
    )
    archive.write_archives(made.repartition(420, "g"), str(tmp_path / "archives"))
    for split in ("128MB", "50000B"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = archive.read_archives(spark, str(tmp_path / "archives")).agg(F.count("*"), F.count_distinct("page_id")).first()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert tuple(got) == (1680, 1680)


def test_captures_come_in_global_order(spark, monkeypatch):
    monkeypatch.setattr(archive, "RUN_ENTRIES", 150)
    rng = random.Random(3)
    made = [(i, f"http://{rng.choice('abc')}.example.com/{rng.randint(0, 20)}", f"2024-01-0{rng.randint(1, 9)}") for i in range(3000)]
    records = spark.createDataFrame(made, "page_id long, url string, captured_at string").repartition(7)
    records = records.withColumns({"row": F.lit("own"), "Part": F.lit("replaced")})
    assert archive.capture_histories(records, 600).columns == ["page_id", "url", "captured_at", "row", "part", "position"]
    got = archive.capture_histories(records, 600).withColumn("key", archive.url_key(F.col("url"))).collect()
    ordered = [(r.key, r.captured_at, r.page_id) for r in sorted(got, key=lambda r: (r.part, r.position))]
    assert len(got) == 3000 and ordered == sorted(ordered)
    assert len({(r.part, r.position) for r in got}) == 3000
    assert {r.part for r in got} == set(range(5)) and {r.row for r in got} == {"own"}
    assert archive.capture_histories(records.where("false")).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    for k in range(9):
        runs = [sorted((rng.randint(0, 30),) for _ in range(rng.randint(0, 9))) for _ in range(k)]
        assert list(archive.LoserTree([iter(r) for r in runs])) == sorted(sum(runs, []))
