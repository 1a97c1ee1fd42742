"""Operators on text against brute force, exact round trips and held-out accuracy, on rows made up here."""

import hashlib
import os
import random
import zlib

import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from outbreak_analytics.llm import contamination, language, pieces, quality, repeats, simhash, substring_dedup, suffix_dedup

SCHEMA = "doc_id long, text string, kept string, label string"


@pytest.fixture(scope="module")
def rows():
    """Texts with shared passages, runs of one character, NULLs, empty texts, equal ids and repeated rows."""
    rng = random.Random(5)
    pool = ["".join(rng.choice("ab é\n") for _ in range(rng.randint(150, 400))) for _ in range(9)]
    found = []
    for i in range(90):
        parts = [rng.choice(pool)[rng.randint(0, 60) :] if rng.random() < 0.7 else "xy "[i % 3] * 130 for _ in range(i % 5)]
        found.append((i, "".join(parts), "clash", "x"))
    found += [(200, None, None, None), (201, "", None, None), (3, found[3][1], "clash", "x"), (None, pool[0], None, None)]
    return found


def spread(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.mark.parametrize("length", [100, 384, 500, 1000])
def test_repeated_bytes_match_brute_force(spark, rows, length):
    seen, want = set(), {}
    if length > 100:
        rng = random.Random(length)
        shared = ["".join(rng.choices("abcdefgh é", k=3 * length)) for _ in range(3)]
        rows = [*rows, *((300 + i, f"{i}" * i + shared[i % 3][i * 7 :] + shared[i % 2], "clash", "x") for i in range(9))]
    for doc, text, *_ in sorted({r[:2] for r in rows}, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        want[doc] = bytes(b for b, g in zip(data, gone) if not g)
    result = suffix_dedup.remove_repeated_bytes(spread(spark, rows), length=length)
    assert result.columns == ["doc_id", "text", "label", "kept", "removed"]
    got = result.collect()
    assert len(got) == len(rows)
    assert {r.doc_id: bytes(r.kept) for r in got} == want
    whole = suffix_dedup.remove_repeated_bytes(spread(spark, rows), length=length, characters=True)
    for row in whole.collect():
        bytes(row.kept).decode()


def test_shared_passages_match_brute_force(spark, rows):
    rng = random.Random(6)
    pool = [[rng.choice(["one", "two", "drei", "é", "Two"]) for _ in range(90)] for _ in range(6)]
    made = [(i, "  ".join(sum((rng.choice(pool)[rng.randint(0, 30) :] for _ in range(i % 4)), [])), "a", "b") for i in range(60)]
    made += [(7, made[7][1], "a", "b"), (90, None, None, None), (91, "one", None, None)]
    length, seen, want = 12, {}, {}
    distinct = sorted({r[:2] for r in made}, key=lambda r: r[0])
    for doc, text in distinct:
        words = (text or "").split()
        for i in range(len(words) - length + 1):
            seen.setdefault(tuple(words[i : i + length]), doc)
    for doc, text in distinct:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i : i + length])] < doc:
                gone.update(range(i, i + length))
        want[doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
    got = substring_dedup.remove_shared_passages(spread(spark, made), length=length).collect()
    assert len(got) == len(made)
    assert {r.doc_id: r.kept for r in got} == want


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(7)
    base = " ".join(rng.choice("abcdefgh") * 3 for _ in range(300)).split()
    made = []
    for i in range(120):
        words = list(base if i % 2 else rng.sample(base, 200))
        words[rng.randrange(len(words))] = f"w{i % 40}"
        made.append((i, " ".join(words).upper(), None, "x"))
    made += [(500, None, None, None), (501, " \n", None, None), (None, made[4][1], None, None), (9, made[9][1], None, "x")]

    def fingerprint(text):
        words = (text or "").lower().split()
        grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in made]
    group = list(range(len(made)))
    for a in range(len(made)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    least = {g: min((r[0] for r, h in zip(made, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted((str(r[0]), f"{p:016x}", least[g]) for r, p, g in zip(made, prints, group))
    got = simhash.near_duplicates(spread(spark, made))
    assert got.columns == ["doc_id", "kept", "label", "fingerprint", "component_id"]
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got.collect()) == want
    assert len(set(group)) < len(set(prints))
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_links_connect_all_pairs_within_two_bits(spark):
    rng = random.Random(8)
    made = {0, 1, 1 << 63, (1 << 64) - 1}
    for shared in (0xFFFFFFFF, 0xFFFFFFFF << 32, 0x0F0F0F0F0F0F0F0F):  # crowded segments, then few equal ones
        centre = rng.getrandbits(64)
        for _ in range(150):
            near = centre
            for bit in rng.sample([b for b in range(64) if shared >> b & 1], rng.randint(0, 3)):
                near ^= 1 << bit
            made.add(near)
    made = sorted(made)

    def groups(links):
        group = {p: p for p in made}
        for a, b in links:
            if group[a] != group[b]:
                old, new = group[a], group[b]
                group = {p: new if g == old else g for p, g in group.items()}
        return {frozenset(p for p in made if group[p] == g) for g in group.values()}

    signed = spark.createDataFrame([(p - (p >> 63 << 64),) for p in made], "print long")
    found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_links(signed).collect()]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert groups(found) == groups((a, b) for a in made for b in made if a < b and (a ^ b).bit_count() <= 2)


def test_lookups_of_fingerprints_are_not_sent_to_every_task(spark):
    plan = simhash.near_links(spark.range(200).select(F.col("id").alias("print")))._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "segment#" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_quality_counts_and_order(spark):
    text = "a bé c a bé c\nx # | y\n\nx # | y\n"
    m = quality.measure(text.encode())
    assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == (14, 16, 4, 1, 14)
    assert quality.repeated_words(quality.Hashes(quality.BYTE_CODES[:3]).windows(1)) == 0
    good = " ".join(f"word{i}" for i in range(80))
    odd = " ".join(f"{i}%%%" for i in range(80))
    made = [(1, good, None, "x"), (2, odd, None, "x"), (3, "short", None, "x"), (4, None, None, None), (5, "", None, None)]
    got = {r.doc_id: r for r in quality.judge_quality(spread(spark, made), sampled=1.0).collect()}
    assert {i: r.kept for i, r in got.items()} == {1: True, 2: False, 3: False, 4: False, 5: False}
    assert [got[i].base_failed for i in (1, 2, 3, 4)] == [False, False, True, True]
    assert sorted(quality.rule_order(spread(spark, made), sampled=1.0)) == sorted(quality.RULES)


def test_language_of_held_out_texts(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi", "ta"], "bb": ["sch", "ung", "ver", "ei"], "cc": ["né", "ço", "eau", "è"]}
    made = []
    for i in range(240):
        name = "abc"[i % 3] * 2
        words = ["".join(rng.choices(syllables[name], k=rng.randint(1, 3))) for _ in range(60)]
        made.append((i, " ".join(words), None, name))
    documents = spread(spark, made)
    model = language.fit_centroids(documents.where("doc_id < 180"), language_column="label", clusters=2)
    found = language.identify_languages(documents.where("doc_id >= 180"), model).collect()
    assert sum(r.lang_pred == r.label for r in found) == 60 and not any(r.rejected for r in found)
    odd = [(1, None, None, None), (2, "", None, None), (3, "12 34! ½ ² ①", None, None), (4, "日本語の文章です" * 90, None, None)]
    found = {r.doc_id: r for r in language.identify_languages(spread(spark, odd), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(r.rejected for r in found.values())
    nothing = language.fit_centroids(documents.where("false"), language_column="label")
    assert language.identify_languages(documents.limit(1), nothing).first().lang_pred == "und"


def test_language_left_out_of_learning_is_rejected(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).where("n_chars > 200")
    model = language.fit_centroids(documents.where("lang != 'es' and doc_id % 2 = 0"))
    found = language.identify_languages(documents.where("doc_id % 2 = 1"), model)
    shares = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert shares.pop("es") > 0.9 and len(shares) == 3 and max(shares.values()) < 0.02


def test_crowded_buckets_are_spread_and_stay_exact(spark):
    """One passage with other words around it in every document, most of them in one partition."""
    rng = random.Random(21)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    passage = [word() for _ in range(90)]
    texts = [" ".join([word() for _ in range(70)] + passage[rng.randint(0, 9) :] + [word() for _ in range(70)]) for _ in range(120)]
    texts[30:34] = [texts[110]] * 4
    made = [(i, text, None, None) for i, text in enumerate(texts)]
    parts = [spark.createDataFrame(made[a:b], SCHEMA).coalesce(1) for a, b in ((0, 3), (3, 6), (6, 115), (115, 120))]
    documents = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    seen, want = set(), {}
    for doc, text, *_ in made:
        words = text.split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + j for i, window in enumerate(windows) if window in seen for j in range(50)}
        want[doc] = " ".join(w for i, w in enumerate(words) if i not in gone)
        seen.update(windows)
    got = substring_dedup.remove_shared_passages(documents).collect()
    assert {r.doc_id: r.kept for r in got} == want


def test_a_flush_leaves_two_blocks_in_a_crowded_bucket():
    import numpy as np

    bucket = np.array([7] * 500 + [8] * repeats.CROWD + [9], np.uint64)
    places = np.arange(len(bucket), dtype=np.int64)
    context = repeats.mix(places.astype(np.uint64) + np.uint64(5))
    batch = repeats.fold([(bucket, context, places, places, places)], within_document=True).to_pydict()
    assert len(batch["doc"]) == len(bucket) and repeats.KNOWN not in batch["state"]
    assert [batch["bucket"].count(b) for b in (7, 8, 9)] == [2, repeats.CROWD, 1]
    assert batch["state"].count(repeats.CROWDED) == 498


def test_contamination_matches_exact_containment(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randint(6, 70)))) for i in range(40)] + [(90, "too short"), (91, None)]
    made = []
    for i in range(150):
        words = [word() for _ in range(rng.choice([5, 100, 3000]))]
        if i % 3 == 0:
            passage = items[i % 40][1].split()
            if i % 2:
                passage[len(passage) // 2] = "changed"
            at = rng.randrange(len(words))
            words[at:at] = passage
        made.append((i, " ".join(words).title(), None, None))
    made += [(300, None, None, None), (301, "", None, None)]

    def grams(text):
        words = (text or "").lower().split()
        return set(zip(*(words[i:] for i in range(5))))

    want = {(d, i) for d, text, *_ in made for i, item in items if grams(item) and len(grams(item) & grams(text)) >= 0.8 * len(grams(item))}
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.contaminated(spread(spark, made), benchmark).collect()
    assert len(want) > 30 and {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    assert contamination.contaminated(spread(spark, made), benchmark.where("false")).count() == 0


def test_contamination_ignores_case_of_accented_letters(spark):
    item = "ÉCOLE Über Ñandú straße ÅNGSTRÖM żółw ΟΔΟΣ Ёлка"
    made = [(1, f"before {item} after", None, None), (2, f"before {item.lower()} after", None, None)]
    made += [(3, f"before {item.swapcase().replace('STRASSE', 'STRAßE')} after", None, None), (4, "école über", None, None)]
    for text in (item, item.lower()):
        benchmark = spark.createDataFrame([(7, text)], "item_id long, text string")
        got = contamination.contaminated(spread(spark, made), benchmark, least=1.0).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 3]


def test_rows_without_an_id_or_with_equal_ids_are_told_apart(spark, tmp_path):
    rng = random.Random(13)
    item, *texts = [" ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(6)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leak = f"{texts[4]} {item}"
    made = [(1, texts[0]), (1, texts[1]), (1, leak), (None, texts[2]), (None, texts[3]), (None, leak), (2, texts[0])]
    docs = spread(spark, [(*row, None, None) for row in made])
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), r.text) for r in clean) == sorted((str(i), t) for i, t in made if t != leak)
    single = corpus_pipeline.one_of_near_copies(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in single) == sorted({t for _, t in made})
    assert {r.doc_id for r in single if r.text == texts[0]} == {1}


def test_items_of_one_or_two_shingles_are_always_candidates():
    import numpy as np

    rng = random.Random(12)
    texts = [" ".join(f"i{i}w{j}" for j in range(5 + i % 2)).encode() for i in range(2000)]
    grams = lambda text: contamination.Hashes(contamination.word_codes(text)).windows(5)
    signatures = [contamination.item_signature(grams(text))[:2] for text in texts]
    sieve = np.zeros(contamination.SIEVE >> 6, np.uint64)
    for value in np.concatenate([part for signature in signatures for part in signature]).tolist():
        for slot in (value % contamination.SIEVE, (value >> 32) % contamination.SIEVE):
            sieve[slot >> 6] |= np.uint64(1 << (slot & 63))
    for (keys, _), text in zip(signatures, texts):
        words = [b"%d" % rng.randrange(10**9) for _ in range(60)]
        at = rng.choice([0, 30, 60])
        found = contamination.document_keys(grams(b" ".join([*words[:at], text, *words[at:]])), sieve, [8])
        assert set(keys.tolist()) == set(found.tolist())
    assert not len(contamination.document_keys(np.arange(1, 9, dtype=np.uint64), sieve, [8]))


def test_repeated_rows_of_items_and_documents_are_matched_one_by_one(spark):
    item = " ".join(f"word{i}" for i in range(20))
    made = [(1, f"before {item} after", None, None)] * 2 + [(None, item, None, None), (2, "something else altogether in here", None, None)]
    benchmark = spark.createDataFrame([("a", item), ("a", item), (None, item), ("b", None)], "item_id string, text string")
    got = contamination.contaminated(spread(spark, made), benchmark).collect()
    assert sorted((str(r.doc_id), str(r.item_id)) for r in got) == sorted(
        (doc, item) for doc in ("1", "1", "None") for item in ("a", "a", "None")
    )


def test_pieces_restore_every_text(spark):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_pieces(model_file)
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["Hello  world ", "a\n\tb", " x", "日本🙂 é", "", "   ", "w" * 300, "the thing " * 50, "line\r\nline"]
    made = [(i, t, None, "x") for i, t in enumerate(texts)] + [(50, None, None, None), (51, "a▁b ▁", None, None)]
    plain = pieces.encode(spread(spark, made), vocabulary, dropout=0.0).where("doc_id < 50").collect()
    assert {r.doc_id: r.token_ids for r in plain} == {i: library.encode(t) for i, t in enumerate(texts)}
    encoded = {}
    for seed in (1, 1, 2):
        result = pieces.decode(pieces.encode(spread(spark, made), vocabulary, dropout=0.3, seed=seed), vocabulary).collect()
        assert all(r.decoded == r.text for r in result) and len(result) == len(made)
        encoded.setdefault(seed, []).append({r.doc_id: r.token_ids for r in result})
    assert encoded[1][0] == encoded[1][1] != encoded[2][0]
    both = pieces.round_trip(spread(spark, made), vocabulary, dropout=0.3, seed=1)
    assert both.columns == ["doc_id", "kept", "label", "token_ids", "restored"]
    rows = both.collect()
    assert {r.doc_id: r.token_ids for r in rows} == encoded[1][0] and all(r.restored for r in rows)


def test_every_occurrence_of_a_word_drops_merges_on_its_own(spark):
    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = [(i, "government " * 1000, None, None) for i in range(3)]
    rows = pieces.encode(spread(spark, made), vocabulary, dropout=0.3).collect()
    assert len({tuple(r.token_ids) for r in rows}) == 3
    for row in rows:
        text = "\t".join(vocabulary.decoded[i].decode() for i in row.token_ids)
        assert len(set(text.split("\t "))) > 50


def test_each_place_gets_the_merges_of_its_own_key():
    import numpy as np

    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["the government of the people " * 40, "", "é日本 a " + "long" * 30 + " the", "a " * 20000]
    keys = np.arange(4, dtype=np.uint64)
    ids, sizes = pieces.Segmenter(vocabulary, 0.2, 3).encode([t.encode() for t in texts], keys)
    words = [[" " + w for w in t.split()] + [" "] * t.endswith(" ") for t in texts]
    own = pieces.word_keys(keys, np.array([len(w) for w in words]), 3)
    merged = [pieces.merge_long(w, own[i : i + 1], vocabulary, 0.2) for i, w in enumerate(sum(words, [])[:250])]
    want = vocabulary.with_bytes(np.array(sum(merged, [])), np.zeros(sum(map(len, merged)), int))[0]
    assert ids[: len(want)].tolist() == want.tolist()
    assert abs((ids[-sizes[3] :] == vocabulary.ids["▁a"]).sum() / 20000 - 0.8) < 0.015


def test_batches_are_cut_by_length():
    import pyarrow as pa

    texts = ["a" * 700_000, None, "b" * 700_000, "", "c" * 3_000_000, "d", "e"]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    cut = list(pieces.parts([batch, batch.slice(0, 0)], 0))
    assert [t for p in cut for t in p.column(0).to_pylist()] == texts
    assert len(cut) == 3
    assert all(sum(len(t or "") for t in p.column(0).to_pylist()[1:]) <= pieces.SIDE_BY_SIDE for p in cut)


def test_long_and_short_chunks_merge_alike():
    import numpy as np

    vocabulary = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(10)
    chunks = sorted({" " * rng.randint(0, 5) + "".join(rng.choices(["th", "er", "é", "日", "▁", "!"], k=9)) for _ in range(300)})
    keys = np.array([zlib.crc32(c.encode()) for c in chunks], np.uint64)
    symbols, own = pieces.merge_words(chunks, keys, vocabulary, 0.3)
    for i, chunk in enumerate(chunks):
        assert symbols[own == i].tolist() == pieces.merge_long(chunk, keys[i : i + 1], vocabulary, 0.3)


def test_digest_of_kept_bytes(spark, rows, tmp_path):
    spread(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = suffix_dedup.deduplicated_documents(spark, str(tmp_path)).where(F.col("doc_id") == 200).first()
    assert result[1:] == (0, 0, 0, hashlib.sha256(b"").hexdigest())
