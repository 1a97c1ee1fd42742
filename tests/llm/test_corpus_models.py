"""Quality network, resampling and whitening against brute force and held-out accuracy, on rows made up here."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from outbreak_analytics.llm import quality_network, resampling, spectrum, whitening


def symmetric(values):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.standard_normal((len(values), len(values))))[0]
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.random.default_rng(2).random(64), np.repeat([3.0, 2.0, 1.0, 0.0], 5), np.zeros(4), np.ones(1), np.r_[7.0, np.zeros(9)],
    10.0 ** -np.arange(12), np.array([1, -1, 1, -1, 0.0]), np.array([1, 1 + 1e-9, 1 + 1e-12, 2]),
])
def test_spectrum_matches_a_library_solver(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    found, vectors = spectrum.eigen(a)
    scale = max(np.linalg.norm(a), 1e-300)
    assert np.abs(found - np.linalg.eigvalsh(a)[::-1]).max() <= 1e-13 * scale
    assert np.linalg.norm(a @ vectors - vectors * found) <= 1e-12 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-12


def test_whitening_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    made = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(0, 1, (400, 6)) * [5, 3, 2, 1, 0.5, 0.1])]
    made += [made[7], made[7], (None, made[3][1], None)]
    odd = [(900, None, "x"), (901, [1.0] * 5, "x"), (902, [1.0] * 5 + [None], "x"), (903, [1.0] * 5 + [math.inf], "x"), (904, [], "x"), (905, [math.nan] * 6, "x")]
    vectors = spark.createDataFrame(made + odd, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit_whitening(vectors, components=4)
    result = whitening.whiten(vectors, model)
    assert result.columns == ["vec_id", "embedding", "whitened", "deviation"]
    rows = result.collect()
    x = np.floor(1024 * np.array([r.embedding for r in rows])).astype(int) + 100_000
    assert sorted(str(r.vec_id) for r in rows) == sorted(str(m[0]) for m in made) and model.n == len(made)
    assert [r.deviation for r in rows] == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = np.array([r.whitened for r in rows])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-9
    assert whitening.identity_error(result, 4) < 1e-9
    assert model.variances / model.total == pytest.approx(values[::-1][:4] / values.sum())


def test_whitening_of_too_few_or_equal_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    model = whitening.fit_whitening(same)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(same, model).collect()] == [([], 0)] * 5
    nothing = same.where("false")
    assert whitening.whiten(nothing, whitening.fit_whitening(nothing)).count() == 0
    far = whitening.Whitening(4, np.array([2**41, 0]), np.eye(2), np.ones(2), 2.0)
    assert far.deviations(np.array([[2**39, 5], [2**50, 0]])) == [400, None]


def text_features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(f.encode()) % 500 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_features_of_parts_are_those_of_the_whole(monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK", block)
    for text in ["", " ", "one", "One TWO, three-4 é! ÉÀ x", "a" * 50 + " b" * 30, "no end, no start " * 20, "日本 語🙂 Ωm"]:
        parts = list(resampling.features(text.encode(), 500))
        assert (sum(n for n, _ in parts), sorted(b for _, found in parts for b in found.tolist())) == (
            text_features(text)[0], sorted(text_features(text)[1])
        )


def test_resampling_matches_brute_force(spark):
    rng = random.Random(4)
    words = ["alpha", "Beta", "gamma", "É", "delta-7", "x"]
    made = [(i, " ".join(rng.choices(words[i % 3 :], k=rng.choice([3, 25, 60]))), "kept", "x") for i in range(300)]
    made += [(5, made[5][1], "again", "x"), (400, None, None, None), (401, "", None, None), (None, made[8][1], None, None)]
    aim = [(1, "x delta x delta x"), (2, None), (3, "gamma É")]
    documents = spark.createDataFrame(made, "doc_id long, text string, label string, rank string").repartition(5)
    target = spark.createDataFrame(aim, "item_id long, text string")
    s, t = (np.bincount(sum((text_features(r[1])[1] for r in rows), []), minlength=500) for rows in (made, aim))
    gains = [math.floor(1000 * math.log((b + 1) * (s.sum() + 500) / ((a + 1) * (t.sum() + 500)))) for a, b in zip(s.tolist(), t.tolist())]
    want = []
    for doc, text, label, _ in made:
        n, found = text_features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        u = (int(hashlib.sha256(f"9:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        want.append([doc, label, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None])
    able = sorted((w for w in want if w[2] >= 20), key=lambda w: (-w[5], w[0] is None, w[0]))
    for rank, row in enumerate(able[: len(able) * 30 // 100], 1):
        row[6] = rank
    result = resampling.resample(documents, target, percent=30, buckets=500, seed=9)
    assert result.columns == ["doc_id", "label", "n_words", "n_features", "weight", "score", "rank"]
    got = result.collect()

    def plain(rows):  # equal rows may take either rank
        return sorted((str(r[0]), *r[2:6]) for r in rows), sorted((r[6], str(r[0])) for r in rows if r[6])

    assert plain(got) == plain(want)
    assert resampling.resample(documents.where("false"), target).count() == 0
    assert resampling.resample(documents.where("doc_id < 3"), target, percent=10).where("rank is not null").count() == 0


def test_cutoff_is_found_wherever_it_lies(spark):
    rng = random.Random(5)
    for scores in ([rng.randint(0, 50) for _ in range(3000)], [7] * 500, list(range(900)), [1] * 800 + [2]):
        table = spark.createDataFrame([(s,) for s in scores], "score long")
        for drawn in (1, len(scores) // 4, len(scores)):
            assert resampling.lowest_drawn(table, len(scores), drawn) == sorted(scores, reverse=True)[drawn - 1]


def test_chunks_cover_every_place():
    for size in (0, 1, 255, 256, 257, 496, 497, 3000):
        text = bytes(random.Random(size).choices(range(1, 256), k=size))
        rows = quality_network.chunks(text)
        starts = [i for i in range(max(size - quality_network.WIDTH + 1, 0))]
        windows = {bytes(row[i : i + quality_network.WIDTH]) for row in rows for i in range(quality_network.CHUNK - quality_network.WIDTH + 1)}
        assert all(text[i : i + quality_network.WIDTH] in windows for i in starts)


def test_gradients_match_differences():
    rng = np.random.default_rng(6)
    network = quality_network.Network.fresh(rng)
    names = ["values", "filters", "bias", "weights", "offset"]
    for name in names:
        setattr(network, name, getattr(network, name).astype(float) + 0.01)
    texts = [quality_network.chunks(bytes(rng.integers(1, 256, n, np.uint8))) for n in (30, 700, 2000)] + [np.ones((3, 256), np.uint8)]
    rows, starts, labels = np.concatenate(texts), np.cumsum([0, *map(len, texts)])[:-1], np.array([1, 0, 1, 0])

    def loss():
        p = network.combined(network.pooled(rows), starts)[0]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, gradient in zip(names, network.gradients(rows, starts, labels)):
        weights = getattr(network, name)
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, sides = weights[at], []
        for change in (1e-6, -1e-6):
            weights[at] = before + change
            sides.append(loss())
        weights[at] = before
        assert gradient[at] == pytest.approx((sides[0] - sides[1]) / 2e-6, rel=1e-3), name


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)

    def text(good):
        words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(rng.choice([40, 300]))]
        return " ".join(w if good or rng.random() < 0.4 else f"{w}$$%" for w in words)

    made = [(i, text(i % 3 > 0), None, int(i % 3 > 0)) for i in range(600)]
    documents = spark.createDataFrame(made, "doc_id long, text string, score string, quality int").repartition(4)
    network = quality_network.fit_network(documents, documents.where("doc_id < 400"))
    result = quality_network.score_quality(documents.where("doc_id >= 400"), network)
    assert result.columns == ["doc_id", "text", "quality", "score"]
    rows = result.collect()
    assert len(rows) == 200 and sum((r.score >= 0.5) == r.quality for r in rows) >= 190
    late = "good words in this text " * 3000 + "junk$$% " * 3000  # what comes late counts as well
    odd = spark.createDataFrame([(1, None), (2, ""), (3, late), (4, late[:72000])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in quality_network.score_quality(odd, network).collect()}
    assert scores[1] == scores[2] and scores[3] < scores[4] and all(0 <= s <= 1 for s in scores.values())
    assert quality_network.fit_network(documents, documents.where("quality = 1")) is None
    assert quality_network.score_quality(odd, None).where(F.col("score") == 0.5).count() == 4
