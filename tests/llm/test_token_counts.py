"""Token counts against every possible segmentation, on texts made up here."""

import os
import random

from outbreak_analytics.llm import token_counts


def splits(text):
    if not text:
        yield []
    for i in range(1, len(text) + 1):
        for rest in splits(text[i:]):
            yield [text[:i], *rest]


def test_counts_match_the_best_of_all_segmentations():
    rng = random.Random(1)
    scores = {p: -rng.random() * 9 for p in ["a", "b", "ab", "ba", "aab", "bab", "abba", "é"]}
    unknown = min(scores.values()) - 10
    found = token_counts.matcher(scores)
    for _ in range(200):
        text = "".join(rng.choices("abéx", k=rng.randint(1, 8)))
        ways = [w for w in splits(text) if all(p in scores or p == "x" for p in w)]
        best = max(ways, key=lambda w: sum(scores.get(p, unknown) for p in w))
        assert token_counts.best_count(text, found, unknown) == len(best)


def test_odd_texts(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = [(1, None, "x"), (2, "", "x"), (3, "the", "x"), (4, "the the\n", "x"), (5, "\U0001f9ff", "x"), (5, "w" * 5000, "x")]
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), model)
    counts = {r.text: r.n_tokens for r in found.collect()}
    assert len(counts) == 6 and counts[None] == counts[""] == 0 < counts["the"]
    assert counts["the the\n"] == 2 * counts["the"] + 1
