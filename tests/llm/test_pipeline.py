"""Every stage of the corpus pipeline and the whole of it, on documents made up here."""

import random

import pytest

import corpus_pipeline

EXTRA = ["score", "kept", "row_key", "removed", "Lang_Pred", "rejected", "containment"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in EXTRA)
SYLLABLES = {"aa": ["ka", "lo", "mi", "ta", "ru"], "bb": ["sch", "ung", "ver", "ei", "zö"]}


@pytest.fixture(scope="module")
def made():
    rng = random.Random(1)

    def text(lang, n=80):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(n))

    rows = {i: (text("ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(120)}
    item = text("aa", 30)
    rows[200] = (rows[6][0], "aa")  # an exact copy
    rows[201] = (f"{text('bb')} {rows[7][0][:300]} {text('bb')}", "bb")  # repeats a passage of an earlier one
    rows[202] = (f"{text('aa')} {item} {text('aa')}", "aa")  # holds a benchmark item
    rows[203], rows[204], rows[205] = (None, "aa"), ("12 34", "aa"), ("", None)
    return [(i, t, lang, "s", len(t or ""), *(f"{c}{i}" for c in EXTRA)) for i, (t, lang) in rows.items()], item


@pytest.fixture
def root(spark, made, tmp_path):
    rows, item = made
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_keep_clean_documents_with_all_their_columns(spark, made, root):
    rows = {r[0]: r for r in made[0]}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    gone = {"language": {203, 204, 205}, "near copies": {200}, "repeated strings": set(), "benchmark items": {202}}
    left = set(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, root).collect(), docs.schema)
        assert docs.schema.simpleString() == f"struct<{SCHEMA.replace(' string', ':string').replace(' long', ':bigint').replace(', ', ',')}>"
        left -= gone[name]
        found = {tuple(r)[0]: tuple(r) for r in docs.collect()}
        assert set(found) == left and all(found[i][5:] == rows[i][5:] for i in found), name
    changed = {i for i in found if found[i][1] != rows[i][1]}
    assert changed == {201} and rows[7][1][10:290] not in found[201][1] and found[201][4] == len(found[201][1])


def test_whole_run(spark, root):
    result = corpus_pipeline.run(spark, root)
    assert result.columns == ["doc_id", "lang", "source", "token_ids"] and result.count() == 121


def test_no_documents_give_no_result(spark, root, tmp_path):
    nothing = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, root).count() == 0, name
