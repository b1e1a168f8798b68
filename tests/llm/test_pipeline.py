"""The corpus pipeline on small documents made up for these tests, odd ones among them."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abdeiklmnorstu", k=RANDOM.randint(2, 8))) for _ in range(300)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n)).capitalize() + "."


ITEM = prose(30)
GOOD = [prose(100) for _ in range(40)]
ODD = [
    *[(100, GOOD[0]), (101, GOOD[1] + " More."), (102, prose(60) + " " + ITEM + " " + prose(60)), (103, prose(80) + " Write to jo.doe7@example.com")],
    *[(104, None), (105, ""), (106, " \n "), (107, "too short"), (108, prose(20_000)), (109, "x@a" + ".a" * 8000)],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_what_they_should(spark, folder):
    rows = [(i, t, "en" if i % 7 else None, "s", len(t or "")) for i, t in [*enumerate(GOOD), *ODD]]
    docs, left = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = {r.doc_id for r in docs.collect()}
    good = set(range(len(GOOD)))
    assert good | {100, 101, 102, 103} <= left["quality rules"] and not left["quality rules"] & {104, 105, 106, 107, 109}
    assert left["near duplicates"] == left["quality rules"] - {100, 101}
    assert left["benchmark decontamination"] == left["near duplicates"] - {102}
    assert left["pseudonyms"] == left["benchmark decontamination"]
    assert "jo.doe7@" not in docs.where("doc_id = 103").first().text


def test_whole_run_on_full_and_empty_tables(spark, folder, tmp_path):
    for name, rows in (("empty", []), ("full", [(i, t, "en", "s", len(t)) for i, t in enumerate(GOOD)])):
        path = str(tmp_path / name)
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
        found = corpus_pipeline.run(spark, path)
        assert {r.doc_id for r in found.select("doc_id").distinct().collect()} == {r[0] for r in rows}
