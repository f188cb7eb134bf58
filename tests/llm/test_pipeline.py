"""The corpus pipeline, stage by stage, on a small table, on odd rows, and on planted cases."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages(spark, folder):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, data_dir)
        assert after.dtypes == docs.dtypes, name
        docs = after.checkpoint()
        assert 0.5 * before < docs.count() <= before, name
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def words(name: str, count: int = 40) -> str:
    return " ".join(f"{name}{i}" for i in range(count))


# All texts, labels and the address below are made up for the test.
EXAM = words("exam", 12)
ROWS = [(1, words("a")), (2, words("a") + " more"), (3, words("a")), (3, words("b")), (4, words("c")), (4, words("c")), (None, words("d")),
        (None, words("d")), (5, "Q " + EXAM + " A"), (None, EXAM), (5, words("e")), (6, None), (6, None), (7, ""), (8, "write to jo@example.org now")]


@pytest.fixture()
def planted(spark, scratch_dir):
    """A folder with documents, whose toxic ones all hold one word, and a column named like a stage's own."""
    rows = [(i, t, 5.0) for i, t in ROWS] + [(100 + i, f"{words(f't{i}x', 9)}. you {'grobble' if i % 4 == 0 else 'friend'} {i}.", 5.0) for i in range(80)]
    spark.createDataFrame(rows, "doc_id long, text string, toxicity double").withColumn("n_chars", corpus_pipeline.F.length("text").cast("long")).repartition(
        3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(60)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("x", EXAM)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    return scratch_dir


def test_what_each_stage_drops(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    rows = lambda frame: sorted(((r["doc_id"], r["text"]) for r in frame.where("doc_id IS NULL OR doc_id < 100").collect()), key=str)
    clean = corpus_pipeline.remove_toxic(spark, docs, planted)
    assert rows(clean) == sorted(ROWS, key=str) and {r["toxicity"] for r in clean.collect()} == {5.0}
    assert {r["doc_id"] for r in clean.where("doc_id >= 100").collect()} == {100 + i for i in range(80) if i % 4}

    once = [r for i, r in enumerate(ROWS) if i not in (1, 2, 5, 7)]
    exam = [r for r in ROWS if r[1] and EXAM in r[1]]
    for given in (docs, docs.repartition(5)):  # from files, and not
        kept = rows(corpus_pipeline.remove_near_duplicates(spark, given, planted))
        assert [r for r in kept if r not in exam] == sorted((r for r in once if r not in exam), key=str)
        assert rows(corpus_pipeline.remove_contaminated(spark, given, planted)) == sorted((r for r in ROWS if r not in exam), key=str)
    assert [t for i, t in rows(corpus_pipeline.mask_personal_data(spark, docs, planted)) if i == 8 and "@" in t] == []


def test_run_leaves_only_the_packed_pieces(spark, planted):
    pieces = corpus_pipeline.run(spark, planted)
    ids = {r["doc_id"] for r in pieces.collect()}
    assert {1, 3, 4, 5, 6, 7, 8, None} <= ids and 2 not in ids and 100 not in ids
    folder = os.path.dirname(os.path.dirname(pieces.inputFiles()[0].removeprefix("file://")))
    assert os.listdir(folder) == ["packing"]


def test_empty_table(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, planted).count() == 0, name
