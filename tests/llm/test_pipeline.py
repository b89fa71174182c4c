"""Each stage of the pipeline on small made-up documents, odd rows included, and all stages together."""

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from corpus import SCHEMA, words

PASSAGE = "the quick brown fox jumps over the lazy dog near an old river bank today"
SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def prose(rng):
    return " ".join(f"The {words(rng, 8)}, and {words(rng, 6)}." for _ in range(8))


def noise(rng):
    return " ".join(f"#{rng.randrange(10 ** 6)}$$ %%{rng.randrange(99)}|| <<>>" for _ in range(60))


@pytest.fixture(scope="module")
def folder(spark):
    """Documents 0 to 299, every third of them noise, with their labels and one benchmark item."""
    rng, path = random.Random(6), tempfile.mkdtemp(prefix="trellis-pipeline-")
    texts = [noise(rng) if i % 3 == 0 else prose(rng) for i in range(300)]
    texts[4] = texts[1]                                   # an exact copy
    texts[5] = texts[2].replace("The", "the")             # differs by capitals only
    texts[7] = f"{texts[7]} {PASSAGE.upper()} {texts[7]}"  # holds the benchmark item
    texts[10] = texts[8] + "\n" + texts[10]               # holds a line of document 8
    rows = [(i, text, "en", "s", len(text)) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id bigint, quality int").write.parquet(
        f"{path}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_low_quality_goes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("Predicted", F.lit("x"))
    kept = pipeline.drop_low_quality(spark, docs.unionByName(docs.filter("doc_id < 9")), folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([i for i in range(300) if i % 3] + [i for i in range(9) if i % 3])


def test_repeated_lines_go(spark, folder):
    line = "a line that several documents hold"
    rows = [(1, f"{line}\nown words of one"), (2, f" {line.upper()} "), (3, f"{line}\nown words of three"), (4, None), (5, ""),
            (None, f"{line}\nlast"), (1, f"{line}\nown words of one")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    kept = pipeline.drop_lines(spark, docs, folder)
    found = sorted(((r.doc_id or 99, r.text, r.n_chars) for r in kept.collect()))
    first = f"{line}\nown words of one"
    assert found == [(1, first, len(first)), (1, first, len(first)), (3, "own words of three", 18), (4, "", 0), (5, "", 0),
                     (99, "last", 4)]
    assert kept.columns == docs.columns


def test_lines_are_cut_once(spark, folder):
    kept = pipeline.drop_lines(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_one_of_each_group_of_near_duplicates_stays(spark, folder):
    rng = random.Random(1)
    long = words(rng, 400)
    rows = [(3, long), (8, long.upper()), (8, long), (5, words(rng, 400)), (6, None), (7, " "), (None, long)]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    assert ids(pipeline.drop_near_duplicates(spark, docs, folder)) == [3, 5, 6, None]


def test_benchmark_passages_go(spark, folder):
    rows = [(1, f"so {PASSAGE}"), (2, PASSAGE.replace("dog", "cat")), (3, None), (4, PASSAGE.upper()), (None, PASSAGE), (5, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    assert ids(pipeline.drop_contaminated(spark, docs, folder)) == [2, 3, 5]


def test_stages_take_an_empty_table(spark, folder, no_docs):
    for _, stage in pipeline.STAGES:
        assert stage(spark, no_docs, folder).count() == 0


def test_all_stages(spark, folder):
    before = spark.conf.get(SETTING)
    packed = pipeline.run(spark, folder).select("doc_id", "sequence_id", "offset", "length").collect()
    assert {r.doc_id for r in packed} == {i for i in range(300) if i % 3} - {4, 5, 7}
    for sequence in {r.sequence_id for r in packed}:
        pieces = sorted((r.offset, r.length) for r in packed if r.sequence_id == sequence)
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    assert spark.conf.get(SETTING) == before
