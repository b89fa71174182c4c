import numpy as np
from pyspark.sql import functions as F

from corpus import with_repeats_and_null_ids
from trellis.llm.sharding import permute, row_number_at, shard_rows


def test_permutation_and_its_inverse():
    for count in (1, 2, 3, 17, 1000, 4097):
        out = permute(np.arange(count), count, seed=5)
        assert sorted(out) == list(range(count))
        assert (permute(out, count, seed=5, inverse=True) == np.arange(count)).all()
    assert (permute(np.arange(1000), 1000, 5) != permute(np.arange(1000), 1000, 6)).any()


def stored(spark, df, tmp_path, files=4):
    df.repartition(files).write.parquet(str(tmp_path / "t"))
    return spark.read.parquet(str(tmp_path / "t"))


def test_every_row_gets_one_place(spark, docs, tmp_path):
    table = stored(spark, with_repeats_and_null_ids(docs), tmp_path)
    out = shard_rows(table, 7, seed=3)
    assert [c.lower() for c in out.columns].count("shard") == 1
    rows = out.collect()
    n = table.count()
    assert sorted(r.row_number for r in rows) == list(range(n))
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(row_number_at(r.shard, r.slot, 7, n, 3) == r.row_number for r in rows[:50])
    key = lambda df: sorted(map(repr, df.select("doc_id", "text", "lang", "source", "n_chars").collect()))
    assert key(out) == key(table)


def test_places_do_not_depend_on_how_files_are_split(spark, docs, tmp_path):
    table = stored(spark, docs, tmp_path)
    before = {r.doc_id: (r.shard, r.slot) for r in shard_rows(table, 5).collect()}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        again = shard_rows(spark.read.parquet(str(tmp_path / "t")), 5)
        assert {r.doc_id: (r.shard, r.slot) for r in again.collect()} == before
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_empty_table(spark, no_docs, tmp_path):
    assert shard_rows(stored(spark, no_docs, tmp_path), 5).count() == 0
