"""Shards hold every document once, stay under their limit and split only where needed."""

import random
from collections import defaultdict

import pytest

from tickframe.llm.sharding import assign_shards, write_shards


@pytest.mark.parametrize("limit", [300, 5000, 10**9])
def test_shards(documents, limit):
    rng = random.Random(limit)
    texts = [None, "", "é" * 400] + ["x" * rng.choice([1, 10, 200]) for _ in range(500)]
    rows = assign_shards(documents(texts).repartition(4), limit).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shards = defaultdict(list)
    for r in rows:
        assert r.text_bytes == len((texts[r.doc_id] or "").encode()) and len(r.shard) == r.shard_bits
        shards[r.shard].append(r.text_bytes)
    for name, sizes in shards.items():
        assert sum(sizes) <= limit or len(sizes) == 1
        assert not any(name != other and other.startswith(name) for other in shards)
        if name:  # the shard it was split from was over the limit
            assert sum(sum(s) for other, s in shards.items() if other.startswith(name[:-1])) > limit


def test_rows_that_cannot_be_told_apart_share_a_shard(spark):
    rows = [(None, "x" * 50)] * 3 + [(7, "y" * 50)] * 3 + [(None, None)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 60).collect()
    assert len(found) == 7 and len({r.shard for r in found if r.doc_id == 7}) == 1


def test_files(documents, spark):
    from tickframe.session import run_dir

    path = run_dir(spark, "shards-test")
    write_shards(documents(["x" * 40] * 50), path, 200)
    found = spark.read.parquet(path)
    assigned = assign_shards(documents(["x" * 40] * 50), 200).collect()
    assert {(r.doc_id, r.shard) for r in found.collect()} == {(r.doc_id, "p" + r.shard) for r in assigned}
    assert found.count() == 50 and found.select("_metadata.file_path").distinct().count() == found.select("shard").distinct().count()


def test_own_columns(spark):
    rows = spark.createDataFrame([(1, "ab", 7, 8, "mine", 9)], "doc_id long, text string, depth int, _hash int, Shard string, hash int")
    found = assign_shards(rows, 10)
    assert found.columns == ["doc_id", "text", "depth", "_hash", "hash", "text_bytes", "shard_bits", "shard"]
    assert found.first()[:] == (1, "ab", 7, 8, 9, 2, 0, "")


def test_empty_table(documents):
    assert assign_shards(documents([]), 10).collect() == []
