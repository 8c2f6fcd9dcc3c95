"""The corpus pipeline removes what each stage is for, and nothing else."""

import random
import re

import pytest

import corpus_pipeline
from tickframe.session import run_dir

OWN = "n_words string, kept string, _words int, doc int, row int"


def prose(rng, n_words=200):
    """Made-up prose: common English words between invented ones."""
    common = "the of and to in is that for it was".split()
    words = [rng.choice(common) if rng.random() < 0.4 else "".join(rng.choices("aeioustrnl", k=6)) for _ in range(n_words)]
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(5)
    clean = [prose(rng) for _ in range(30)]
    question = prose(rng, 40)
    notice = "Subscribe to our letter and never miss a story about the sea again."
    texts = dict(enumerate(clean))
    texts |= {
        30: re.sub(" ", "%%% ", prose(rng)), 31: None, 32: "", 33: "too short",
        40: clean[0], 41: clean[1].rsplit(" ", 1)[0] + " changed.",
        50: prose(rng) + " " + question,
        60: prose(rng) + "\n" + notice, 61: notice + "\n" + prose(rng), 62: prose(rng) + "\n" + notice,
    }
    rows = [(i, t, "en", "web", len(t or ""), "own", "no", 3, 4, 5) for i, t in texts.items()]
    path = run_dir(spark, "pipeline-test")
    ddl = f"doc_id long, text string, lang string, source string, n_chars long, {OWN}"
    spark.createDataFrame(rows, ddl).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.schema.simpleString() == docs.schema.simpleString()
        docs = after.checkpoint()
        left.append({r.doc_id for r in docs.collect()})
    everything = set(range(30)) | {40, 41, 50, 60, 61, 62}
    # the whole text of 40 repeats an earlier line
    assert left == [everything, everything - {40}, everything - {40, 41}, everything - {40, 41, 50}]
    rows = {r.doc_id: r for r in docs.collect()}
    assert all((r.n_words, r.kept, r._words, r.doc, r.row) == ("own", "no", 3, 4, 5) for r in rows.values())
    assert ["Subscribe" in rows[i].text for i in (60, 61, 62)] == [True, False, False]
    assert all(r.n_chars == len(r.text) for r in rows.values())


def test_run_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == set(range(30)) | {60, 61, 62}
    held = {}
    for p in pieces:
        held[p.doc_id] = held.get(p.doc_id, 0) + p.length
    assert all(held[p.doc_id] == p.doc_tokens for p in pieces)


def test_empty_table(spark, folder):
    path = run_dir(spark, "pipeline-test")
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, path).collect() == []
