"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a table; ``run`` writes it as Parquet
under the shared work folder and the next stage reads it from there. All stages but the
last return the columns of ``documents``, and own columns with them. Rows with a null or empty
text go at the first stage, of repeated rows one stays at the third, and an empty table
stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.contamination import benchmark_hits, contaminated
from tickframe.llm.lines import drop_repeated_lines
from tickframe.llm.packing import pack
from tickframe.llm.quality import judge
from tickframe.llm.similar import similar_groups
from tickframe.session import run_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules. Their own columns come back as they were, whatever their names."""
    return judge(docs.select("text", "lang", F.struct("*").alias("document"))).where("kept").select("document.*")


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of runs of lines; documents left without text go."""
    rest = drop_repeated_lines(docs).where(F.trim("text", F.lit(" \t\n\x0b\f\r")) != "")
    return rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies."""
    return docs.join(similar_groups(docs).where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark texts cover less than a twentieth."""
    hits = benchmark_hits(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(hits.where(contaminated()).select("doc_id"), "doc_id", "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents with their token ids, in sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", delete_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = run_dir(spark, "corpus_pipeline", data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
