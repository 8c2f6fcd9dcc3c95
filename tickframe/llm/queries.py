"""The corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.alignment import align_tokenizers
from tickframe.llm.contamination import benchmark_hits, contaminated
from tickframe.llm.language import score_texts
from tickframe.llm.licenses import find_licenses, license_digest
from tickframe.llm.lines import drop_repeated_lines
from tickframe.llm.packing import pack
from tickframe.llm.pages import extract_main_text
from tickframe.llm.passages import remove_repeated_spans
from tickframe.llm.quality import judge
from tickframe.llm.repetition import find_repetition
from tickframe.llm.sharding import write_shards
from tickframe.llm.similar import similar_groups
from tickframe.llm.tokenfiles import token_file_index, write_token_files
from tickframe.session import run_dir

SHARD_BYTES = 64 << 20


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lengths = batch.column("ids").to_pylist(), batch.column("length").to_pylist()
        sums = [zlib.crc32(np.frombuffer(i, f"<u{len(i) // n}").astype("<u4").tobytes()) for i, n in zip(ids, lengths, strict=True)]
        yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(sums, pa.int64()))


def piece_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids, as 32-bit integers, in place of the ids."""
    return pieces.select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids").mapInArrow(
        _checksums, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids_crc32 long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens, sources in even proportion."""
    return piece_digest(pack(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), end_id=1))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or is released under."""
    return license_digest(find_licenses(_documents(spark, data_dir)))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as bit-packed token files, and the files' index read back."""
    path = run_dir(spark, "token_files", data_dir)
    write_token_files(_documents(spark, data_dir), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_file_index(spark, path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written in shards of at most ``SHARD_BYTES``, and the shard of each read back."""
    path = run_dir(spark, "document_shards", data_dir)
    write_shards(_documents(spark, data_dir), path, SHARD_BYTES)
    return spark.read.parquet(path).select("doc_id", "text_bytes", "shard_bits", F.substring("shard", 2, 64).alias("shard"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-copies of every document."""
    return similar_groups(_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return judge(_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_divergence", "word_divergence")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return remove_repeated_spans(_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without later copies of runs of lines."""
    return drop_repeated_lines(_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document occurs in benchmark texts, and in which."""
    found = benchmark_hits(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is by a model learned from six sevenths of them."""
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return score_texts(_documents(spark, data_dir), learn)


def repetition_summary(docs: DataFrame) -> DataFrame:
    """Per document its longest run of repeated words, and digests of all runs and of the text without repeats."""
    found = find_repetition(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r.length).alias("less"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.withColumn("longest", longest).select(
        "doc_id", "n_words", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").cast("long").alias("start"),
        (-F.col("longest.less")).cast("long").alias("length"), F.col("longest.period").cast("long").alias("period"),
        F.floor(F.lit(1000) * -F.col("longest.less") / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    found = align_tokenizers(_documents(spark, data_dir), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")
