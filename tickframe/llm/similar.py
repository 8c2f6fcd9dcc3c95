"""Groups of near-copies: texts whose sets of word runs are similar by Jaccard.

Candidates come from many global orders of the word runs. Under one order, two texts
with similarity s have the same first run (their prefix) with probability s. One filter
intersects a few such orders, so unrelated texts that share a common passage fall apart,
and so many filters are tried that all of them miss a pair at the limit with probability
``MISSED`` at most: at 0.8, 40 filters of 4 orders. Every candidate is then verified on the
full sets, so no false link is made.

A filter's bucket of equal prefixes is not expanded into pairs. Its texts are compared
with the bucket's smallest id; only buckets that still hold texts of different groups
are compared in full, in blocks, inside tasks that return links alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.shared import stored
from tickframe.llm.words import PLAIN, hashed_words, mix, shingles

MISSED = 1e-9
BLOCK = 1024


def _filters(percent: int) -> tuple[int, int]:
    """How many orders a filter intersects, and how many filters there are."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100: {percent}")
    limit = min(percent, 80) / 100
    orders = max(n for n in (1, 2, 3, 4) if n == 1 or limit**n >= 0.4)
    return orders, math.ceil(math.log(MISSED) / math.log(1 - limit**orders))


def _prefixes(runs: np.ndarray, factors: np.ndarray, orders: int) -> np.ndarray:
    """One key per filter: the first run under each of its orders, combined."""
    first = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(runs), 512):
        first = np.minimum(first, (factors[:, None] * runs[None, at : at + 512]).min(axis=1))
    key = np.arange(len(factors) // orders, dtype=np.uint64)
    for column in first.reshape(-1, orders).T:
        key = mix(key * np.uint64(31) + column)
    return key


def _sketches(width: int, percent: int):
    orders, filters = _filters(percent)
    factors = mix(np.arange(1, orders * filters + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, begins, words in hashed_words(batch.column(1), PLAIN):
                sets = [shingles(words[a:b], width) for a, b in zip(begins, begins[1:], strict=False)]
                keys = [_prefixes(s, factors, orders).view(np.int64) if len(s) else None for s in sets]
                content = [int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None for s in sets]
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(sets)), pa.array(map(len, sets), pa.int64()),
                     pa.array(content, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    ["id", "n", "content", "keys"])
    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, begins, words in hashed_words(batch.column(1), PLAIN):
                sets = [shingles(words[a:b], width).view(np.int64) for a, b in zip(begins, begins[1:], strict=False)]
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(sets)), pa.array(sets, pa.list_(pa.int64()))], ["id", "runs"])
    return run


def _links(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Similar pairs between two blocks, at most one between each text and each group."""
    sizes = [np.array([len(r) for r in side.runs]) for side in (left, right)]
    owner = [np.repeat(np.arange(len(n)), n) for n in sizes]
    values, place = np.unique(np.concatenate([*left.runs, *right.runs]), return_inverse=True)
    common = np.zeros((len(left), len(right)), np.float32)
    cut = len(owner[0])
    for at in range(0, len(values), 4096):
        tables = []
        for rows, mine in zip(owner, (place[:cut], place[cut:]), strict=True):
            here = (mine >= at) & (mine < at + 4096)
            table = np.zeros((rows[-1] + 1, 4096), np.float32)
            table[rows[here], mine[here] - at] = 1
            tables.append(table)
        common += tables[0] @ tables[1].T
    union = sizes[0][:, None] + sizes[1][None, :] - common
    alike = (100 * common >= percent * union) & (left.grp.values[:, None] != right.grp.values[None, :])
    a, b = np.nonzero(alike)
    found = pd.DataFrame({"a": left.id.values[a], "b": right.id.values[b], "g": right.grp.values[b]})
    return found.drop_duplicates(["a", "g"])[["a", "b"]]


def _cells(placed: DataFrame, mixed: DataFrame) -> DataFrame:
    """Which buckets are compared together: key, low, cell and its number of blocks.

    The buckets around one group (``low``) often hold the same texts again and again. They
    are merged, so that each text is sent once, unless that takes more comparisons."""
    held = placed.join(mixed, "key")
    outside = F.count_if(F.col("grp") != F.col("low"))
    apart = (held.groupBy("low", "key", "size").agg(outside.alias("outside"))
             .groupBy("low").agg(F.sum(F.col("size") * F.col("outside")).alias("apart"), F.min("key").alias("first")))
    merged = (held.select("low", "id", "grp").distinct()
              .groupBy("low").agg(F.count("*").alias("texts"), outside.alias("outside"))
              .join(apart, "low").where("texts * outside <= apart").select("low", "first", "texts"))
    return mixed.join(merged, "low", "left").select(
        "key", "low", F.coalesce("first", "key").alias("cell"),
        F.ceil(F.coalesce("texts", "size") / BLOCK).cast("int").alias("blocks"))


def similar_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id.

    A text's set holds its distinct runs of ``width`` words (letters A-Z as a-z); with
    fewer words it holds the whole text as one run. Texts link when
    100 * intersection >= ``percent`` * union, and component_id is the smallest id that
    links reach. Null, empty and blank texts have no runs and stay alone. Ids must be
    unique integers; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = stored(rows.mapInArrow(_sketches(width, percent), "id long, n long, content long, keys array<long>"))
    # equal sets count as one text, under their smallest id
    same = sketch.where("n > 0").groupBy("content", "n").agg(
        F.min("id").alias("rep"), F.min_by("keys", "id").alias("keys"))
    prefixes = same.select("rep", F.explode("keys").alias("key"))
    shared = prefixes.groupBy("key").agg(F.min("rep").alias("hub"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(prefixes.join(shared, "key").where("rep != hub").select("key", "hub", F.col("rep").alias("id")))

    pairs = stored(buckets.select("hub", "id").distinct())
    needed = pairs.select("id").union(pairs.select("hub")).distinct()
    sets = stored(rows.join(needed, "id").select("id", "text").mapInArrow(_full_sets(width), "id long, runs array<long>"))
    common = F.size(F.array_intersect("x.runs", "y.runs"))
    links = stored(
        pairs.join(sets.alias("x"), F.col("x.id") == pairs.hub).join(sets.alias("y"), F.col("y.id") == pairs.id)
        .where(100 * common >= percent * (F.size("x.runs") + F.size("y.runs") - common))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    groups = components(links)

    # buckets whose other texts fell into different groups: compare each text outside the
    # group with the smallest id, often the bucket's largest, with all the others
    placed = buckets.join(groups, buckets.id == groups.node, "left").select(
        "key", "id", F.coalesce("component", "id").alias("grp"))
    mixed = (placed.groupBy("key")
             .agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.count("*").alias("size"),
                  F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
             .where("low != high").groupBy("size", "members").agg(F.min("key").alias("key"), F.min("low").alias("low")))
    cells = _cells(placed, stored(mixed.select("key", "low", "size")))
    blocks = (placed.join(cells, "key").select(F.col("cell").alias("key"), "low", "id", "grp", "blocks").distinct()
              .withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int")))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = blocks.where("grp != low").select("key", "id", "grp", F.lit(0).alias("side"), F.col("own").alias("i"), F.explode(every).alias("j"))
    second = blocks.select("key", "id", "grp", F.lit(1).alias("side"), F.explode(every).alias("i"), F.col("own").alias("j"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block.side == 0], block[block.side == 1]
        return _links(left, right, percent) if len(left) and len(right) else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    more = (first.union(second).join(sets, "id").groupBy("key", "i", "j")
            .applyInPandas(compare, "a long, b long"))
    groups = components(stored(links.union(more)))

    members = sketch.where("n > 0").join(same.select("content", "n", "rep"), ["content", "n"]).join(
        groups, F.col("rep") == groups.node, "left").select("id", "n", F.coalesce("component", "rep").alias("component"))
    alone = sketch.where("n = 0").select("id", "n", "id")
    return members.union(alone).toDF(id_col, "n_shingles", "component_id")
