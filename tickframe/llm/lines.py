"""Deleting later copies of repeated runs of lines.

Lines become ids (hashes), and prefix doubling names every run of 1, 2, 4, ... lines: a
run's name is that of its halves. Positions whose name occurs once drop out of the next
turn, so what is left are the intervals of the suffix array with a common prefix of that
length. Two overlapping names identify a run of any length.

Short lines are judged one by one. In clean texts, lines of a single word ("Yes.",
"References") or of marks alone ("}", "* * *") recur by chance and belong there; a whole
phrase that several documents have as a line of its own is boilerplate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.shared import stored

_BLANKS = " \t\x0b\f\r"
#: Two words or more, or a few characters of a script without spaces
_PHRASE = r"[\p{L}\p{N}].*\s.*[\p{L}\p{N}]|[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]{5}"


def _repeated(runs: DataFrame) -> DataFrame:
    """Runs (doc, a, b, name) whose name occurs more than once, with its first place and last document."""
    names = runs.groupBy("name").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "a")).alias("first"), F.max("doc").alias("last"))
    return runs.join(names.where("copies > 1").drop("copies"), "name")


def repeated_lines(documents: DataFrame, min_chars: int = 60) -> DataFrame:
    """(doc, line) of every line inside a run of ``min_chars`` characters or more that also
    begins earlier: in a document with a smaller id, or further up; and of every shorter line
    of two words or more that occurs earlier and in several documents. White space around a
    line doesn't count as characters."""
    lines = documents.where("doc_id is not null and text is not null").select(
        F.col("doc_id").alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("line", "text")).select(
        "doc", "line", F.xxhash64("text").alias("name"),
        F.length(F.trim("text", F.lit(_BLANKS))).cast("long").alias("n"), "text").withColumn(
        "phrase", (F.col("n") < min_chars) & F.col("text").rlike(_PHRASE)).drop("text")
    lines = lines.repartition("doc").dropDuplicates(["doc", "line"])
    until = F.sum("n").over(Window.partitionBy("doc").orderBy("line"))
    lines = lines.select("doc", "line", "name", "phrase", until.alias("after"), (until - F.col("n")).alias("before"))
    # the shortest runs with enough characters from each line on, and up to each line: together
    # they cover exactly the lines of all runs that are long enough
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_chars - 1)
    back = Window.partitionBy("doc").orderBy("after").rangeBetween(1 - min_chars, 0)
    lines = stored(lines.select(
        "doc", "line", "name", "phrase", "before", "after", F.max("line").over(ahead).alias("to"),
        F.max("after").over(ahead).alias("reached"), F.min("line").over(back).alias("from")))
    wanted = (lines.where(F.col("reached") - F.col("before") >= min_chars).select("doc", F.col("line").alias("a"), F.col("to").alias("b"))
              .union(lines.where(F.col("after") >= min_chars).select("doc", "from", "line")).where("a <= b").distinct())

    longest = wanted.agg(F.max(F.col("b") - F.col("a") + 1)).first()[0] or 0
    again = F.col("phrase") & (F.struct("doc", "a") > F.col("first")) & (F.col("first.doc") < F.col("last"))
    single = stored(_repeated(lines.select("doc", F.col("line").alias("a"), "name", "phrase")).select("doc", "a", "name", again.alias("again")))
    named = single.drop("again")
    found, size = [single.where("again").select("doc", F.col("a").alias("line"))], 1
    while size <= longest:
        head, tail = named.alias("head"), named.alias("tail")
        runs = wanted.where((F.col("b") - F.col("a") + 1).between(size, 2 * size - 1))
        runs = (runs.join(head, ["doc", "a"]).withColumnRenamed("name", "left").withColumn("half", F.col("b") - size + 1)
                .join(tail.select("doc", F.col("a").alias("half"), F.col("name").alias("right")), ["doc", "half"])
                .select("doc", "a", "b", F.xxhash64("left", "right", F.col("b") - F.col("a")).alias("name")))
        found.append(_repeated(runs).where(F.struct("doc", "a") > F.col("first"))
                     .select("doc", F.explode(F.sequence("a", "b")).alias("line")))
        size *= 2
        if size <= longest:
            pairs = named.alias("x").join(
                named.select("doc", (F.col("a") - size // 2).alias("a"), F.col("name").alias("next")), ["doc", "a"])
            named = stored(_repeated(pairs.select("doc", "a", F.xxhash64("name", "next").alias("name"))).select("doc", "a", "name"))
    return reduce(DataFrame.union, found).distinct()


def drop_repeated_lines(documents: DataFrame, min_chars: int = 60) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the later copies of repeated line runs.

    All rows and columns stay; texts lose whole lines and may become empty. Rows with a
    null doc_id or text stay as they are. Columns may have any names. Runs with fewer than ``min_chars`` characters stay, but
    for lines of two words or more that several documents have.
    """
    removed = repeated_lines(documents, min_chars).groupBy("doc").agg(F.collect_set("line").alias("removed"))
    rows = documents.select(F.struct("*").alias("row")).join(removed, F.col("row.doc_id") == F.col("doc"), "left")
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return rows.withColumn("lines", F.when(F.col("removed").isNotNull(), lines)).select(
        *(text.alias("text") if c == "text" else F.col("row")[c].alias(c) for c in documents.columns))
