"""What keeps tasks and shuffles small as tables grow."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from bars_fixtures import bars_df, zigzag
from tickframe.operators import bars as B
from tickframe.operators import indicators as I
from tickframe.operators import neighbours
from tickframe.operators import series as S
from tickframe.session import run_dir
from tickframe.sources import storage as ST


def test_as_of_join_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(S, "TASK_ROWS", 10)
    known = spark.range(200).select(F.lit("A").alias("sym"), F.timestamp_seconds("id").alias("since"), F.col("id").alias("v"))
    rows = known.select("sym", F.col("since").alias("at"))
    found = neighbours.as_of(rows, known, ["sym"], at="at", since="since")
    assert found.rdd.getNumPartitions() == 40
    assert sorted(r.v for r in found.collect()) == list(range(200))


def test_trades_are_shuffled_once_for_their_bars(spark):
    ddl = "sym string, trade_id long, ts timestamp, price double, size long"
    trades = spark.createDataFrame([("A", 1, dt.datetime(2024, 1, 1), 2.0, 3)] * 2, ddl)
    bars = B.trade_bars(trades)
    assert bars._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert [(r.o, r.volume, r.n_trades) for r in bars.collect()] == [(2.0, 3, 1)]


def test_all_days_of_a_micro_batch_are_written_once(spark):
    folder = run_dir(spark, "parts-test")
    days = spark.range(6).select("id", F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 3).cast("int")).alias("_date"))
    for rows in (days, days.withColumn("id", F.col("id") + 100)):  # the second is a replay
        ST.write_batch_parts(rows, folder, "_date", 7)
    found = spark.read.parquet(f"{folder}/_date=2024-01-02/_batch=7")
    assert sorted(r.id for r in found.collect()) == [1, 4]
    assert spark.read.parquet(folder).count() == 6


def _numbers(row, columns):
    return [float("-inf") if row[c] is None else row[c] for c in columns]
