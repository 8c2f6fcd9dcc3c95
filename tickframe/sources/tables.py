"""Readers of the stored input tables of a data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``; reads select
only the columns a job uses, so Parquet column pruning and filter pushdown
apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import ensure_utc

TABLES = ("trades", "feed_frames", "raw_bars", "instruments", "watchlist",
          "daily_responses", "events")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))
