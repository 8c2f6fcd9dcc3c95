"""Jobs that keep their results give the batch result after more data lands.

The trades and bars are made up for the test.
"""

import datetime as dt
import os
import random
import tempfile

import compare as C
import pytest

from tickframe.plans import batch
from tickframe.sources import storage as ST

START = dt.datetime(2024, 3, 4, 14, tzinfo=dt.timezone.utc)


def landed(spark, folder, table, rows, ddl, part):
    path = os.path.join(folder, f"{table}.parquet")
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append" if part else "errorifexists").parquet(path)


def trades(rng, first, minutes, symbols):
    rows = []
    for minute in range(first, first + minutes):
        for sym in symbols:
            for _ in range(2):
                ts = START + dt.timedelta(minutes=minute, seconds=rng.randint(0, 59))
                rows.append((rng.getrandbits(40), sym, ts, round(10 + rng.random(), 2), rng.choice([None, 0, 100, 7]), rng.choice([1, 2]), [], ts))
    return sorted(rows, key=lambda r: r[-1])


TRADES = "trade_id long, sym string, ts timestamp, price double, size long, venue_id int, conditions array<int>, received_at timestamp"
BARS = "s timestamp, o double, h double, l double, c double, sym string, batch_id long, landed_at timestamp"


def same(got, want):
    extra, missing, n_extra, n_missing = C.differences(C.rows_of_df(got, want.columns), C.rows_of_df(want, want.columns))
    assert not n_extra and not n_missing, (extra, missing)


def test_interrupted_write_is_never_read(spark):
    table = tempfile.mkdtemp(prefix="table-", dir="/tmp")
    rows = spark.range(5)
    rows.write.parquet(f"{table}/_attempt-1")  # an attempt that was stopped before it was renamed
    ST.write_batch(rows, table, 3)
    ST.write_batch(rows, table, 3)
    assert ST.read_batches(spark, table, rows.schema).count() == 5
