"""Joins in time, round trips and completed series on rows small enough to work out by hand."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tickframe.operators import backtest, neighbours
from tickframe.operators import bars as B
from tickframe.operators import watchlist as WL

T0 = dt.datetime(2024, 3, 4, 23, 59, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_as_of_equals_a_plain_loop(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["A", "A", "A", "a", "B", None]), at(rng.randrange(9000))) for i in range(300)]
    known = [(sym, at(s), s) for sym in ("A", "a") for s in rng.sample(range(9000), 40)]
    got = neighbours.as_of(spark.createDataFrame(rows + rows[:50], "id long, sym string, ts timestamp").repartition(4),
                           spark.createDataFrame(known, "sym string, since timestamp, v long"),
                           ["sym"], at="ts", since="since", copies="id", chunk_seconds=600)
    want = [(i, sym, max((v for k, s, v in known if k == sym and s <= ts), default=None)) for i, sym, ts in rows]
    assert sorted((r.id, r.sym, r.v) for r in got.collect()) == want


def test_round_trips(spark):
    """Crossings on both sides of midnight; the last upward one falls on the last bar."""
    macd = [1.0, -1.0, 1.0, 0.0, 1.0, -1.0, -1.0, 1.0, -1.0, 1.0]
    opens = [10.0, 11.0, 12.0, 13.0, 14.0, 15.0, 26.0, 17.0, 0.0, 19.0]
    rows = [("A", at(20 * i), o, o, i, m, 0.0, 50.0, 0.0) for i, (o, m) in enumerate(zip(opens, macd, strict=True))]
    table = spark.createDataFrame(rows, "sym string, s timestamp, o double, c double, i long, MACD double, Sig9 double, RSI double, RSIOVERLINE double")
    got = [tuple(r)[2:] for r in backtest.macd_round_trips(table).orderBy("entry_s").select(
        "sym", "entry_s", "entry_price", "exit_price", "bars_held", "ret").collect()]
    assert got == [(13.0, 26.0, 3, 1.0), (0.0, 19.0, 1, None)]
    unsold = backtest.macd_round_trips(table.where("i < 5")).collect()
    assert [(r.entry_price, r.exit_s, r.exit_price, r.bars_held, r.ret) for r in unsold] == [(13.0, None, None, None, None)]


def test_completed_bars_stay_complete(spark):
    schema = "sym string, s timestamp, o double, h double, l double, c double"
    feed = spark.createDataFrame([("A", at(0), 1.0, 1.0, 1.0, 1.0)], schema)
    traded = spark.createDataFrame([("A", at(0), 9.0, 9.0, 9.0, 9.0), ("A", at(1), 2.0, 2.0, 2.0, 2.0), ("B", at(0), 3.0, 3.0, 3.0, 3.0)], schema)
    once = B.complete_bars(feed, traded)
    assert sorted((r.sym, r.o, r.source) for r in once.collect()) == [("A", 1.0, "feed"), ("A", 2.0, "trades")]
    again = B.complete_bars(once.drop("source"), traded)
    assert again.where(F.col("source") == "trades").count() == 0 and again.count() == 2


def test_lists_follow_a_symbol_only_while_it_is_on_them(spark):
    signals = spark.createDataFrame([("A", at(10), 1.0, "up", 0, 0)], "sym string, s timestamp, c double, macd_cross string, zone_before int, zone int")
    spans = [(1, "A", at(0), None), (1, "A", at(5), at(20)), (2, "A", at(0), at(10)), (3, "A", at(10), at(11)), (4, "A", at(11), None), (5, "a", at(0), None)]
    found = WL.following(signals, spark.createDataFrame(spans, "list_id long, sym string, added_at timestamp, removed_at timestamp"))
    assert sorted(r.list_id for r in found.collect()) == [1, 3]
