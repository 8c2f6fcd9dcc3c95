"""Properties: random series, any row order and partitioning, equal the
row-by-row definitions; symbols do not affect each other."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential as SQ
from tickframe.operators import indicators as I

START = dt.datetime(2024, 1, 1)

bar = st.tuples(st.integers(1, 5000), st.integers(0, 300), st.integers(0, 300))
series = st.lists(bar, min_size=1, max_size=70)


def rows_for(sym, spec):
    rows = []
    for i, (c, up, down) in enumerate(spec):
        close = c / 100.0
        rows.append({"s": START + dt.timedelta(seconds=i), "o": close,
                     "h": close + up / 100.0, "l": close - down / 100.0, "c": close, "sym": sym})
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(a=series, b=series, parts=st.integers(1, 7), seed=st.integers(0, 1000))
def test_random_series_match_definitions(spark, a, b, parts, seed):
    import random

    rows = rows_for("A", a) + rows_for("B", b)
    random.Random(seed).shuffle(rows)
    df = spark.createDataFrame(
        [(r["s"], r["o"], r["h"], r["l"], r["c"], r["sym"]) for r in rows],
        "s timestamp, o double, h double, l double, c double, sym string").repartition(parts)
    got = I.compute(df, block_cap=32).collect()
    want = SQ.indicator_rows(rows)
    assert len(got) == len(rows)
    for r in got:
        e = want[(r.sym, r.s)]
        for col in SQ.COLUMNS:
            x, y = r[col], e[col]
            assert (x is None) == (y is None), (r.sym, r.s, col, x, y)
            if x is not None:
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (r.sym, r.s, col, x, y)
