"""Running maxima split by small chunks give the same answers as one window."""

import compare as C

from tickframe.operators import bars as B
from tickframe.plans.sql import load
from tickframe.sources.tables import read


def test_late_bars_with_small_chunks(spark, sf001):
    df = B.late_or_repeated(read(spark, sf001, "raw_bars"), chunk_batches=3)
    cols = df.columns
    got = C.rows_of_df(df, cols)
    want = C.rows_of_sql(C.duck(sf001), load("late_bars"), cols)
    extra, missing, n_extra, n_missing = C.differences(got, want)
    assert not n_extra and not n_missing, (extra, missing)
