"""Physical plans: indicators stay JVM-side and never sort a whole symbol in one task."""

import os

from tickframe.operators import bars as B
from tickframe.operators import indicators as I


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_indicator_plan_has_no_python_and_no_symbol_wide_window(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_bars.parquet"))
    df = I.compute(B.clean_bars(raw))
    text = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                        "MapInPandas", "PythonUDF"):
        assert python_node not in text
    # Every window of the series is partitioned by the block as well as the symbol.
    for line in text.splitlines():
        if "Window [" in line and "sym" in line and "_blk" not in line and "_chunk" not in line:
            raise AssertionError(line)


def test_bar_filters_reach_the_scan(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "raw_bars.parquet"))
    text = plan_text(B.daily_open_close(B.clean_bars(raw)))
    assert "PushedFilters: [IsNotNull(s), IsNotNull(sym)" in text
    assert "ReadSchema: struct<s:timestamp,o:double,h:double,l:double,c:double,sym:string" in text
