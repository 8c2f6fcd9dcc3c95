"""CSV export and database round trip."""

import csv
import datetime as dt
import glob
import os

import compare as C
from tickframe.operators.daily import daily_summary, quarantined_replies
from tickframe.plans import batch
from tickframe.schemas import INDICATOR_TABLE_COLUMNS
from tickframe.session import job_dir


def test_csv_export_one_sorted_file(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    rows = batch.indicator_csv_export(spark, d).count()
    folder = job_dir(spark, "indicator_csv_export", d)
    files = sorted(glob.glob(f"{folder}/run-*/indicators.csv"), key=os.path.getmtime)[-1:]
    assert len(files) == 1 and not glob.glob(f"{folder}/run-*/*.parts-*")
    with open(files[0]) as fh:
        lines = list(csv.reader(fh))
    assert lines[0] == INDICATOR_TABLE_COLUMNS
    body = lines[1:]
    assert len(body) == rows
    keys = [(r[0], r[5]) for r in body]
    assert keys == sorted(keys)
    assert any(r[6] != "" and r[INDICATOR_TABLE_COLUMNS.index("ADX")] == "" for r in body)


def test_database_round_trip(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    back = batch.indicator_table_database(spark, d)
    cols = INDICATOR_TABLE_COLUMNS
    got = C.rows_of_df(back, cols)
    want = C.rows_of_df(batch.indicator_frame(spark, d), cols)
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_daily_reply_must_be_one_json_object(spark):
    # bodies made up for the test
    ok = '{"status":"OK","open":1.5,"close":%s}'
    bodies = {"line break": ok % "2" + "\n", "quoted": ok % '"NaN"', "bare": ok % "NaN", "trailing": ok % "2" + " x",
              "two": ok % "2" + "," + ok % "3", "text": ok % '"2"', "list": "[" + ok % "2" + "]", "null": "null", "none": None}
    rows = [(i, dt.datetime(2024, 3, 5), k, dt.date(2024, 3, 4), 200, b) for i, (k, b) in enumerate(bodies.items())]
    replies = spark.createDataFrame(
        rows, "request_id long, requested_at timestamp, sym string, day date, http_status int, body string")
    got = {r.sym: (r.open, r.close) for r in daily_summary(replies).collect()}
    assert got == {"LINE BREAK": (1.5, 2.0), "QUOTED": (1.5, None), "TEXT": (1.5, None)}
    assert quarantined_replies(replies).count() == len(bodies) - 3
