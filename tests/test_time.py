import datetime as dt

from pyspark.sql import functions as F

from linkfunnel.functions.flags import retry_delay_bucket, success_flag
from linkfunnel.functions.time import parse_event_time, whole_hours

CASES = {
    "8/1/24 0:11": dt.datetime(2024, 8, 1, 0, 11),
    "08/01/24 00:11": dt.datetime(2024, 8, 1, 0, 11),
    "2/29/24 23:59": dt.datetime(2024, 2, 29, 23, 59),
    "12/31/99 1:05": dt.datetime(2099, 12, 31, 1, 5),
    "2/30/24 1:00": None,
    "13/1/24 1:00": None,
    "8/1/2024 0:11": None,
    "8/1/24 24:00": None,
    "8/1/24 0:11:00": None,
    " 8/1/24 0:11": None,
    "8/1/24 0:11 ": None,
    "8/1/24 1:11 PM": None,
    "2024-08-01 00:11": None,
    "1722470400": None,
    "": None,
    "8/1/24 10:05\n": None,
    "8/1/24 10:05\r": None,
    "8/1/24 10:05\r\n": None,
    "junk": None,
    "8/1/24 0:1": None,
    None: None,
}


def test_parse_event_time(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "ts string")
    got = {r.ts: r.t for r in df.select("ts", parse_event_time(F.col("ts")).alias("t")).collect()}
    assert got == CASES


def test_success_cutoff_is_25_hours(spark):
    rows = [("2024-08-01 10:00", "2024-08-02 10:59"), ("2024-08-01 10:00", "2024-08-02 11:00"), ("2024-08-01 10:00", None)]
    df = spark.createDataFrame(rows, "a string, b string").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b")
    )
    h = whole_hours(F.col("a"), F.col("b"))
    got = [tuple(r) for r in df.select(h, success_flag(F.col("b"), h)).collect()]
    assert got == [(24, 0), (25, 1), (None, 1)]


def test_retry_buckets(spark):
    minutes = [59, 60, 119, 120, 779, 780, 1499, 1500]
    df = spark.createDataFrame([(m,) for m in minutes], "m int")
    got = [r[0] for r in df.select(retry_delay_bucket(F.floor(F.col("m") / 60))).collect()]
    assert got == ["a) 0", "b) 1", "b) 1", "c) 2-12", "c) 2-12", "d) 13-24", "d) 13-24", "e) >24"]
