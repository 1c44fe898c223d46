"""Local time: the arithmetic path equals zone conversion, and nothing follows the session zone."""

from pyspark.sql import functions as F

from shoplens.constants import LOG_END, LOG_START
from shoplens.functions.time import epoch_to_local, fixed_offset, local_calendar
from shoplens.operators.cleaning import clean_events


def test_fixed_offset_detection():
    assert fixed_offset("Asia/Shanghai", LOG_START, LOG_END) == 8 * 3600
    assert fixed_offset("UTC", 0, 2_000_000_000) == 0
    # New York changes offset on 2017-11-05, inside the log's bounds.
    assert fixed_offset("America/New_York", LOG_START, LOG_END) is None
    assert fixed_offset("America/New_York", 1510000000, 1510100000) == -5 * 3600


def test_arithmetic_equals_conversion(spark):
    # Instants around local midnight, both bounds, and a DST change in New York.
    stamps = [LOG_START, LOG_START + 1, 1511625599, 1511625600, 1509865200, 1509868800, LOG_END]
    df = spark.createDataFrame([(s,) for s in stamps], "timestamp bigint")
    for tz in ("Asia/Shanghai", "America/New_York", "Asia/Kolkata"):
        fast = local_calendar(F.col("timestamp"), tz, (LOG_START, LOG_END))
        slow = epoch_to_local(F.col("timestamp"), tz)
        rows = df.select(fast["datetime"].alias("a"), slow.alias("b"), fast["date"].alias("c"),
                         slow.cast("date").alias("d"), fast["hour"].alias("e"), F.hour(slow).alias("f")).collect()
        for r in rows:
            assert (r.a, r.c, r.e) == (r.b, r.d, r.f), tz


def test_cleaning_ignores_session_zone(spark):
    raw = spark.createDataFrame([(1, 2, 3, "pv", 1511625599), (1, 2, 3, "buy", 1511625600)],
                                "user_id bigint, item_id bigint, category_id bigint, behavior_type string, timestamp bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([tuple(r) for r in clean_events(raw).select("datetime", "date", "hour", "weekday_num").collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert [r[1].isoformat() for r in results[0]] == ["2017-11-25", "2017-11-26"]
    assert [r[2] for r in results[0]] == [23, 0]
